"""Removing byte strings that an earlier document already has, by sorting suffixes.

Suffixes are sorted as far as a string of ``STRING_BYTES`` bytes reaches; equal
strings end up together. The sort is deep-shallow: a multikey quicksort orders
suffixes by their first ``SHALLOW`` characters of eight bytes each. Groups that
still agree have long common prefixes and go to blind tries, which compare each
member with one representative and branch only where they differ.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame

from flowtally.llm.repeats import Hasher, Items, Matcher, mixed, units_lost, without_repeats

STRING_BYTES = 50
SEED_BYTES = 24
SHALLOW = 2

_CHARACTER = 8


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by the keys, the first being the most important, and the group number of each place."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.cumsum(new)


class Suffixes:
    """Strings of ``length`` bytes that start at ``places`` of a buffer."""

    def __init__(self, buffer: np.ndarray, places: np.ndarray, length: int):
        padded = np.concatenate([buffer, np.zeros(_CHARACTER, np.uint8)])
        self.characters = np.ndarray(len(buffer) + 1, ">u8", padded, strides=(1,))
        self.places = places
        # The last character ends with the string, so it may overlap the one before.
        self.depths = [*range(0, length - _CHARACTER, _CHARACTER), length - _CHARACTER]

    def character(self, which: np.ndarray, number: int) -> np.ndarray:
        return self.characters[self.places[which] + self.depths[number]].astype(np.uint64)

    def classes(self) -> np.ndarray:
        """A number for each suffix; equal strings have equal numbers."""
        found = np.arange(len(self.places))
        rest, group = found, np.zeros(len(found), np.int64)
        for number in range(SHALLOW):
            order, group = _groups(group, self.character(rest, number)) if number else _groups(self.character(rest, 0))
            rest = rest[order]
            tied = np.bincount(group)[group] > 1
            rest, group = rest[tied], group[tied]
        while len(rest):
            first = np.flatnonzero(np.diff(group, prepend=-1))
            leader = rest[first][np.cumsum(np.diff(group, prepend=group[:1]) != 0)]
            branch, value = np.full(len(rest), -1), np.zeros(len(rest), np.uint64)
            for number in range(len(self.depths) - 1, SHALLOW - 1, -1):
                mine = self.character(rest, number)
                differs = mine != self.character(leader, number)
                branch[differs], value[differs] = number, mine[differs]
            equal = branch < 0
            found[rest[equal]] = leader[equal]
            rest, group, branch, value = rest[~equal], group[~equal], branch[~equal], value[~equal]
            if len(rest):
                order, group = _groups(group, branch, value)
                rest = rest[order]
        return found


class ByteStrings(Matcher):
    """Windows of bytes. Neighbouring windows with one seed travel as one stretch of text, unless the seed is crowded."""

    def __init__(self, length: int = STRING_BYTES):
        self.length, self.seed_length = length, min(SEED_BYTES, (length + 1) // 2)
        self.width = 2 * length - self.seed_length
        # The low bits keep the byte itself, so that text can be read back from units.
        self.values = mixed(np.arange(1, 257, dtype=np.uint64)) & ~np.uint64(255) | np.arange(256, dtype=np.uint64)

    def units(self, text: bytes) -> np.ndarray:
        return self.values[np.frombuffer(text, np.uint8)]

    def items(self, units: np.ndarray, hasher: Hasher, seeds: np.ndarray, shared: np.ndarray, crowded: np.ndarray) -> Items:
        cuts = np.flatnonzero(np.diff(seeds, prepend=~seeds[:1]))
        # A seed that stays the smallest can hold for longer than one stretch.
        most = self.length - self.seed_length + 1
        counts = np.diff(cuts, append=len(seeds))
        pieces = -(-counts // most)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(cuts, pieces) + within * most
        count = np.minimum(np.repeat(counts, pieces) - within * most, most)
        together = shared[start] & ~crowded[start]
        alone = np.flatnonzero(crowded)
        start, count = np.concatenate([start[together], alone]), np.concatenate([count[together], np.ones(len(alone), np.int64)])
        key = hasher.runs(hasher.sums(units), start, start + count + self.length - 1)
        return Items(key, np.where(crowded[start], key, seeds[start]), start, count.astype(np.uint8))

    def contents(self, units: np.ndarray, items: Items) -> np.ndarray:
        text = np.zeros(len(units) + self.width, np.uint8)
        text[:len(units)] = units & np.uint64(255)
        found = np.lib.stride_tricks.sliding_window_view(text, self.width)[items.start]
        found[np.arange(self.width) >= (items.count.astype(np.int64) + self.length - 1)[:, None]] = 0
        return found

    def covered(self, docs: np.ndarray, counts: np.ndarray, content: np.ndarray) -> np.ndarray:
        item = np.repeat(np.arange(len(docs)), counts)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(counts, dtype=np.int64) - counts, counts)
        same = Suffixes(content.ravel(), item * content.shape[1] + offset, self.length).classes()
        low = np.full(len(item), np.iinfo(np.int64).max)
        np.minimum.at(low, same, docs[item])
        bits = np.zeros(len(docs), np.uint64)
        lost = low[same] < docs[item]
        np.bitwise_or.at(bits, item[lost], np.uint64(1) << offset[lost].astype(np.uint64))
        return bits


def byte_repeat_report(spark, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeat an earlier document, in how many runs, and a digest of those kept."""

    def finish(text: bytes, lost: np.ndarray) -> dict:
        gone = units_lost(lost, STRING_BYTES, len(text))
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        return {"n_bytes": len(text), "n_removed": int(gone.sum()),
                "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), "kept_sha256": sha256(kept).hexdigest()}

    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), ByteStrings(), finish,
                           "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
