"""Removing passages that an earlier document already has.

A passage is a window of ``length`` consecutive units (words or bytes). A unit is
removed if a window that covers it also starts in a document with a smaller id.
Listing every window would move many times the input, so the search has two steps:

1. Each window names a seed: the smallest hash among the shorter runs of units in
   it. Equal windows name equal seeds, and neighbouring windows mostly the same
   one, so there are few. Seeds that only one document has are dropped.
2. Only windows with a shared seed are compared, by the ``Matcher`` given. They meet
   where their seed says, unless it is crowded: a common line has a different
   surrounding in every document. Such windows meet by their own hashes instead.

Documents are handled in blocks of bounded size. A block sends each distinct seed
or window once, with its smallest document, to the task in charge of that range of
hashes, and gets the answers back in the same order. So a passage that a third of
all documents repeat costs that task one entry a block, not one a document.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 8_000_000
CROWDED_ITEMS = 4096

_UNITS_AT_ONCE = 1 << 17
_OFTEN = 64
_MOST_COUNTED = (1 << 15) - 1
_BASE = 0x9E3779B97F4A7C15
_ASKED = "bucket bigint, block bigint, docs binary, counts binary, content binary"
_ANSWERED = "block bigint, step int, bucket bigint, answer binary"


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal and others stay apart."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Hasher:
    """Hashes of all runs of consecutive units, from running sums."""

    def __init__(self, most: int):
        self.up, self.down = _powers(_BASE, most), _powers(pow(_BASE, -1, 1 << 64), most)

    def sums(self, units: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(units * self.up[:len(units)], dtype=np.uint64)])

    def runs(self, sums: np.ndarray, starts: slice | np.ndarray, ends: slice | np.ndarray) -> np.ndarray:
        parts = sums[ends] - sums[starts]
        return mixed(parts * self.down[starts if isinstance(starts, np.ndarray) else slice(0, len(parts))])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


@dataclass(frozen=True)
class Items:
    """What is compared: ``count`` windows from ``start`` on, known by ``key``, with ``seed`` choosing where they meet."""
    key: np.ndarray
    seed: np.ndarray
    start: np.ndarray
    count: np.ndarray


class Matcher(ABC):
    """How windows are compared. Equal windows must have equal seeds."""
    length: int
    seed_length: int
    meets_by_seed = True

    @abstractmethod
    def units(self, text: bytes) -> np.ndarray:
        """The text as one 64-bit number a unit."""

    @abstractmethod
    def items(self, units: np.ndarray, hasher: Hasher, seeds: np.ndarray, shared: np.ndarray, crowded: np.ndarray) -> Items:
        """Items that hold all windows of ``units`` for which ``shared`` is true.

        Those for which ``crowded`` is true too are items of their own, and their ``seed`` is their own hash.
        """

    @abstractmethod
    def contents(self, units: np.ndarray, items: Items) -> np.ndarray:
        """What ``covered`` needs to know of each item."""

    @abstractmethod
    def covered(self, docs: np.ndarray, counts: np.ndarray, content: np.ndarray) -> np.ndarray:
        """Bits for each item: the windows that an item with a smaller document also holds."""


def _among(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are in ``keys``, which is sorted."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


@dataclass(frozen=True)
class Stretch:
    """Neighbouring parts of texts, handled together: where each begins here, its row, and where it begins in its text."""
    units: np.ndarray
    begins: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    def part(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, at, "right") - 1

    def seeds(self, matcher: Matcher, hasher: Hasher) -> np.ndarray:
        """The seed of each window; 0 for windows that leave their part."""
        if len(self.units) < matcher.length:
            return np.zeros(0, np.uint64)
        sums, size = hasher.sums(self.units), matcher.seed_length
        found = mixed(_least(hasher.runs(sums, slice(0, -size), slice(size, None)), matcher.length - size + 1))
        leaving = (self.begins[1:, None] - np.arange(1, matcher.length)).ravel()
        found[leaving[(leaving >= 0) & (leaving < len(found))]] = 0
        return found


def _stretches(matcher: Matcher, texts: pa.Array | pa.ChunkedArray) -> Iterator[Stretch]:
    """Stretches of bounded length that hold every window of every text once."""
    waiting, size = [], 0

    def joined() -> Stretch:
        units, rows, places = zip(*waiting)
        return Stretch(np.concatenate(units), np.cumsum([0, *map(len, units[:-1])]), np.array(rows), np.array(places))

    for row, value in enumerate(texts):
        units = matcher.units(value.as_py())
        for at in range(0, max(0, len(units) - matcher.length + 1), _UNITS_AT_ONCE):
            waiting.append((units[at:at + _UNITS_AT_ONCE + matcher.length - 1], row, at))
            size += len(waiting[-1][0])
            if size >= _UNITS_AT_ONCE:
                yield joined()
                waiting, size = [], 0
    if waiting:
        yield joined()


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _first(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order: the place of one, the smallest and largest document of each, and each row's key number."""
    _, place, number = np.unique(keys, return_index=True, return_inverse=True)
    low, high = np.full(len(place), np.iinfo(np.int64).max), np.full(len(place), np.iinfo(np.int64).min)
    np.minimum.at(low, number, docs)
    np.maximum.at(high, number, docs)
    return place, low, high, number


class _Block:
    """The documents of one block, with what is needed to ask and to use the answers."""

    def __init__(self, matcher: Matcher, table: pa.Table):
        self.matcher, self.hasher = matcher, Hasher(2 * _UNITS_AT_ONCE + matcher.length)
        self.block = table["block"][0].as_py()
        self.docs = table["doc"].fill_null(np.iinfo(np.int64).min).to_numpy()
        self.texts = table["body"]
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []

    def _each(self) -> Iterator[tuple[Stretch, np.ndarray, np.ndarray, int]]:
        """Each stretch with its runs of equal seeds, computed once: their starts, their seeds, and the number of windows."""
        for number, stretch in enumerate(_stretches(self.matcher, self.texts)):
            if number == len(self.runs):
                seeds = stretch.seeds(self.matcher, self.hasher)
                starts = np.flatnonzero(np.concatenate([[True], seeds[1:] != seeds[:-1]])).astype(np.int32)
                self.runs.append((starts, seeds[starts]))
            yield stretch, *self.runs[number], len(stretch.units) - self.matcher.length + 1

    def seeds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct seeds in order, with their smallest document and whether the block has another."""
        keys, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for stretch, starts, seeds, _ in self._each():
            keys.append(seeds[seeds > 0])
            docs.append(self.docs[stretch.rows[stretch.part(starts[seeds > 0])]])
        keys = np.concatenate(keys)
        place, low, high, _ = _first(keys, np.concatenate(docs))
        return keys[place], low, low != high

    def different(self, keys: np.ndarray) -> np.ndarray:
        """How many different items each of the seeds ``keys`` has; for one that is rare in the block, at most how many."""
        if not self.matcher.meets_by_seed or not len(keys):
            return np.zeros(len(keys), np.int64)
        counts = np.bincount(np.searchsorted(keys, np.concatenate([seeds[seeds > 0] for _, seeds in self.runs])), minlength=len(keys))
        often = counts >= _OFTEN
        if not often.any():
            return counts
        items, _, _, _ = self.items(keys[often], keys[:0])
        _, place = np.unique(items.key, return_index=True)
        counts[often] = np.bincount(np.searchsorted(keys, items.seed[place]), minlength=len(keys))[often]
        return counts

    def items(self, shared: np.ndarray, crowded: np.ndarray, with_contents: bool = False,
              ) -> tuple[Items, np.ndarray, np.ndarray, np.ndarray | None]:
        """Items of windows with a seed in ``shared`` (sorted), each item's row and document, and contents if wanted.

        ``crowded`` has those of the seeds whose windows are items of their own.
        """
        found, rows, contents = [], [], []
        for stretch, starts, seeds, windows in self._each():
            wanted = _among(shared, seeds)
            if wanted.any():
                lengths = np.diff(starts, append=windows)
                items = self.matcher.items(stretch.units, self.hasher, np.repeat(seeds, lengths), np.repeat(wanted, lengths),
                                           np.repeat(_among(crowded, seeds), lengths))
                part = stretch.part(items.start)
                rows.append(stretch.rows[part])
                if with_contents:
                    contents.append(self.matcher.contents(stretch.units, items))
                found.append(Items(items.key, items.seed, items.start - stretch.begins[part] + stretch.places[part], items.count))
        if not found:
            none = np.zeros(0, np.uint64)
            return Items(none, none, none.astype(np.int64), none.astype(np.uint8)), np.zeros(0, np.int64), self.docs[:0], none
        rows = np.concatenate(rows)
        return (Items(*(np.concatenate([getattr(i, name) for i in found]) for name in Items.__annotations__)), rows, self.docs[rows],
                np.concatenate(contents) if with_contents else None)


def _asked(block: int, buckets: np.ndarray, docs: np.ndarray, counts: np.ndarray, content: np.ndarray) -> pa.Table:
    """One row for each bucket; ``buckets`` is sorted."""
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1)).tolist()
    parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(buckets)])]
    return pa.table({"bucket": pa.array([int(buckets[p.start]) for p in parts], pa.int64()),
                     "block": pa.array([block] * len(parts), pa.int64()),
                     **{name: pa.array([zstandard.compress(values[p].tobytes(), 1) for p in parts], pa.binary())
                        for name, values in (("docs", docs), ("counts", counts), ("content", content))}})


def _answers(asked: DataFrame, step: int, judge: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Put all that was asked of a bucket together, and send each block its share of the answers."""

    def answer(table: pa.Table) -> pa.Table:
        docs, counts, content = ([zstandard.decompress(part) for part in table[name].to_pylist()]
                                 for name in ("docs", "counts", "content"))
        ends = np.cumsum([len(part) // 8 for part in docs])
        docs, counts, content = np.frombuffer(b"".join(docs), np.int64), np.frombuffer(b"".join(counts), np.uint16), b"".join(content)
        found = judge(docs, counts, np.frombuffer(content, np.uint8).reshape(len(docs), -1)).astype(np.uint64)
        return pa.table({"block": table["block"], "step": pa.array([step] * len(table), pa.int32()), "bucket": table["bucket"],
                         "answer": pa.array([part.tobytes() for part in np.split(found, ends[:-1])], pa.binary())})

    return asked.groupBy("bucket").applyInArrow(answer, _ANSWERED)


def _in_order(answers: pa.Table, step: int) -> np.ndarray:
    rows = sorted((row["bucket"], row["answer"]) for row in answers.to_pylist() if row["step"] == step)
    return np.frombuffer(b"".join(answer for _, answer in rows), np.uint64)


def _judge_seeds(docs: np.ndarray, counts: np.ndarray, content: np.ndarray, crowded_items: int) -> np.ndarray:
    """1 for each seed that more than one document has, 2 if it has over ``crowded_items`` different items too.

    ``counts`` holds a block's different items, doubled, plus one if they come from several documents.
    """
    _, low, high, number = _first(content.view(np.uint64).ravel(), docs)
    several = (low != high) | (np.bincount(number, counts & 1, len(low)) > 0)
    crowded = np.bincount(number, counts >> 1, len(low)) > crowded_items
    return (several * (1 + crowded))[number]


def without_repeats(docs: DataFrame, matcher: Matcher, finish: Callable[[bytes, np.ndarray], dict], result: str,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, and what ``finish`` makes of the text and the windows it loses.

    ``finish`` gets the text and, for each window, whether an earlier document has
    it too. A null text counts as empty, a null id as smaller than all others.
    Rows with equal ids count as one document and take nothing from each other.
    Comparisons use 64-bit hashes of windows that already share a seed.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.coalesce(text, F.lit("")).cast("binary").alias("body"))
    count = (rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // BLOCK_BYTES + 1
    blocks = rows.select("doc", "body", F.pmod(F.xxhash64("doc", "body"), F.lit(count)).alias("block"))

    def ask_seeds(table: pa.Table) -> pa.Table:
        block = _Block(matcher, table)
        keys, low, several = block.seeds()
        different = np.minimum(block.different(keys), _MOST_COUNTED)
        return _asked(block.block, _bucket(keys, count), low, (2 * different + several).astype(np.uint16), keys)

    def items_of(block: _Block, answers: pa.Table, with_contents: bool = False):
        keys, _, _ = block.seeds()
        found = _in_order(answers, 1)
        items, rows, owners, contents = block.items(keys[found > 0], keys[found > 1], with_contents)
        place, low, _, number = _first(items.key, owners)
        order = np.lexsort((items.key[place], _bucket(items.seed[place], count)))
        return items, rows, owners, contents, place[order], low[order], np.argsort(order)[number]

    def ask_items(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _asked(0, *[np.zeros(0, np.int64)] * 4)
        block = _Block(matcher, table)
        items, _, _, contents, place, low, _ = items_of(block, answers, with_contents=True)
        return _asked(block.block, _bucket(items.seed[place], count), low, items.count[place].astype(np.uint16), contents[place])

    def use_answers(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(matcher, table)
        items, rows, owners, _, _, low, number = items_of(block, answers)
        all_windows = np.uint64(2**64 - 1)
        bits = np.where(owners > low[number], all_windows, _in_order(answers, 2)[number])
        made = []
        order = np.argsort(rows, kind="stable")
        cuts = np.searchsorted(rows[order], np.arange(len(table) + 1))
        for row, value in enumerate(block.texts):
            body, mine = value.as_py(), order[cuts[row]:cuts[row + 1]]
            lost = np.zeros(max(0, len(matcher.units(body)) - matcher.length + 1), bool)
            for n in range(int(items.count[mine].max(initial=0))):
                held = (items.count[mine] > n) & (bits[mine] >> np.uint64(n) & np.uint64(1) > 0)
                lost[items.start[mine][held] + n] = True
            made.append({"doc": table["doc"][row].as_py(), **finish(body, lost)})
        return pa.Table.from_pylist(made, schema=arrow_schema)

    schema = f"doc bigint, {result}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    grouped = blocks.groupBy("block")
    seeds = _answers(grouped.applyInArrow(ask_seeds, _ASKED), 1, partial(_judge_seeds, crowded_items=CROWDED_ITEMS))
    items = _answers(grouped.cogroup(seeds.groupBy("block")).applyInArrow(ask_items, _ASKED), 2, matcher.covered)
    return (grouped.cogroup(seeds.union(items).groupBy("block")).applyInArrow(use_answers, schema)
            .withColumnRenamed("doc", doc_id))


def units_lost(lost: np.ndarray, length: int, size: int) -> np.ndarray:
    """Units that at least one lost window covers."""
    edges = np.zeros(size + 1, np.int64)
    starts = np.flatnonzero(lost)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0
