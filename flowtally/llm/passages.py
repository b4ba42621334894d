"""Removing word passages that an earlier document already has.

Documents are first compared by seeds: winnowed runs of ``SEED_WORDS`` words. Around
each shared seed, the hashes of all windows of ``PASSAGE_WORDS`` words are compared,
and the windows that an earlier document has too add up to the repeated passages.
Seeds are not extended word by word: that needs both texts in one place, for every
pair of documents that share a seed, while a window's hash is sent once a block.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from flowtally.llm.repeats import Hasher, Items, Matcher, _first, units_lost, without_repeats

PASSAGE_WORDS = 50
SEED_WORDS = 25


class WordPassages(Matcher):
    """Windows of words, compared by their hashes."""
    meets_by_seed = False

    def __init__(self, length: int = PASSAGE_WORDS):
        self.length, self.seed_length = length, min(SEED_WORDS, (length + 1) // 2)

    def units(self, text: bytes) -> np.ndarray:
        return np.frombuffer(b"".join(map(xxhash.xxh64_digest, text.split())), np.uint64)

    def items(self, units: np.ndarray, hasher: Hasher, seeds: np.ndarray, shared: np.ndarray, crowded: np.ndarray) -> Items:
        start = np.flatnonzero(shared)
        key = hasher.runs(hasher.sums(units), start, start + self.length)
        return Items(key, key, start, np.ones(len(start), np.uint8))

    def contents(self, units: np.ndarray, items: Items) -> np.ndarray:
        return items.key

    def covered(self, docs: np.ndarray, counts: np.ndarray, content: np.ndarray) -> np.ndarray:
        _, low, _, number = _first(content.view(np.uint64).ravel(), docs)
        return low[number] < docs


def passage_report(spark, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of those kept."""

    def finish(text: bytes, lost: np.ndarray) -> dict:
        words = text.split()
        gone = units_lost(lost, PASSAGE_WORDS, len(words))
        kept = b" ".join(word for word, drop in zip(words, gone.tolist()) if not drop)
        return {"n_words": len(words), "n_removed": int(gone.sum()), "kept_sha256": sha256(kept).hexdigest()}

    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), WordPassages(), finish,
                           "n_words bigint, n_removed bigint, kept_sha256 string")
