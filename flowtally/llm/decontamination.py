"""Finding passages of test sets inside documents.

Test questions and answers are cut into windows of consecutive words. One
Aho-Corasick automaton holds all windows and reads each document once, whatever
the number of test items. A test set too large for one automaton is searched in
parts, one pass over the documents for each. Words are runs of digits, letters a to z (after
lower-casing A-Z) and non-ASCII characters; everything else separates them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import pairwise

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from flowtally.llm.texts import free_name, keep_where, text_function

WINDOW_WORDS = 10
MAX_TEST_CHARS = 50_000_000
PART_CHARS = 1_000_000  # an automaton of this size takes about 450 MB in each Python worker

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())

OVERLAP = ("n_words bigint, n_hit bigint, items array<string>, "
           "spans array<struct<start: bigint, end: bigint>>, places array<int>")


def read_test_items(items: DataFrame, item_id: str = "item_id", text: str = "text") -> list[tuple[str | None, str]]:
    """The test set as (id, text) pairs on the driver.

    The size is checked first: a test set of more than ``MAX_TEST_CHARS``
    characters does not fit the driver and raises an error. Items without a text are left out; those without an id stay.
    """
    rows = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("passage")).dropna(subset=["passage"])
    size = rows.agg(F.sum(F.length("passage"))).first()[0] or 0
    if size > MAX_TEST_CHARS:
        raise ValueError(f"the test set has {size} characters; read at most {MAX_TEST_CHARS} at a time")
    return [tuple(row) for row in rows.collect()]


def _words(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def _automaton(items: list[tuple[str | None, str]], size: int) -> ahocorasick.Automaton:
    owners: dict[tuple[bytes, ...], set[str]] = {}
    for item, passage in items:
        words = _words(passage.encode())
        for start in range(max(1, len(words) - size + 1) if words else 0):
            owners.setdefault(tuple(words[start:start + size]), set()).update({item} - {None})
    automaton = ahocorasick.Automaton()
    for window, found_in in owners.items():
        automaton.add_word(f" {b' '.join(window).decode('latin-1')} ", (len(window), tuple(found_in)))
    if owners:
        automaton.make_automaton()
    return automaton


def _scanner(items: list[tuple[str | None, str]], size: int) -> Callable[[bytes], tuple]:
    automaton = _automaton(items, size)

    def scan(text: bytes) -> tuple:
        words = _words(text)
        if not words or not len(automaton):
            return len(words), 0, [], [], []
        joined = b" %b " % b" ".join(words)
        matches = list(automaton.iter(joined.decode("latin-1")))
        if not matches:
            return len(words), 0, [], [], []
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
        edges = np.zeros(len(words) + 1, np.int64)
        found: set[str] = set()
        for end, (length, owners) in matches:
            after = int(np.searchsorted(gaps, end))
            edges[after - length] += 1
            edges[after] -= 1
            found.update(owners)
        hit = np.cumsum(edges[:-1]) > 0
        return len(words), int(hit.sum()), sorted(found), _original_spans(text, hit), np.flatnonzero(hit).tolist()

    return scan


def _original_spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Runs of hit words as code point offsets in the original text, end exclusive."""
    places = [match.span() for match in re.finditer(rb"[^ \t-\r]+", text.translate(_LETTERS))]
    turns = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()
    bounds = [at for first, after in zip(turns[::2], turns[1::2], strict=True)
              for at in (places[first][0], places[after - 1][1])]
    chars, total = [], 0
    for before, at in pairwise([0, *bounds]):
        total += len(text[before:at].decode())
        chars.append(total)
    return list(zip(chars[::2], chars[1::2], strict=True))


def test_overlap(text: Column, items: list[tuple[str | None, str]], window_words: int = WINDOW_WORDS) -> Column:
    """What a text shares with the test items, as a struct.

    ``n_words`` words in the text; ``n_hit`` words inside any occurrence of a
    window of ``window_words`` test words (an item with fewer words is one
    window); ``items`` the ids of items with occurring windows, sorted as
    strings, without null ones; ``spans`` the hit passages as character offsets;
    ``places`` the numbers of the hit words. A null or empty text has no words,
    and items without words match nothing.
    """
    return text_function(lambda: _scanner(items, window_words), OVERLAP)(text)


def _parts(items: list[tuple[str | None, str]]) -> list[list[tuple[str | None, str]]]:
    """The items in parts of at most ``PART_CHARS`` characters, a longer item being a part of its own."""
    parts, size = [[]], 0
    for item in items:
        if parts[-1] and size + len(item[1]) > PART_CHARS:
            parts.append([])
            size = 0
        parts[-1].append(item)
        size += len(item[1])
    return parts


def with_overlap(docs: DataFrame, items: list[tuple[str | None, str]], result: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``result``: what ``test_overlap`` finds with all items, searched part by part.

    Every part after the first starts from stored rows, so a task holds one
    automaton at a time. ``spans`` of different parts may overlap.
    """
    first, *others = _parts(items)
    found = docs.withColumn(result, test_overlap(F.col(text), first))
    more = free_name(found, "more")
    for part in others:
        found = found.checkpoint().withColumn(more, test_overlap(F.col(text), part))
        places, owners = (F.array_sort(F.array_union(f"{result}.{name}", f"{more}.{name}")) for name in ("places", "items"))
        found = found.withColumn(result, F.struct(
            F.col(f"{result}.n_words"), F.size(places).cast("long").alias("n_hit"), owners.alias("items"),
            F.array_sort(F.array_union(f"{result}.spans", f"{more}.spans")).alias("spans"), places.alias("places"))).drop(more)
    return found


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Per document: how much of it repeats the benchmark, and which items."""
    items = read_test_items(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (with_overlap(documents.select("doc_id", "text"), items, "found")
            .select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                    (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans"))


def keep_clean(docs: DataFrame, items: list[tuple[str | None, str]], text: str = "text") -> DataFrame:
    """Rows whose text holds no window of a test item."""
    first, *others = _parts(items)
    kept = keep_where(docs, test_overlap(F.col(text), first), lambda found: found["n_hit"] == 0)
    for part in others:
        kept = keep_where(kept.checkpoint(), test_overlap(F.col(text), part), lambda found: found["n_hit"] == 0)
    return kept
