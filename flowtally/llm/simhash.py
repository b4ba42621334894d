"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits: each is set if it is set in over half the hashes of
the text's word shingles. Documents whose fingerprints differ in few bits are
linked, and linked documents form a component.

Links are found by multi-index hashing. Fingerprints are cut into segments; two
that differ in few bits in all must nearly agree in at least one segment. Each
fingerprint is therefore filed under its segment values and looked up under all
values a few bits away, and whole distances are checked only within such a
bucket. With n fingerprints, segments of about log2(n) bits keep the buckets
small: 3 segments suit up to tens of millions, 2 suit more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from flowtally.llm.components import connected_components
from flowtally.llm.texts import free_name, text_function

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
HASH_SEED = 42
BUCKET_ROWS = 4096

_HASHES_AT_ONCE = 1 << 16


def _fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    last = ends[size - 1:] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), _HASHES_AT_ONCE):
        part = slice(at, at + _HASHES_AT_ONCE)
        digests = b"".join([xxhash.xxh64_digest(joined[start:end - 1], HASH_SEED)
                            for start, end in zip(starts[part], last[part])])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(last)).view(">i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text as a signed integer.

    A-Z count as lower case. A text with fewer words than a shingle is one
    shingle; one without words, or null, has fingerprint zero.
    """
    return text_function(lambda: lambda value: (_fingerprint(value, shingle_words),), "bits bigint")(text)["bits"]


def _segments(max_bits: int, count: int) -> list[tuple[int, int, int]]:
    """(lowest bit, width, bits to flip): if all differed by more, the whole would differ in over ``max_bits``."""
    edges = [64 * i // count for i in range(count + 1)]
    near, extra = divmod(max_bits, count)
    flips = [near if i <= extra else near - 1 for i in range(count)]
    return [(low, high - low, flip) for low, high, flip in zip(edges, edges[1:], flips) if flip >= 0]


def _places(number: int, low: int, width: int, flips: int) -> list[Column]:
    own = F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << width) - 1))
    masks = [sum(1 << bit for bit in bits) for n in range(1, flips + 1) for bits in combinations(range(width), n)]
    near = F.array(*[F.lit(mask).cast("bigint") for mask in masks]).cast("array<bigint>")
    larger = F.filter(F.transform(near, lambda mask: own.bitwiseXOR(mask)), lambda value: value > own)

    def place(value: Column, home: bool) -> Column:
        return F.struct(F.lit(number).alias("segment"), value.alias("value"), F.lit(home).alias("home"))

    return [F.array(place(own, True)), F.transform(larger, lambda value: place(value, False))]


def _filed(fingerprints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Each fingerprint once per bucket: ``home`` under its own segment value, otherwise as a lookup of a near one.

    Of two segment values, only the smaller looks up the larger, which finds
    every pair once.
    """
    places = [place for number, (low, width, flips) in enumerate(_segments(max_bits, segments))
              for place in _places(number, low, width, flips)]
    return fingerprints.select("bits", F.explode(F.concat(*places)).alias("place")).select("bits", "place.*")


def _bucket_links(max_bits: int):
    """A column function: links that connect what lies within ``max_bits`` in a bucket, one less than it joins."""

    def links(bits: np.ndarray, home: np.ndarray) -> list[tuple[int, int]]:
        order = np.argsort(~home, kind="stable")
        bits, homes = bits[order].view(np.uint64), int(home.sum())
        left = np.ones(len(bits), bool)
        found = []
        for first in range(homes):
            reached = [first] if left[first] else []
            left[first] = False
            while reached:
                one = reached.pop()
                others = np.flatnonzero(left if one < homes else left[:homes])
                near = others[np.bitwise_count(bits[others] ^ bits[one]) <= max_bits]
                left[near] = False
                reached += near.tolist()
                found += [(int(bits[one].view(np.int64)), int(b)) for b in bits[near].view(np.int64)]
        return found

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            members, ends = batch.flatten(), np.cumsum(batch.value_lengths().to_numpy(zero_copy_only=False))
            bits = members.field("bits").to_numpy(zero_copy_only=False)
            home = members.field("home").to_numpy(zero_copy_only=False)
            yield pa.array([links(bits[a:b], home[a:b]) for a, b in zip([0, *ends[:-1]], ends)],
                           pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return arrow_udf(apply, "array<struct<a: bigint, b: bigint>>")


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``bits`` at most ``max_bits`` apart.

    Two near fingerprints are always connected, directly or through others; not
    every near pair is listed, so a large group gives few links. A bucket of
    over ``BUCKET_ROWS`` rows is cut into parts that are compared two at a time
    in separate tasks.
    """
    filed = _filed(fingerprints, max_bits, segments)
    large = (filed.groupBy("segment", "value").agg(F.count("*").alias("rows")).where(F.col("rows") > BUCKET_ROWS)
             .withColumn("parts", F.ceil(F.col("rows") / BUCKET_ROWS).cast("int")).drop("rows"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("bits"), parts).cast("int")
    met = (filed.join(large, ["segment", "value"], "left")
           .select("segment", "value", "bits", "home", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
           .groupBy("segment", "value", F.least("own", "other"), F.greatest("own", "other"))
           .agg(F.collect_list(F.struct("bits", "home")).alias("members"))
           .where((F.size("members") > 1) & F.exists("members", lambda m: m["home"])))
    return met.select(F.explode(_bucket_links(max_bits)("members")).alias("link")).select("link.*")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Per document: its id, ``bits`` (the fingerprint) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``max_bits`` apart. Texts without words all have
    fingerprint zero and are linked like others. Repeated rows stay repeated;
    rows with a null id get a component too, whose id is null if no other row is
    in it. Fingerprints are computed once and checkpointed.
    """
    placed = _placed(docs, doc_id, text, shingle_words, max_bits, segments)
    components = placed.groupBy("root").agg(F.min("doc").alias("component_id"))
    return placed.join(components, "root").select(F.col("doc").alias(doc_id), "bits", "component_id")


def _placed(docs: DataFrame, doc_id: str, text: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
            segments: int = SEGMENTS) -> DataFrame:
    """Each row's id ``doc`` and fingerprint ``bits``, with a fingerprint ``root`` that stands for its component."""
    prints = docs.select(F.col(doc_id).alias("doc"), simhash(F.col(text), shingle_words).alias("bits")).checkpoint()
    links = near_links(prints.select("bits").distinct(), max_bits, segments)
    roots = connected_components(links).withColumnRenamed("node", "bits")
    return prints.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))


def keep_representatives(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each component, one row with the smallest id stays.

    A null id counts as larger than all others. Between rows with equal ids, the
    smallest fingerprint and then a hash of the whole row decide.
    """
    kept, bits = free_name(docs, "kept_id"), free_name(docs, "kept_bits")
    first = F.min(F.struct(F.col("doc").isNull().alias("without_id"), "doc", "bits")).alias("first")
    chosen = (_placed(docs, doc_id, text).groupBy("root").agg(first)
              .select(F.col("first.doc").alias(kept), F.col("first.bits").alias(bits)))
    repeated = docs.groupBy(F.col(doc_id).alias(kept)).agg(F.count("*").alias("rows")).where("rows > 1").select(kept)
    if repeated.isEmpty():
        return docs.join(chosen, docs[doc_id].eqNullSafe(chosen[kept]), "left_semi")
    repeated = repeated.checkpoint()

    def with_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        return rows.join(ids, rows[doc_id].eqNullSafe(ids[kept]), how)

    several = with_id(docs, repeated, "left_semi").withColumn(bits, simhash(F.col(text)))
    wanted = chosen.toDF("first_id", "first_bits")
    several = several.join(wanted, several[doc_id].eqNullSafe(wanted["first_id"]) & (several[bits] == wanted["first_bits"]), "left_semi")
    row = F.struct(*[several[name] for name in docs.columns])
    one = several.groupBy(doc_id, bits).agg(F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")).select("row.*")
    return with_id(with_id(docs, repeated, "left_anti"), chosen, "left_semi").union(one)


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
