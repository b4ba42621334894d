"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are brought to length one, so that a high cosine means a short distance.
A projection on a random direction, cut into steps of equal width, gives near
vectors the same step more often than far ones. Several projections together
name a bucket, and several tables of buckets make it very likely that two near
vectors share at least one. Vectors that share a bucket are compared exactly.

The number of projections follows from the number of vectors, so buckets stay
small as the input grows; the number of tables follows from the wanted recall.
"""

from __future__ import annotations

from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from flowtally.llm.components import connected_components
from flowtally.llm.meetings import meetings

COSINE = 0.95
# Share of the pairs exactly at the limit that meet in some table. Closer pairs meet more often.
RECALL = 0.99
STEP = 2.0
# Unrelated vectors that may share a bucket, on average.
COMPANY = 256
MEETING_ROWS = 2048


def _same_step(distance: float) -> float:
    """The chance that two vectors this far apart get the same step of one projection."""
    steps = STEP / distance
    return erf(steps / sqrt(2)) - 2 / (sqrt(2 * pi) * steps) * (1 - exp(-steps**2 / 2))


def table_sizes(vectors: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Projections per table, and tables."""
    projections = max(1, ceil(log(max(vectors / COMPANY, 1)) / -log(_same_step(sqrt(2)))))
    return projections, ceil(log(1 - recall) / log(1 - _same_step(sqrt(2 - 2 * cosine)) ** projections))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of equal size as rows of length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(projections: int, tables: int) -> callable:
    """A column function: the bucket of a vector in each table, as 32-bit hashes."""

    def keys(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(vectors.offsets.to_numpy())
        found = np.empty((len(vectors), tables), np.int32)
        for size in np.unique(sizes):
            random = np.random.default_rng([int(size), projections, tables])
            directions = random.standard_normal((size, tables * projections))
            shift, factors = random.random(tables * projections) * STEP, random.integers(1, 2**62, projections, np.int64) | 1
            at = np.flatnonzero(sizes == size)
            steps = np.floor((_matrix(vectors.take(pa.array(at))) @ directions + shift) / STEP).astype(np.int64)
            found[at] = ((steps.reshape(len(at), tables, projections) * factors).sum(axis=2) >> 32).astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * tables, found.ravel())

    keys.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return arrow_udf(keys, "array<int>")


def _groups(near: np.ndarray) -> np.ndarray:
    """Per row of a symmetric matrix of links, the first row that can be reached from it."""
    first = np.full(len(near), -1)
    for start in range(len(near)):
        if first[start] < 0:
            first[start], reached = start, [start]
            while reached:
                new = np.flatnonzero(near[reached.pop()] & (first < 0))
                first[new] = start
                reached += new.tolist()
    return first


def _count_links(cosine: float) -> callable:
    """A column function over the vectors that meet in a bucket of one table.

    Per linked vector: its node, how many vectors it is linked to, and a node
    that its links lead to. A pair that already met in an earlier table is left
    to that table, and one of the same part to the group where the part is alone.
    """

    def count(table: int, alone: bool, rows: pa.StructArray, part: np.ndarray) -> list[dict]:
        vectors = _matrix(rows.field("vector"))
        near = np.triu(vectors @ vectors.T >= cosine, 1)
        near |= near.T
        linked = np.flatnonzero(near.any(axis=1))
        if not len(linked):
            return []
        near, rows, part = near[np.ix_(linked, linked)], rows.take(pa.array(linked)), part[linked]
        if not alone:
            near &= part[:, None] != part[None, :]
        for keys in rows.field("keys").flatten().to_numpy().reshape(len(linked), -1).T[:table]:
            near &= keys[:, None] != keys[None, :]
        node, links = rows.field("node").to_numpy(), near @ rows.field("copies").to_numpy()
        return [{"node": n, "links": k, "root": r} for n, k, r in zip(node, links, node[_groups(near)]) if k]

    def apply(table: pa.Array, alone: pa.Array, members: pa.Array) -> pa.Array:
        rows, ends = members.flatten(), np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))
        vectors, part = rows.field("row"), rows.field("part").to_numpy()
        found = [count(t, a, vectors.slice(start, end - start), part[start:end])
                 for t, a, start, end in zip(table.to_pylist(), alone.to_pylist(), [0, *ends[:-1]], ends)]
        return pa.array(found, pa.list_(pa.struct([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])))

    apply.__annotations__ = {name: pa.Array for name in ("table", "alone", "members", "return")}
    return arrow_udf(apply, "array<struct<node: bigint, links: bigint, root: bigint>>")


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE,
                 recall: float = RECALL) -> DataFrame:
    """Per row: its id, ``n_links`` (other vectors at least this similar) and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the own one included.
    Equal vectors are hashed and compared once, and counted as often as they
    occur. Vectors that are null or zero, or hold null or infinite components or
    NaN, are linked with nothing, and so are vectors of different sizes. A row
    without an id counts as a link; its component is null if no member has an id.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    projections, tables = table_sizes(rows.count(), cosine, recall)
    nodes = (rows.where(usable).groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
             .select("*", F.monotonically_increasing_id().alias("node"), bucket_keys(projections, tables)("vector").alias("keys"))
             .checkpoint())
    filed = nodes.select("*", F.size("vector").alias("size"), F.posexplode("keys").alias("table", "key"))
    met = meetings(filed, ["size", "table", "key"], F.struct("node", "copies", "keys", "vector"), F.col("node"), MEETING_ROWS)
    counts = (met.select(F.explode(_count_links(cosine)("table", "alone", "members")).alias("found")).select("found.*")
              .groupBy("node").agg(F.sum("links").alias("links"), F.min("root").alias("root"), F.collect_set("root").alias("roots"))
              .checkpoint())
    # Buckets have joined most of a component already, so only their roots are left to be joined.
    joined = connected_components(counts.select("root", F.explode("roots").alias("other")), "root", "other").toDF("root", "final")
    placed = (nodes.join(counts.drop("roots"), "node", "left").withColumn("root", F.coalesce("root", "node")).join(joined, "root", "left")
              .select("vector", "least", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("final", "root").alias("final")))
    components = placed.groupBy("final").agg(F.min("least").alias("component_id"))
    known = placed.join(components, "final").select(F.xxhash64("vector").alias("hash"), F.col("vector").alias("known"),
                                                    "n_links", "component_id")
    # Hashes come first among the keys, as numbers sort faster than vectors.
    same = usable & (F.xxhash64("vector") == F.col("hash")) & (F.col("vector") == F.col("known"))
    return rows.join(known, same, "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("known").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def near_vector_report(spark, data_dir: str) -> DataFrame:
    """Links and component of every embedding, and whether it is the one to keep."""
    found = near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.select("*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
