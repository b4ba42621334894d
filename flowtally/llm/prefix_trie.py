"""A trie of shared conversation beginnings, with branched conversations.

A branch takes the first turns of a base conversation and goes on with its own
later turns. Many conversations then begin alike, and a trie over their turns
shows what is stored, sent or computed more than once.

Branched texts are never put together. Every stored turn has a reference (the
SHA-256 digest of its role and text), and every beginning of a stored
conversation has a fingerprint: a pair (hash, power) that multiplies like
strings do, so the fingerprint of head plus tail follows from those of the two
parts. Branches with equal fingerprints share a trie node. Each node then proves
that its members end in the same stored turn and come from the same parent,
which makes their whole beginnings equal; if one doesn't, all are hashed anew
with another base.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

# Fingerprints count modulo this prime; one of the bases is used for all turns.
PRIME = 2**127 - 1
BASES = (0x5DEECE66D1234567891, 0x2545F4914F6CDD1D0123, 0x9E3779B97F4A7C15F39C)

# Conversation ids that are put in order and joined at once.
_IDS_AT_ONCE = 4096


def _to_bytes(number: int) -> bytes:
    return number.to_bytes(16, "big")


def stored_turns(turns: DataFrame, base: int, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Per turn: ``conv``, ``at`` (from 1), ``ref`` (digest of role and text), ``bytes`` and ``print``.

    ``print`` is the fingerprint of the conversation up to this turn. Texts stay
    where they are read; only digests are sorted. Turns go by number, null
    first, those of equal number by role and text.
    """
    said = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"))
    brief = said.select(
        "conv", "turn", F.left("role", F.lit(64)).alias("role"), F.left("text", F.lit(64)).alias("start"),
        F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)).alias("ref"),
        F.octet_length("text").cast("long").alias("bytes"))
    kind = StructType([brief.schema["conv"], StructField("at", LongType()), StructField("ref", BinaryType()),
                       StructField("bytes", LongType()), StructField("print", BinaryType())])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, at, product = None, 0, 0
        for batch in batches:
            places, prints = [], []
            for conv, ref in zip(batch["conv"].to_pylist(), batch["ref"].to_pylist()):
                if conv != last:
                    last, at, product = conv, 0, 0
                at, product = at + 1, (product * base + int.from_bytes(ref, "big")) % PRIME
                places.append(at)
                prints.append(_to_bytes(product))
            yield pa.record_batch([batch["conv"], pa.array(places, pa.int64()), batch["ref"], batch["bytes"],
                                   pa.array(prints, pa.binary())], names=kind.names)

    return (brief.repartition("conv").sortWithinPartitions("conv", "turn", "role", "start", "ref")
            .select("conv", "ref", "bytes").mapInArrow(multiply, kind))


def _joined_print(base: int) -> callable:
    """A column function: the fingerprint of a head followed by a stored conversation's turns after its first ones."""

    def join(head: pa.Array, first: pa.Array, whole: pa.Array, length: pa.Array) -> pa.Array:
        number = lambda value: int.from_bytes(value or b"", "big")
        return pa.array([_to_bytes((number(w) + (number(h) - number(f)) * pow(base, n, PRIME)) % PRIME)
                         for h, f, w, n in zip(*(c.to_pylist() for c in (head, first, whole, length)))], pa.binary())

    join.__annotations__ = {name: pa.Array for name in ("head", "first", "whole", "length", "return")}
    return arrow_udf(join, "binary")


def _beginnings(stored: DataFrame, branches: DataFrame, base: int) -> DataFrame:
    """One row per branch and depth: ``conv, depth, print, parent, ref, bytes, ends``; depth 0 is the empty beginning."""
    heads = branches.join(stored.withColumnRenamed("conv", "base"), "base").where("at <= head")
    seams = heads.groupBy("conv").agg(F.max("at").alias("head_turns"), F.max_by("print", "at").alias("head_print"))
    firsts = stored.select("conv", F.col("at").alias("head"), F.col("print").alias("first_print"))
    cut = branches.select("conv", "head").join(seams, "conv", "left").join(firsts, ["conv", "head"], "left")
    later = stored.join(cut, "conv").where("at > head")
    tails = later.select(
        "conv", (F.coalesce("head_turns", F.lit(0)) + F.col("at") - F.col("head")).alias("depth"),
        _joined_print(base)("head_print", "first_print", "print", F.col("at") - F.col("head")).alias("print"), "ref", "bytes")
    roots = branches.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(_to_bytes(0)).alias("print"),
                            F.lit(b"").alias("ref"), F.lit(0).cast("long").alias("bytes"))
    rows = roots.union(heads.select("conv", F.col("at").alias("depth"), "print", "ref", "bytes")).union(tails)
    order = Window.partitionBy("conv").orderBy("depth")
    return rows.select("*", F.lag("print").over(order).alias("parent"),
                       F.lead("depth").over(order).isNull().alias("ends"))


def prefix_trie(turns: DataFrame, branches: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``branches`` (``conv, base, head``) says that a conversation starts with the
    first ``head`` turns of ``base`` (all if it has fewer, none if there is no
    such conversation) and goes on with its own turns after its first ``head``.
    Without it, conversations are taken as they are. Rows without a conversation
    id are left out; null roles and texts count as empty; repeated rows are
    turns like others.

    Nodes: ``depth`` and ``print`` name a node, ``conv`` is its smallest member,
    ``parent_conv`` that of its parent, ``members`` counts the conversations
    that begin so, ``children`` and ``leaves`` the nodes right below and the
    childless ones in its subtree, and ``saved`` the bytes of text that its
    subtree stores once instead of once per member. Ends: ``conv, depth, print``.
    """
    if branches is None:
        branches = (turns.select(F.col(conversation).alias("conv")).dropna().distinct()
                    .select("conv", F.col("conv").alias("base"), F.lit(0).alias("head")))
    node = ["depth", "print"]
    for base in BASES:
        stored = stored_turns(turns, base, conversation, turn, role, text).checkpoint()
        rows = _beginnings(stored, branches, base).checkpoint()
        nodes = rows.groupBy(*node).agg(
            F.min("conv").alias("conv"), F.count("*").alias("members"), F.min("parent").alias("parent"),
            ((F.min("ref") == F.max("ref")) & F.min("parent").eqNullSafe(F.max("parent"))).alias("proven")).checkpoint()
        if nodes.where("not proven").isEmpty():
            break
    else:
        raise RuntimeError("different conversations have equal fingerprints under every base")

    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print")).agg(
        F.count("*").alias("children"))
    nodes = nodes.join(below, node, "left").fillna(0, ["children"])
    # A conversation that is a node's smallest member is so at every later node on its way too. So each has one
    # depth from which it leads, and text before that depth is text that a smaller conversation stores already.
    leads = nodes.groupBy("conv").agg(F.min("depth").alias("leads_from"),
                                      F.max((F.col("children") == 0).cast("long")).alias("leaf"))
    shared = F.when(F.col("leads_from").isNull() | (F.col("depth") < F.col("leads_from")), F.col("bytes")).otherwise(0)
    from_here = Window.partitionBy("conv").orderBy(F.desc("depth"))
    sums = (rows.join(leads, "conv", "left").select(*node, "leaf", F.sum(shared).over(from_here).alias("shared"))
            .groupBy(*node).agg(F.sum(F.coalesce("leaf", F.lit(0))).alias("leaves"), F.sum("shared").alias("saved")))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv").alias("parent_conv"))
    found = nodes.join(above, ["depth", "parent"], "left").join(sums, node)
    return (found.select(*node, "conv", "parent_conv", "members", "children", "leaves", "saved"),
            rows.where("ends").select("conv", *node))


def id_digests(ends: DataFrame) -> DataFrame:
    """Per node that conversations end at: ``ends_sha256``, the digest of their ids in ascending order, comma-joined.

    Ids are joined in stretches first, and a node's stretches are hashed as they
    stream by, so a node at which millions of conversations end needs no memory.
    """
    stretch = F.floor(F.col("conv") / _IDS_AT_ONCE).alias("stretch")
    parts = ends.groupBy("depth", "print", stretch).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    kind = "depth bigint, print binary, ends_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *here, ids in zip(*(batch[name].to_pylist() for name in ("depth", "print", "ids"))):
                if here != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = here, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, state.hexdigest())])

    return (parts.repartition("depth", "print").sortWithinPartitions("depth", "print", "stretch")
            .select("depth", "print", "ids").mapInArrow(digest, kind))


def _digest_rows(rows: list[tuple[int, bytes, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.string()))],
                           names=["depth", "print", "ends_sha256"])


def trie_report(turns: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """Every trie node with its counts, the bytes it saves and a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, branches)
    none = hashlib.sha256(b"").hexdigest()
    return nodes.join(id_digests(ends), ["depth", "print"], "left").select(
        F.col("conv").cast("long").alias("conv_id"), "depth", F.col("parent_conv").cast("long").alias("parent_conv_id"),
        F.col("members").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
