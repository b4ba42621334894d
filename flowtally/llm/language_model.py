"""Scoring texts with a hashed maximum-entropy language model.

The chance of a word is the chance of its class after the words before it, times
its share of that class. A class is chosen in two steps, a group and then a member
of it, each by a softmax over weights of hashed features: the previous word, the
classes of the previous two, and the class of the third word back. The most frequent
words are a class each; the others fall into classes by their first letters. Weights are trained by
gradient updates in every task, averaged after each round. Every training text is
used once.

The model grows with its corpus: classes with the distinct words, rows of weights
with the tokens. Word counts are exact and never broadcast. A block of documents
asks, for each of its words once, the task in charge of that range of word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from flowtally.llm.repeats import BLOCK_BYTES, mixed

ROUNDS = 2
RATE = 0.12
LEAST_WIDTH, MOST_WIDTH = 8, 40
LEAST_ROWS, MOST_ROWS = 1 << 12, 1 << 20

_LETTERS = 1024
_BLOCKS_A_BUCKET = 16
_BYTES_AT_ONCE = 1 << 18
_CHOICES_AT_ONCE = 1 << 12
_ROWS_AT_ONCE = 64
_FEW = 5
_TOKENS_A_ROW = 8
_MOST_SCORE = 80
_END = b"\n"
_ASKED = "bucket bigint, block bigint, words binary, counts binary, letters binary"
_COUNTED = ("block bigint, bucket bigint, counts binary, tokens bigint, words bigint, mass array<double>, "
            "top array<struct<n: bigint, word: bigint, letters: int>>")


def _pieces(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Texts in order, a bounded number of bytes at a time unless one is longer."""
    piece, size = [], 0
    for value in texts:
        piece.append(value.as_py())
        size += len(piece[-1]) + 1
        if size >= _BYTES_AT_ONCE:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and the end of each text, a number for the first letters of each, and where texts start."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.binary()).cast(pa.string(), safe=False)))
    found = parts.flatten().cast(pa.binary())
    is_word = pc.greater(pc.binary_length(found), 0)  # space around a text leaves empty parts
    found = found.filter(is_word).dictionary_encode()
    # Each different word is hashed once.
    different = pa.ListArray.from_arrays(pa.array([0, len(found.dictionary)], pa.int32()), found.dictionary)
    text = b" ".join([_END, pc.binary_join(different, b" ")[0].as_py(), b""])
    keys = np.frombuffer(b"".join(map(xxhash.xxh64_digest, text.split(b" ")[:-1])), np.uint64)
    text, sizes = np.frombuffer(text, np.uint8), np.concatenate([[len(_END)], pc.binary_length(found.dictionary).to_numpy()]) + 1
    first = np.cumsum(sizes) - sizes
    letters = (mixed(text[first].astype(np.uint64) * np.uint64(256) + text[first + 1]) % np.uint64(_LETTERS)).astype(np.uint16)
    ends = np.concatenate([[0], np.cumsum(is_word.to_numpy(zero_copy_only=False))])[parts.offsets.to_numpy()]
    word = np.insert(found.indices.to_numpy() + 1, ends[1:], 0)
    return keys[word], letters[word], ends[:-1] + np.arange(len(texts))


@dataclass(frozen=True)
class Counts:
    """Training totals: tokens, distinct words, the most frequent words, and the mass of the others by first letters."""
    tokens: int
    words: int
    head: np.ndarray
    head_counts: np.ndarray
    letter_mass: np.ndarray

    @property
    def width(self) -> int:
        """Choices in each of the two steps, so classes are its square."""
        return int(np.clip(round(self.words ** 0.2), LEAST_WIDTH, MOST_WIDTH))

    @property
    def rows(self) -> int:
        """Rows of weights; hashed features share all but the constant ones."""
        return int(np.clip(16 * self.tokens ** 0.5, LEAST_ROWS, MOST_ROWS))

    @property
    def tail(self) -> int:
        """Classes of the words that have none of their own."""
        return self.width ** 2 - len(self.head)

    def mass(self) -> np.ndarray:
        """Tokens of each class, and one for each of its words."""
        return np.concatenate([self.head_counts, np.bincount(np.arange(_LETTERS) % self.tail, self.letter_mass, self.tail)])

    def classes(self, keys: np.ndarray, letters: np.ndarray) -> np.ndarray:
        tail = letters.astype(np.int64) % self.tail + len(self.head)
        if not len(self.head):
            return tail
        order = np.argsort(self.head)
        near = order[np.minimum(np.searchsorted(self.head[order], keys), len(self.head) - 1)]
        return np.where(self.head[near] == keys, near, tail)

    def first_weights(self) -> np.ndarray:
        """The constant features start at the frequencies of groups and of their members; all else at zero."""
        weights, mass = np.zeros((self.rows, self.width), np.float32), (self.mass() + 1).reshape(self.width, -1)
        weights[0] = np.log(mass.sum(axis=1) / mass.sum())
        weights[1:self.width + 1] = np.log(mass / mass.sum(axis=1, keepdims=True))
        return weights

    def choices(self, keys: np.ndarray, starts: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the groups of all tokens, then for their members: the rows of weights in force, and what was chosen."""
        def before(values: np.ndarray, places: int) -> np.ndarray:
            found = np.zeros(len(values), np.uint64)
            found[places:] = values[:-places]
            for place in range(places):  # nothing comes before the start of a text
                found[np.minimum(starts + place, len(found) - 1)] = 0
            return found

        group, member = np.divmod(classes, self.width)
        kinds = classes.astype(np.uint64) + np.uint64(1)
        seen = np.stack([mixed(before(keys, 1) + np.uint64(1)),
                         mixed((before(kinds, 1) << np.uint64(16) | before(kinds, 2)) + np.uint64(1 << 32)),
                         mixed(before(kinds, 3) + np.uint64(1 << 33))])
        seen = np.concatenate([seen, mixed(seen + (group + 1).astype(np.uint64))], axis=1)
        shared = np.uint64(self.rows - self.width - 1)
        features = np.empty((len(seen) + 1, 2 * len(keys)), np.int32)
        features[0] = np.concatenate([np.zeros_like(group), group + 1])
        features[1:] = ((seen >> np.uint64(32)) * shared >> np.uint64(32)) + np.uint64(self.width + 1)
        return features, np.concatenate([group, member])


def _scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = weights.take(features[0], axis=0)
    for rows in features[1:]:
        scores += weights.take(rows, axis=0)
    return np.clip(scores, -_MOST_SCORE, _MOST_SCORE, out=scores)


def _log_chances(weights: np.ndarray, features: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the chance of each choice made."""
    scores = _scores(weights, features)
    made = scores[np.arange(len(chosen)), chosen]
    return made - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32))


def _update(weights: np.ndarray, pulled: np.ndarray, met: np.ndarray, features: np.ndarray, chosen: np.ndarray) -> None:
    """One gradient step on a batch, in place; rows that were pulled often move less."""
    # Row and place in one number: sorting these is faster than asking for an order.
    order = np.sort(features.ravel().astype(np.int64) << 32 | np.arange(features.size))
    rows, place = order >> 32, order & 0xFFFFFFFF
    is_first = np.concatenate([[True], rows[1:] != rows[:-1]])
    number, row = np.cumsum(is_first) - 1, rows[is_first]
    slots = np.empty_like(number)
    slots[place] = number
    # Each row is fetched and stored once, however many choices it takes part in.
    own = weights.take(row, axis=0)
    pull = _scores(own, slots.reshape(features.shape))
    np.exp(pull, out=pull)
    pull *= (-1 / (pull @ np.ones(pull.shape[1], np.float32)))[:, None]
    pull[np.arange(len(chosen)), chosen] += 1
    # Most rows have one choice or few, whose pulls are added row by row; sums by column pay for many.
    first = np.flatnonzero(is_first)
    choice, times = np.tile(np.arange(len(chosen)), len(features)).take(place), np.diff(first, append=len(rows))
    step, many = pull.take(choice[first], axis=0), times > _FEW
    for nth in range(1, _FEW):
        few = np.flatnonzero((times > nth) & ~many)
        step[few] += pull.take(choice[first[few] + nth], axis=0)
    if many.any():
        more, starts = choice[np.repeat(many, times)], np.cumsum(times[many]) - times[many]
        step[many] = np.stack([np.add.reduceat(column.take(more), starts) for column in pull.T.copy()], axis=1)
    strength = pulled[row] + np.einsum("ij,ij->i", step, step) / step.shape[1]
    pulled[row] = strength
    met[row] += times
    step *= (RATE / np.sqrt(strength))[:, None]
    own += step
    whole = np.dtype((np.void, own.strides[0]))  # numpy copies rows faster as single values
    weights.view(whole)[row, 0] = own.view(whole)[:, 0]


def _moved(own: np.ndarray, weights: np.ndarray, met: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How far ``own`` went from ``weights``, in ranges of rows, without ranges that no choice met."""
    for at in range(0, len(own), _ROWS_AT_ONCE):
        part = slice(at, at + _ROWS_AT_ONCE)
        if met[part].any():
            yield pa.record_batch({"at": pa.array([at], pa.int32()), "met": pa.array([met[part].tobytes()], pa.binary()),
                                   "moved": pa.array([(own[part] - weights[part]).astype(np.float16).tobytes()], pa.binary())})


def _train_round(texts: DataFrame, counts: Counts, weights: np.ndarray) -> np.ndarray:
    """Update ``weights`` on each partition of ``texts``; average each row by how often partitions met it."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, pulled, met = weights.copy(), np.full(len(weights), 1e-3, np.float32), np.zeros(len(weights), np.float32)
        for batch in batches:
            for piece in _pieces(batch.column(0)):
                keys, letters, starts = _tokens(piece)
                features, chosen = counts.choices(keys, starts, counts.classes(keys, letters))
                # Every batch takes choices from all over the piece, groups and members alike.
                parts = -(-len(chosen) // _CHOICES_AT_ONCE)
                for part in range(parts):
                    _update(own, pulled, met, features[:, part::parts], chosen[part::parts])
        yield from _moved(own, weights, met)

    def average(table: pa.Table) -> pa.Table:
        total = sums = 0
        for met, moved in zip(table["met"], table["moved"]):
            met = np.frombuffer(met.as_py(), np.float32).astype(np.float64)[:, None]
            total, sums = total + met, sums + met * np.frombuffer(moved.as_py(), np.float16).reshape(len(met), -1)
        mean = (sums / np.maximum(total, 1)).astype(np.float32)
        return pa.table({"at": table["at"][:1], "moved": pa.array([mean.tobytes()], pa.binary())})

    learned = weights.copy()
    for row in (texts.mapInArrow(update, "at int, met binary, moved binary")
                .groupBy("at").applyInArrow(average, "at int, moved binary").toLocalIterator()):
        moved = np.frombuffer(row["moved"], np.float32).reshape(-1, weights.shape[1])
        learned[row["at"]:row["at"] + len(moved)] += moved
    return learned


def _count(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block and bucket, the training counts of the words asked for, in order; and a row of totals per bucket."""

    def ask(table: pa.Table) -> pa.Table:
        found = [_tokens(piece) for piece in _pieces(table["body"])]
        keys, place, number = np.unique(np.concatenate([keys for keys, _, _ in found]), return_index=True, return_inverse=True)
        sizes = np.concatenate([np.diff(starts, append=len(keys)) for keys, _, starts in found])
        learned = np.repeat(~table["held_out"].to_numpy(), sizes)
        counts = np.bincount(number, learned, len(keys)).astype(np.int64)
        letters = np.concatenate([letters for _, letters, _ in found])[place]
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(keys)])]
        return pa.table({"bucket": bucket[cuts], "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()),
                         **{name: pa.array([values[part].tobytes() for part in parts], pa.binary())
                            for name, values in (("words", keys), ("counts", counts), ("letters", letters))}})

    def add(table: pa.Table) -> pa.Table:
        keys, counts, letters = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in
                                 (("words", np.uint64), ("counts", np.int64), ("letters", np.uint16)))
        words, place, number = np.unique(keys, return_index=True, return_inverse=True)
        total = np.bincount(number, counts, len(words)).astype(np.int64)
        known = total > 0
        mass = np.bincount(letters[place][known], total[known] + 1, _LETTERS)
        top = np.lexsort((words, -total))[:MOST_WIDTH ** 2 // 2]
        ends = np.cumsum([len(value) // 8 for value in table["words"].to_pylist()])
        rows = [{"block": block, "bucket": bucket, "counts": part.tobytes()} for block, bucket, part in
                zip(table["block"].to_pylist(), table["bucket"].to_pylist(), np.split(total[number], ends[:-1]))]
        rows.append({"block": -1, "tokens": int(total.sum()), "words": int(known.sum()), "mass": mass.tolist(),
                     "top": [{"n": int(total[i]), "word": int(words[i].view(np.int64)),
                              "letters": int(letters[place[i]])} for i in top if total[i]]})
        return pa.Table.from_pylist(rows, schema=pa.schema([
            ("block", pa.int64()), ("bucket", pa.int64()), ("counts", pa.binary()), ("tokens", pa.int64()), ("words", pa.int64()),
            ("mass", pa.list_(pa.float64())), ("top", pa.list_(pa.struct([("n", pa.int64()), ("word", pa.int64()), ("letters", pa.int32())])))]))

    return blocks.groupBy("block").applyInArrow(ask, _ASKED).groupBy("bucket").applyInArrow(add, _COUNTED)


def _totals(counted: DataFrame) -> Counts:
    totals = counted.where("block = -1")
    tokens, words = totals.agg(F.sum("tokens"), F.sum("words")).first()
    mass = np.zeros(_LETTERS)
    for row in totals.select(F.posexplode("mass").alias("letters", "n")).groupBy("letters").agg(F.sum("n").alias("n")).collect():
        mass[row["letters"]] = row["n"]
    counts = Counts(tokens or 0, words or 0, np.zeros(0, np.uint64), np.zeros(0), mass)
    top = (totals.select(F.explode("top").alias("t")).select("t.*").orderBy(F.desc("n"), "word")
           .limit(counts.width ** 2 // 2).collect())
    for row in top:  # a class of its own takes a word out of the others
        mass[row["letters"]] -= row["n"] + 1
    return Counts(counts.tokens, counts.words, np.array([row["word"] for row in top], np.int64).view(np.uint64),
                  np.array([row["n"] for row in top], np.float64), mass)


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with its log10 probability, learning from rows where ``held_out`` is not true.

    A-Z count as lower case; each text has its words and one end as tokens.
    ``n_known`` tokens occur in the training texts, which have ``train_tokens``
    in all. ``base_score`` is the probability under word frequencies with one
    added; ``score`` is the model's. An unseen word counts as the one unknown
    word of its class. Null texts count as empty. Words are told apart by 64-bit
    hashes.
    """
    rows = docs.select(F.col(doc_id).alias("doc"), F.coalesce(text, F.lit("")).cast("binary").alias("body"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = (rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // BLOCK_BYTES + 1
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc", "body"), F.lit(size)))
    counted = _count(blocks, size // _BLOCKS_A_BUCKET + 1).checkpoint()
    counts = _totals(counted)
    weights = counts.first_weights()
    # A task sees each row often enough to be worth sending back, so what tasks send stays in proportion to the texts.
    tasks = counts.tokens // (ROUNDS * _TOKENS_A_ROW * counts.rows) + 1
    for number in range(ROUNDS):
        turn = F.pmod(F.xxhash64("body"), F.lit(ROUNDS)) == number
        weights = _train_round(rows.where(~F.col("held_out") & turn).select("body").coalesce(tasks), counts, weights)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = [_tokens(piece) for piece in _pieces(table["body"])]
        parts = sorted(zip(answers["bucket"].to_pylist(), answers["counts"].to_pylist()))
        known = np.frombuffer(b"".join(part for _, part in parts), np.int64)
        if found:
            known = known[np.unique(np.concatenate([keys for keys, _, _ in found]), return_inverse=True)[1]]
        made, at, mass = [], 0, counts.mass()
        for keys, letters, starts in found:
            seen, at = known[at:at + len(keys)], at + len(keys)
            classes = counts.classes(keys, letters)
            features, chosen = counts.choices(keys, starts, classes)
            chance = np.empty(len(chosen))
            for first in range(0, len(chosen), _CHOICES_AT_ONCE):
                part = slice(first, first + _CHOICES_AT_ONCE)
                chance[part] = _log_chances(weights, features[:, part], chosen[part])
            chance = chance[:len(keys)] + chance[len(keys):]
            chance += np.where(classes >= len(counts.head), np.log((seen + 1) / (mass[classes] + 1)), 0)
            base = np.log10((seen + 1) / (counts.tokens + counts.words + 1))
            made.append((np.diff(starts, append=len(keys)), np.add.reduceat((seen > 0).astype(np.int64), starts),
                         np.full(len(starts), counts.tokens), np.add.reduceat(base, starts), np.add.reduceat(chance, starts) / np.log(10)))
        names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
        kinds = (pa.int64(),) * 3 + (pa.float64(),) * 2
        return pa.table({"doc": table["doc"], "held_out": table["held_out"],
                         **{name: pa.array(np.concatenate([part[i] for part in made]) if made else [], kinds[i])
                            for i, name in enumerate(names)}})

    kind = dict(rows.dtypes)["doc"]
    answers = counted.where("block >= 0").select("block", "bucket", "counts")
    return (blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
        .withColumnRenamed("doc", doc_id))


def text_scores(spark, data_dir: str) -> DataFrame:
    """Log probability of every document, by a model that has not seen a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out)
