"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is composed of three parts: the normaliser (a space becomes the
space mark, one is put in front), an arc for each vocabulary piece, and byte arcs
for characters outside the vocabulary. A text is encoded by the path of least
cost, in the tropical semiring: costs add along a path, and the least wins.

In a unigram model an arc costs minus the piece's score. A byte-pair model has no
such costs, but its result is the only path on which every piece and every two
neighbours stay as they are when merged again; so an arc costs nothing after a
piece that it may follow, and is closed after others. Both give the library's ids.

All words of a few megabytes of text advance through the transducer together, one
character at a time, as numpy arrays. A text without any spaces is a single word:
right, but slower.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import sentencepiece_model_pb2

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_WORDS = 200_000
GROUP_BYTES = 4_000_000

_UNIGRAM, _NORMAL, _BYTE, _USER = 1, 1, 6, 4


@dataclass(frozen=True)
class Vocabulary:
    """What the transducer needs of a model file."""
    scores: dict[str, tuple[int, float]]
    byte_ids: list[int]
    surfaces: list[bytes]
    unigram: bool


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a model file on the driver, by default ``MODEL_FILE`` in the folder that TOKENIZER_DIR names.

    Only models that leave characters as they are, mark the start of the text
    with a space and fall back to bytes are supported; others raise an error.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("the model's normaliser changes texts; only one that keeps them is supported")
    byte_ids = [i for i, piece in enumerate(model.pieces) if piece.type == _BYTE]
    if len(byte_ids) != 256:
        raise ValueError("the model has no byte pieces")
    surfaces = [piece.piece.replace(SPACE, " ").encode() if piece.type in (_NORMAL, _USER) else b""
                for piece in model.pieces]
    for byte, i in enumerate(byte_ids):
        surfaces[i] = bytes([byte])
    scores = {piece.piece: (i, piece.score) for i, piece in enumerate(model.pieces) if piece.type == _NORMAL}
    return Vocabulary(scores, byte_ids, surfaces, model.trainer_spec.model_type == _UNIGRAM)


class Table:
    """Numbers by integer key, for whole arrays of keys; a missing key gives ``default``."""

    def __init__(self, entries: dict[int, float], default: float, kind: type):
        keys = np.fromiter(entries, np.int32, len(entries))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.int32(2**31 - 1))
        self.values = np.append(np.fromiter(entries.values(), kind, len(entries))[order], kind(default))
        self.default = kind(default)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], self.default)


def _last_merge(piece: str, scores: dict[str, tuple[int, float]]) -> list[str] | None:
    """The two parts that merging joins last, or None if it never makes this piece."""
    parts = list(piece)
    while len(parts) > 2:
        made = [scores.get(a + b, (0, -inf))[1] for a, b in pairwise(parts)]
        best = max(made)
        if best == -inf:
            return None
        at = made.index(best)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Transducer:
    """Encodes many words at once by their paths of least cost.

    Built once, on the driver; tasks receive its arrays.
    """

    def __init__(self, vocabulary: Vocabulary):
        scores = vocabulary.scores
        self.unigram, self.byte_ids = vocabulary.unigram, np.array(vocabulary.byte_ids, np.int32)
        self.size = len(vocabulary.surfaces)
        self.cost = np.zeros(self.size)
        self.unknown_cost = 10 - min((score for _, score in scores.values()), default=0)
        letters = sorted({letter for piece in scores for letter in piece})
        if not scores.keys() >= set(letters):
            raise ValueError("a character of a piece is not a piece itself")
        self.letters = np.zeros(0x110000, np.int32)
        self.letters[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in scores)
        self.words = re.compile(r"(?s).+" if crossing else rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self._add_arcs(scores)
        if self.unigram:
            for i, score in scores.values():
                self.cost[i] = -score
        else:
            self._add_merges(scores)

    def _add_arcs(self, scores: dict[str, tuple[int, float]]) -> None:
        """Number the beginnings of pieces as states; a letter leads from one to the next."""
        states, steps = {"": 0}, {}
        for piece in scores:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in states:
                    states[piece[:end]] = len(states)
                    steps[states[piece[:end - 1]], int(self.letters[ord(piece[end - 1])])] = states[piece[:end]]
        self.width = int(self.letters.max()) + 1
        if max(len(states) * self.width, self.size ** 2) >= 2**31:
            raise ValueError("the vocabulary is too large")
        self.steps = Table({state * self.width + letter: to for (state, letter), to in steps.items()}, -1, np.int32)
        self.piece = np.full(len(states), -1, np.int32)
        for piece, (i, _) in scores.items():
            self.piece[states[piece]] = i

    def _add_merges(self, scores: dict[str, tuple[int, float]]) -> None:
        """For byte-pair models: when each piece is made, of which two, and what any two neighbours become."""
        joins = {}
        self.made = np.full(self.size, -inf)
        self.left, self.right = np.zeros((2, self.size), np.int32)
        for piece, (i, score) in scores.items():
            for cut in range(1, len(piece)):
                if piece[:cut] in scores and piece[cut:] in scores:
                    joins[scores[piece[:cut]][0] * self.size + scores[piece[cut:]][0]] = -score
            if len(piece) > 1:
                halves = _last_merge(piece, scores)
                if halves:
                    self.made[i] = -score
                    self.left[i], self.right[i] = (scores[half][0] for half in halves)
                else:
                    self.piece[self.piece == i] = -1
        self.joins = Table(joins, inf, np.float64)

    def _may_follow(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between pieces x and y alone.

        Goes back in time from the finished pieces: of the two parts at the
        border, the one made later is taken apart. The border is lost if the two
        would have joined before either became part of something else.
        """
        apart, at = np.ones(len(x), bool), np.arange(len(x))
        x_until, y_until = np.full(len(x), inf), np.full(len(x), inf)
        while len(at):
            joined = self.joins[x * self.size + y]
            lost = (joined < x_until) & (joined <= y_until)
            apart[at[lost]] = False
            on = ~lost & (np.maximum(self.made[x], self.made[y]) > -inf)
            at, x, y, x_until, y_until = at[on], x[on], y[on], x_until[on], y_until[on]
            x_made, y_made = self.made[x], self.made[y]
            later = x_made > y_made
            x_until, y_until = np.where(later, x_made, x_until), np.where(later, y_until, y_made)
            x, y = np.where(later, self.right[x], x), np.where(later, y, self.left[y])
        return apart

    def _arcs(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every arc; -1 is the piece of a character that falls back to bytes."""
        start = np.flatnonzero(letters == 0)
        found = [(start, start + 1, np.full(len(start), -1, np.int32))]
        start, length = np.flatnonzero(letters > 0), 0
        state = np.zeros(len(start), np.int32)
        while len(start):
            letter = letters[start + length]
            state = np.where(letter > 0, self.steps[state * self.width + letter], -1)
            length += 1
            start, state = start[state >= 0], state[state >= 0]
            piece = self.piece[state]
            found.append((start[piece >= 0], start[piece >= 0] + length, piece[piece >= 0]))
        return tuple(map(np.concatenate, zip(*found)))

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids, as int32 bytes, of pieces of text in which no vocabulary piece crosses either end."""
        if not words:
            return []
        # Every word is followed by a place for its last node, which no arc leaves.
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        last = np.cumsum(sizes + 1) - 1
        first = last - sizes
        letters = self.letters[codes]
        letters[last] = -1
        start, end, piece = self._arcs(letters)
        depth = (np.arange(len(codes)) - np.repeat(first, sizes + 1)).astype(np.min_scalar_type(sizes.max()))
        order = np.argsort(depth[start], kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        edges = np.append(0, np.cumsum(np.bincount(depth[start])))
        cost, back, by = np.full(len(codes), inf), np.zeros(len(codes), np.int64), np.full(len(codes), -1, np.int32)
        cost[first] = 0
        for low, high in pairwise(edges):
            a, b, p = start[low:high], end[low:high], piece[low:high]
            total = cost[a] + np.where(p < 0, self.unknown_cost, self.cost[p])
            better = total < cost[b]
            a, b, p, total = a[better], b[better], p[better], total[better]
            if not self.unigram:
                open_ = (by[a] < 0) | (p < 0)
                open_[~open_] = self._may_follow(by[a[~open_]], p[~open_])
                a, b, p, total = a[open_], b[open_], p[open_], total[open_]
            cost[b], back[b], by[b] = total, a, p
        used, node = np.zeros(len(codes), bool), last[sizes > 0]
        while len(node):
            used[node] = True
            node = back[node]
            node = node[depth[node] > 0]
        return self._ids(codes, np.flatnonzero(used), back, by, last)

    def _ids(self, codes: np.ndarray, nodes: np.ndarray, back: np.ndarray, by: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Read the ids off the used nodes, word by word."""
        ids, letter = by[nodes].astype(np.int32), codes[back[nodes]]
        unknown = ids < 0
        counts = np.where(unknown, 1 + (letter >= 0x80) + (letter >= 0x800) + (letter >= 0x10000), 1)
        spelled = letter[unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ids, counts)
        ids[np.repeat(unknown, counts)] = self.byte_ids[np.frombuffer(spelled, np.uint8)]
        ends = 4 * np.append(0, np.cumsum(counts))[np.searchsorted(nodes, last, "right")]
        whole = ids.tobytes()
        return [whole[low:high] for low, high in pairwise([0, *ends.tolist()])]


def _encoder(transducer: Transducer) -> Callable[[list[str]], list[bytes]]:
    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> list[bytes]:
        split = [transducer.words.findall(f" {text}".replace(" ", SPACE)) if text else [] for text in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
        new = list(set().union(*split) - known.keys())
        known.update(zip(new, transducer.encode(new)))
        return [b"".join(map(known.__getitem__, parts)) for parts in split]

    return encode


def _groups(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    """Texts in order, in groups of some megabytes; null becomes the empty text."""
    group, size = [], 0
    for batch in batches:
        for value in batch:
            group.append(value.as_py() or "")
            size += len(group[-1])
            if size >= GROUP_BYTES:
                yield group
                group, size = [], 0
        yield group
        group, size = [], 0


def _lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The ids of a text's pieces; an empty or null text has none."""
    transducer = Transducer(vocabulary)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = _encoder(transducer)
        for group in _groups(batches):
            yield _lists(ids_of(group))

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return arrow_udf(apply, "array<int>")(text)


def _decoder(surfaces: list[bytes]) -> Callable[[list[int]], str]:
    surface = surfaces.__getitem__
    return lambda ids: b"".join(map(surface, ids)).removeprefix(b" ").decode(errors="replace")


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that ids stand for, without the space put in front; null becomes the empty text.

    Control pieces have no text. Decoding an encoded text gives that text back,
    but for the space mark itself, which becomes a space.
    """
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_of = _decoder(vocabulary.surfaces)
        for batch in batches:
            yield pa.array((text_of(row.as_py() or []) for row in batch), pa.string(), size=len(batch))

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return arrow_udf(apply, "string")(ids)


def encoded_documents(docs: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its piece ids, their number, and whether they decode to the text.

    One function does both, so that a task needs one Python process and moves each text once.
    """
    transducer, surfaces = Transducer(vocabulary), vocabulary.surfaces

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of, text_of = _encoder(transducer), _decoder(surfaces)
        for group in _groups(batches):
            ids = ids_of(group)
            same = [text_of(np.frombuffer(found, np.int32).tolist()) == text for found, text in zip(ids, group)]
            yield pa.StructArray.from_arrays([_lists(ids), pa.array(same, pa.bool_())], ["ids", "same"])

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    both = arrow_udf(apply, "ids array<int>, same boolean").asNondeterministic()
    found = docs.select(doc_id, both(F.col(text)).alias("found"))
    return found.select(doc_id, F.col("found.ids").alias("piece_ids"), F.size("found.ids").cast("long").alias("n_pieces"),
                        F.col("found.same").alias("round_trip"))


def encoded_corpus(spark, data_dir: str) -> DataFrame:
    """Every document as the ids that a language model reads."""
    return encoded_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary())
