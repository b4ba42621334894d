"""Each text operator against a plain version of its rule, on small rows made up for the test."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from flowtally.llm import (chat, decontamination, fingerprints, language_model, passages, pieces, quality, repeats, secrets,
                           simhash, suffixes)
from flowtally.llm.components import connected_components

DOCS = "doc_id BIGINT, text STRING, result STRING, kinds INT"
RANDOM = random.Random(5)
WORDS = ["tion", "Eau", "für", "ñandú", "the", "of", "日本", "and", "x1", "\U0001F600"]


def prose(n: int) -> str:
    return "".join(RANDOM.choice(WORDS) + RANDOM.choice("     \n\t,") for _ in range(n))


SHARED = prose(90)
TEXTS = [None, "", " ", "one", SHARED, SHARED, f"{prose(30)} {SHARED} {prose(30)}", SHARED[40:], prose(70) + SHARED[:200],
         "a " * 300, "a " * 200 + "b", prose(3000), *[SHARED + f" end{i}" for i in range(6)]]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies, and columns named like the operators' own."""
    return spark.createDataFrame([(i, text, "mine", 7) for i, text in enumerate(TEXTS)], DOCS).repartition(3)


def test_near_duplicates_match_all_pairs(spark, docs):
    def print_of(text: str) -> int:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [print_of(text) for text in TEXTS]
    root = list(range(len(TEXTS)))
    for _ in TEXTS:
        root = [min(root[j] for j in range(len(TEXTS)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(TEXTS))]
    found = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], root[i]) for i in range(len(TEXTS))}
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_buckets_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    values = [sum(1 << b for b in RANDOM.sample(range(64), 2)) - 2**63 for _ in range(60)]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in set(values)], "bits BIGINT"))
    assert connected_components(links).select("root").distinct().count() == 1


def test_components_follow_long_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a INT, b INT")
    assert dict(map(tuple, connected_components(chain).collect())) == {**dict.fromkeys(range(1, 41), 0), 101: 100}


@pytest.mark.parametrize("matcher, units", [(passages.WordPassages(), bytes.split), (suffixes.ByteStrings(), bytes)])
def test_repeats_match_a_plain_search(docs, monkeypatch, matcher, units):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2_000)

    def finish(text: bytes, lost: np.ndarray) -> dict:
        return {"lost": np.flatnonzero(repeats.units_lost(lost, matcher.length, len(units(text)))).tolist()}

    earlier, expected = set(), {}
    for i, text in enumerate(TEXTS):
        own = units((text or "").encode())
        windows = [tuple(own[k:k + 50]) for k in range(len(own) - 49)]
        expected[i] = sorted({k + n for k, w in enumerate(windows) if w in earlier for n in range(50)})
        earlier.update(windows)
    found = repeats.without_repeats(docs, matcher, finish, "lost array<bigint>")
    assert {r.doc_id: r.lost for r in found.collect()} == expected and any(expected.values())
    assert repeats.without_repeats(docs.limit(0), matcher, finish, "lost array<bigint>").count() == 0


def test_test_passages_and_their_places(spark, docs):
    items = [("q1", "What IS the-answer?"), ("q2", " ".join(f"w{i}" for i in range(14))), ("q3", "..")]
    rows = spark.createDataFrame([(0, "so: what is, the answer! é"), (1, "é " + " ".join(f"W{i}" for i in range(2, 13))),
                                  (2, "w1 w2 w3"), (3, None)], "doc_id INT, text STRING")
    found = {r.doc_id: r.f for r in rows.select("doc_id", decontamination.test_overlap(F.col("text"), items).alias("f")).collect()}
    assert [(f.n_words, f.n_hit, f.items) for _, f in sorted(found.items())] == [(6, 4, ["q1"]), (12, 11, ["q2"]), (3, 0, []), (0, 0, [])]
    assert [tuple(s) for s in found[0].spans] == [(4, 23)] and found[1].spans[0].start == 2
    assert [r.doc_id for r in decontamination.keep_clean(rows, items).collect()] == [2, 3]
    assert decontamination.keep_clean(docs, []).count() == len(TEXTS)


def test_a_test_set_in_parts_gives_the_same_overlap_as_a_plain_search(spark, monkeypatch):
    chance = random.Random(11)

    def words(n: int) -> list[str]:
        return [chance.choice("abc") for _ in range(n)]

    items = [(f"q{i}", " ".join(words(chance.choice([0, 3, 6, 11, 12])))) for i in range(30)] + [(None, " ".join(words(10)))]
    texts = [words(n) for n in (0, 2, 9, 10, 40, 400, 3000)]
    expected = {}
    for i, text in enumerate(texts):
        hit, owners = set(), set()
        for item, passage in items:
            own = passage.split()
            for start in range(max(1, len(own) - 9) if own else 0):
                window = own[start:start + 10]
                for at in range(len(text) - len(window) + 1):
                    if text[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        owners.update({item} - {None})
        expected[i] = (len(text), len(hit), sorted(owners))
    rows = spark.createDataFrame([(i, " ".join(text), i) for i, text in enumerate(texts)], "doc_id INT, text STRING, more INT")
    for size in (10_000, 150):
        monkeypatch.setattr(decontamination, "PART_CHARS", size)
        found = decontamination.with_overlap(rows, items, "found").select("doc_id", "found.n_words", "found.n_hit", "found.items")
        assert {row.doc_id: tuple(row[1:]) for row in found.collect()} == expected
        assert {row.doc_id for row in decontamination.keep_clean(rows, items).collect()} == {i for i, f in expected.items() if not f[1]}


def test_secrets_are_found_through_the_index(spark):
    # Made-up credentials.
    texts = ["\U0001F600 My_Password = 'abc123xyz' secret=token:abcdefg", "AKIA" + "Q" * 16, "f" * 23 + " " + "0a" * 12,
             "token: abc", None, "apikey:ABCDEF api_key=ABCDEF", "gho_" + "Z" * 36]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts[:1])], "id INT, text STRING, text_key STRING")
    found = {r.id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(rows).collect()}
    assert found == {0: [("assign", 5, 26)], 1: [("access", 0, 20)], 2: [("hex", 24, 48)], 3: [], 4: [],
                     5: [("assign", 0, 13), ("assign", 14, 28)], 6: [("github", 0, 40)], 7: [("assign", 5, 26)]}
    assert secrets.trigram_query("[0-9a-f]{24,}") == [] and secrets.trigram_query("AKIA[A-Z]+") == [{"aki", "kia"}]
    assert secrets.keep_without_secrets(rows).columns == rows.columns


def test_chats_read_back_as_written(spark):
    hard = "\\<|end|> \\\\<|text|>\n<|<|turn|>\\"  # made-up text full of control strings
    rows = [(1, 1, "assistant", hard), (1, 0, "user", hard), (2, 0, "assistant", None), (3, 0, None, "x"), (3, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id INT, turn INT, role STRING, text STRING")
    found = {r.conv_id: r for r in chat.chat_digests(turns).collect()}
    assert found[1].turns_sha256 == sha256(f"user\n{hard}\nassistant\n{hard}\n".encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(hard), sha256(hard.encode()).hexdigest())
    assert [(found[i].n_turns, found[i].in_order) for i in (1, 2, 3)] == [(2, True), (1, False), (2, False)]


def test_pieces_equal_the_library_and_decode(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = pieces.encoded_documents(docs, pieces.read_vocabulary(path)).collect()
    assert all(r.piece_ids == library.encode(TEXTS[r.doc_id] or "") and r.round_trip for r in found) and len(found) == len(TEXTS)


def test_any_row_of_pieces_is_merged_like_the_library():
    """Pieces in random order, and characters that fall back to bytes; made up for the test."""
    vocabulary = pieces.read_vocabulary()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    known = [*vocabulary.scores, "\0", "\n", "\U00012345"]
    texts = ["".join(RANDOM.choices(known, k=6)) for _ in range(5000)] + ["a" * 2000, " " * 300]
    found = pieces._encoder(pieces.Transducer(vocabulary))(texts)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == library.encode(texts)


def test_quality_model_grades_unseen_texts(spark):
    def row(i: int) -> tuple:
        kind = i % 3
        text = prose(40 + i % 50)
        return i, [f"{text} vile", "!! ".join(text.upper().split()), text][kind], int(kind != 1), int(kind == 0)

    rows = spark.createDataFrame([row(i) for i in range(600)], "doc_id INT, text STRING, quality INT, toxic INT")
    model = quality.train(rows.where("doc_id < 400"), rows)
    unseen = rows.where("doc_id >= 400")
    kept = {r.doc_id for r in quality.keep_good(unseen, model).collect()}
    good = {i for i in range(400, 600) if i % 3 == 2}
    assert len(kept ^ good) <= 4
    assert list(model.thresholds) == sorted(model.thresholds)
    assert quality.keep_good(rows, quality.train(rows, rows.limit(0))).columns == rows.columns


def test_language_model_beats_word_frequencies_on_unseen_texts(spark):
    chance = random.Random(7)

    def text(i: int) -> str:
        one, other = ("ab", "cd") if i % 2 else ("xy", "zw")
        return " ".join(chance.choice((one, other)) + chance.choice("123") for _ in range(60))

    rows = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(300, None), (301, "Unseen")], "doc_id INT, text STRING")
    scored = language_model.score_texts(rows, F.col("doc_id") % 5 == 1).collect()
    held = [r for r in scored if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in scored if r.doc_id >= 300} == {300: (1, 1), 301: (2, 1)}
    tokens = sum(61 if r.doc_id < 300 else 1 for r in scored if not r.held_out)
    assert {r.train_tokens for r in scored} == {tokens}


def test_fingerprints_agree_for_equal_texts_and_partly_for_edits(spark):
    terms = [f"{a}{b}" for a in "abcdefghij" for b in re.findall(".", "klmnopqrst")]
    texts = [" ".join(RANDOM.sample(terms, 40)) for _ in range(40)]
    rows = spark.createDataFrame([*enumerate(texts), (40, texts[0]), (41, texts[0] + " ak"), (42, None), (43, "")], "doc_id INT, text STRING")
    words = fingerprints.lexicon(rows, most=0.9)
    found = fingerprints.fingerprints(rows, words)
    pairs = found.toDF("a", "x").where("a = 0").join(found.toDF("b", "y"))
    alike = {r.b: r.likeness for r in pairs.select("b", fingerprints.likeness("x", "y").alias("likeness")).collect()}
    assert alike[40] == 1 and alike[41] > 0.8 and max(alike[i] for i in range(1, 40)) < 0.5 and len(alike) == 44
    assert found.where("doc_id IN (42, 43)").select("fingerprint").distinct().count() == 1


def test_a_text_copied_to_a_third_of_the_rows_keeps_its_terms(spark):
    terms = [f"t{i}" for i in range(1000)]
    texts = [" ".join(RANDOM.sample(terms, 40)) for _ in range(60)]
    rows = spark.createDataFrame([*enumerate(texts + texts[:1] * 30), (90, texts[0] + " " + texts[1].split()[0])], "doc_id INT, text STRING")
    found = fingerprints.fingerprints(rows, fingerprints.lexicon(rows)).where("doc_id IN (0, 90)")
    pair = found.toDF("a", "x").where("a = 0").join(found.toDF("b", "y").where("b = 90"))
    assert pair.select(fingerprints.likeness("x", "y")).first()[0] > 0.8


def test_rows_of_weights_are_averaged_over_the_partitions_that_saw_them(spark):
    none = np.zeros(0, np.uint64)
    counts = language_model.Counts(0, 0, none, none.astype(float), np.zeros(language_model._LETTERS))
    weights = np.zeros((counts.rows, counts.width), np.float32)

    def learned(texts: list[str]) -> np.ndarray:
        parts = spark.sparkContext.parallelize([(bytearray(text.encode()),) for text in texts], len(texts))
        return language_model._train_round(spark.createDataFrame(parts, "body BINARY"), counts, weights)

    keys, letters, starts = language_model._tokens([b"rare word"])
    after_rare = counts.choices(keys, starts, counts.classes(keys, letters))[0][1, 1]
    alone = learned(["rare word"])[after_rare]
    assert alone.any() and np.allclose(learned(["rare word", "some other", "some other", "some other"])[after_rare], alone)


def test_language_model_update_fetches_each_row_of_weights_once():
    fetched = []

    class Watched(np.ndarray):
        def take(self, rows, axis=None):
            fetched.extend(rows)
            return np.asarray(self).take(rows, axis=axis)

    random = np.random.default_rng(1)
    features, chosen = random.integers(0, 60, (4, 100)).astype(np.int32) ** 2 // 60, random.integers(0, 8, 100)
    before = random.normal(size=(60, 8)).astype(np.float32)
    weights, pulled, met = before.copy().view(Watched), np.ones(60, np.float32), np.zeros(60, np.float32)
    language_model._update(weights, pulled, met, features, chosen)

    chances = np.exp(before[features].sum(axis=0))
    pull, step = np.eye(8)[chosen] - chances / chances.sum(axis=1, keepdims=True), np.zeros((60, 8))
    for rows in features:
        for row, way in zip(rows, pull):
            step[row] += way
    plain = before + language_model.RATE * step / np.sqrt(1 + (step ** 2).mean(axis=1, keepdims=True))
    assert np.allclose(weights, plain, atol=1e-5)
    assert (met == np.bincount(features.ravel(), minlength=60)).all()
    assert sorted(fetched) == sorted(set(features.ravel()))


def test_language_model_compares_each_row_of_weights_once():
    compared = []

    class Watched(np.ndarray):
        def __sub__(self, other):
            compared.append(len(self))
            return np.asarray(self) - other

    before = np.zeros((1000, 8), np.float32)
    after, met = before + np.arange(1000, dtype=np.float32)[:, None], np.ones(1000, np.float32)
    met[:language_model._ROWS_AT_ONCE] = 0
    sent = [row for batch in language_model._moved(after.view(Watched), before, met) for row in batch.to_pylist()]
    assert sent[0]["at"] == language_model._ROWS_AT_ONCE
    assert b"".join(row["moved"] for row in sent) == after[sent[0]["at"]:].astype(np.float16).tobytes()
    assert sum(compared) <= len(after)


def test_language_model_tells_words_apart_as_python_does():
    # Made up for the test: odd spaces, bytes that are no UTF-8, and letters in two cases.
    texts = [b" A  b\xff\x0b", b"", b"ab ba a\x00 aB\x1c", b"\xc3\x84 \xe4 " + b"x" * 5000]
    keys, _, starts = language_model._tokens(texts)
    words = [word for text in texts for word in [*text.lower().split(), b"\n"]]
    assert starts.tolist() == [0, 3, 4, 9]
    assert len(keys) == len(words) and len(set(zip(keys.tolist(), words))) == len(set(words)) == len(set(keys.tolist()))


def test_language_model_counts_match_a_plain_version(spark):
    texts = [None, "", " \t", "One one ONE two", "É é\x85x", "three\x0btwo", *[prose(40) for _ in range(20)], "one " * 3000]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)] + [(3, texts[3])], "doc_id INT, text STRING")
    words = [(text or "").encode().lower().split() + [None] for text in texts]
    learned = [word for i, found in enumerate(words) for word in found * (2 if i == 3 else 1) if i % 4 != 2]
    counts = {word: learned.count(word) for word in set(learned)}
    scored = language_model.score_texts(rows, F.col("doc_id") % 4 == 2).collect()
    assert len(scored) == len(texts) + 1
    for row in scored:
        found = words[row.doc_id]
        base = sum(np.log10((counts.get(word, 0) + 1) / (len(learned) + len(counts) + 1)) for word in found)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(word in counts for word in found), len(learned))
        assert np.isclose(row.base_score, base) and row.score < 0
    assert language_model.score_texts(rows.limit(0), F.lit(False)).count() == 0



def test_a_common_line_in_many_surroundings_does_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(repeats, "CROWDED_ITEMS", 50)

    class Bounded(suffixes.ByteStrings):
        def covered(self, docs: np.ndarray, counts: np.ndarray, content: np.ndarray) -> np.ndarray:
            assert counts.sum() < 4000
            return super().covered(docs, counts, content)

    def finish(text: bytes, lost: np.ndarray) -> dict:
        return {"n": int(repeats.units_lost(lost, 50, len(text)).sum())}

    line = "".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyz ", k=60))
    texts = ["%060x%s%060x" % (RANDOM.getrandbits(240), line, RANDOM.getrandbits(240)) for _ in range(600)]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id INT, text STRING")
    found = {r.doc_id: r.n for r in repeats.without_repeats(rows, Bounded(), finish, "n bigint").collect()}
    earlier, expected = set(), {}
    for i, text in enumerate(texts):
        windows = [text[k:k + 50] for k in range(len(text) - 49)]
        expected[i] = len({k + n for k, w in enumerate(windows) if w in earlier for n in range(50)})
        earlier.update(windows)
    assert found == expected


def test_one_row_of_each_component_stays_where_ids_repeat(spark):
    one, two, three, four = (prose(60) for _ in range(4))
    rows = [(1, one), (1, one), (1, two), (2, two), (3, three), (None, three), (None, four), (None, four), (None, one), (4, prose(60))]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING")
    kept = sorted(simhash.keep_representatives(docs).collect(), key=str)
    assert kept == sorted(docs.where(F.col("doc_id").isin(3, 4)).collect()
                          + spark.createDataFrame([(1, one), (1, two), (None, four)], docs.schema).collect(), key=str)


def test_benchmark_items_without_an_id_still_count(spark):
    items = spark.createDataFrame([(None, "what is the answer"), ("q1", None), ("q2", "something else")], "item_id STRING, text STRING")
    docs = spark.createDataFrame([(0, "so what is the answer"), (1, "clean")], "doc_id INT, text STRING")
    found = decontamination.read_test_items(items)
    hit = docs.select(decontamination.test_overlap(F.col("text"), found).alias("f")).select("f.n_hit", "f.items").collect()
    assert [tuple(row) for row in hit] == [(4, []), (0, [])]
    assert [row.doc_id for row in decontamination.keep_clean(docs, found).collect()] == [1]
