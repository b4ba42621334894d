"""Spelling variants against a comparison of all words, on words made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from flowtally.llm import spelling

DOCS = "doc_id BIGINT, text STRING, word STRING, gram INT"


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    capitals = {c: c + 32 for c in range(65, 91)}
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", (text or "").translate(capitals)))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    forms = {word: min(others, key=lambda o: (-counts[o], o)) for word, others in near.items() if others}
    forms = {word: form for word, form in forms.items() if counts[form] >= 5 * counts[word]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {(word, forms.get(word), root(word), n, len(near[word]), counts.get(forms.get(word))) for word, n in counts.items()}


def texts_with_errors() -> list[str | None]:
    pick = random.Random(3)
    stems = ["".join(pick.choice(["con", "tion", "ab", "é", "e", "aa", "Über", "st"]) for _ in range(pick.randrange(3, 7))) for _ in range(60)]
    words = stems + ["aaaaaaa", "aaaaaa", "aaaaaab", "b" * 3000, "b" * 2999]
    spelled = []
    for word in words:
        spelled += [word] * pick.choice([5, 30, 160])
        for _ in range(4):
            at = pick.randrange(len(word))
            spelled += [word[:at] + pick.choice(["", "x", word[at] + "e"]) + word[at + 1:]] * pick.choice([4, 5, 6, 30])
    spelled += ["chainaa"] * 150 + ["chainab"] * 30 + ["chainbb"] * 5
    pick.shuffle(spelled)
    return [None, "", "7 ×÷ 8", *[pick.choice([" ", "\n", "1", ", "]).join(spelled[i::9]) for i in range(9)]]


def test_variants_match_comparison_of_all_words(spark, monkeypatch):
    texts = texts_with_errors()
    docs = spark.createDataFrame([(i, text, "mine", 1) for i, text in enumerate(texts)], DOCS).repartition(3)
    wanted = plain_variants(texts)
    assert len({row[2] for row in wanted}) < len(wanted) and any(row[1] and row[2] != row[1] for row in wanted)
    assert {tuple(row) for row in spelling.spelling_report(docs).collect()} == wanted
    monkeypatch.setattr(spelling, "FEW_WORDS", 2)
    monkeypatch.setattr(spelling, "MEETING_ROWS", 3)
    assert {tuple(row) for row in spelling.spelling_report(docs).collect()} == wanted


def test_texts_without_words_have_no_variants(spark):
    docs = spark.createDataFrame([(1, None, "", 1), (2, "a b c", "", 1)], DOCS)
    assert spelling.spelling_report(docs).count() == 0


def test_words_that_meet_twice_make_the_same_pair():
    rows = [{"part": 0, "row": {"word": word, "n": n, "home": True}} for word, n in (("letter", 9), ("better", 7), ("setter", 5))]
    here, there = spelling._near_words(pa.array([rows, rows[::-1]])).to_pylist()
    assert len(here) == 3 and sorted(map(str, here)) == sorted(map(str, there))
