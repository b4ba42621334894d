"""The trie of conversation beginnings against one built turn by turn, on conversations made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from flowtally.llm import prefix_trie

TURNS = "conv_id BIGINT, turn INT, role STRING, text STRING, depth STRING, print INT"
SAID = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, ""), ("user", "é" * 40), ("assistant", "hello")]


def plain_trie(rows: list[tuple], branches: dict[int, tuple[int, int]]) -> set[tuple]:
    """Rows of ``trie_report``, by putting every branched conversation together."""
    own = {}
    for conv, turn, role, text in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [said[2:] for said in sorted(turns)] for conv, turns in own.items()}
    whole = {conv: tuple(own.get(base, [])[:head] + own.get(conv, [])[head:]) for conv, (base, head) in branches.items()}
    members = {}
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members.setdefault(whole[conv][:depth], []).append(conv)
    children = {node: [other for other in members if len(other) == len(node) + 1 and other[:-1] == node] for node in members}
    found = set()
    for node, convs in members.items():
        subtree = [other for other in members if other[:len(node)] == node]
        ends = ",".join(str(conv) for conv in convs if whole[conv] == node)
        found.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]),
                   sum(not children[other] for other in subtree),
                   sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in subtree if other),
                   sha256(ends.encode()).hexdigest()))
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(11)
    turns = [(conv, turn if turn else None, *pick.choice(SAID[:2 + conv % 5]))
             for conv in range(60) for turn in range(pick.choice([1, 2, 3, 4, 7]))]
    return turns + turns[:5] + [(90, 1, "user", "x" * 100_000), (91, 1, "user", "x" * 100_000)]


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame([(*row, "mine", 1) for row in [*rows, (None, 1, "user", "lost")]], TURNS).repartition(3)


def test_trie_of_stored_conversations(turns, rows):
    found = {tuple(row) for row in prefix_trie.trie_report(turns).collect()}
    assert found == plain_trie(rows, {row[0]: (row[0], 0) for row in rows})


def test_trie_of_branches_from_short_missing_and_own_bases(spark, turns, rows, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_IDS_AT_ONCE", 7)
    plan = {conv: ((conv * 7) % 70, conv % 6) for conv in {row[0] for row in rows}}
    branches = spark.createDataFrame([(conv, *part) for conv, part in plan.items()], "conv BIGINT, base BIGINT, head BIGINT")
    assert {tuple(row) for row in prefix_trie.trie_report(turns, branches).collect()} == plain_trie(rows, plan)


def test_equal_fingerprints_of_different_beginnings_are_noticed(turns, rows, monkeypatch):
    # With base zero, only the last turn counts.
    monkeypatch.setattr(prefix_trie, "BASES", (0, prefix_trie.BASES[0]))
    found = {tuple(row) for row in prefix_trie.trie_report(turns).collect()}
    assert found == plain_trie(rows, {row[0]: (row[0], 0) for row in rows})
    monkeypatch.setattr(prefix_trie, "BASES", (0,))
    with pytest.raises(RuntimeError):
        prefix_trie.prefix_trie(turns)


def test_no_conversations_give_no_nodes(turns):
    assert prefix_trie.trie_report(turns.limit(0)).count() == 0
