"""Near-duplicate vectors against a comparison of all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from flowtally.llm import embedding_dedup

ROWS = "vec_id BIGINT, embedding ARRAY<FLOAT>, node STRING, links INT"


def plain_links(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable id of every vector."""
    unit = {}
    for key, vector in rows:
        values = np.array([np.nan if x is None else x for x in vector or []], np.float32).astype(float)
        if np.isfinite(values).all() and values.any():
            unit[key] = values / np.linalg.norm(values)
    near = {key: [other for other in unit if key in unit and other != key and len(unit[key]) == len(unit[other])
                  and unit[key] @ unit[other] >= 0.95] for key, _ in rows}
    root = {key: key for key in near}
    for _ in near:
        root = {key: min([root[key], *(root[other] for other in near[key])]) for key in near}
    return {key: (len(near[key]), root[key]) for key in near}


def made_up_vectors() -> list[tuple]:
    random = np.random.default_rng(4)
    rows = [random.standard_normal(16) for _ in range(150)]
    rows += [rows[i % 9] + random.standard_normal(16) * 0.05 for i in range(120)]
    rows += [rows[0]] * 12 + [rows[1] * 1000]
    # A chain: each links with the next, its ends don't link.
    rows += [np.eye(16)[0] * np.cos(a) + np.eye(16)[1] * np.sin(a) for a in np.arange(12) * 0.25]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0], [2.0], [-1.0], [1.0, 0.0]]
    return [(i, None if row is None else [None if x is None else float(x) for x in row]) for i, row in enumerate(rows + odd)]


def test_links_match_comparison_of_all_pairs(spark, monkeypatch):
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*row, "mine", 1) for row in rows], ROWS).repartition(3)
    wanted = plain_links(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(vectors).collect()} == wanted
    # Several tables with small, crowded buckets.
    monkeypatch.setattr(embedding_dedup, "COMPANY", 4)
    monkeypatch.setattr(embedding_dedup, "MEETING_ROWS", 5)
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(vectors, recall=0.99999).collect()}
    assert found == wanted


def test_repeated_and_missing_ids(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.1]), (3, [0.0, 1.0]), (3, [0.0, 1.0]), (None, [0.1, 1.0])]
    found = embedding_dedup.near_vectors(spark.createDataFrame([(*row, "", 1) for row in rows], ROWS)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in found) == [(0, 1, 0), (0, 1, 0), (0, 2, 3), (3, 2, 3), (3, 2, 3)]


def test_no_vectors(spark):
    assert embedding_dedup.near_vectors(spark.createDataFrame([], ROWS)).count() == 0


def test_tables_grow_slowly_with_the_input():
    sizes = [embedding_dedup.table_sizes(n) for n in (0, 10**4, 10**6, 10**9)]
    assert sizes == sorted(sizes) and sizes[-1][1] < 100
