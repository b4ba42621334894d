"""Replication edge cases on hand-made changes (made up for the test)."""

from __future__ import annotations

import random

from flowtally.operators import changes as cg

SCHEMA = ("db_name STRING, table_name STRING, op STRING, log_file_no BIGINT, log_offset BIGINT, "
          "row_index INT, row_key STRING, columns ARRAY<STRUCT<name: STRING, value: STRING, changed: BOOLEAN>>")


def _change(seq, op, key, *cols):
    columns = [("id", key, False)] + [(n, v, changed) for n, v, changed in cols]
    return ("db", "t", op, 1, seq, 0, key, columns)


# A '*' in the description marks a changed column.
CHANGES = [
    _change(1, "INSERT", "1", ("a", "x", True), ("b", "y", True)),
    _change(2, "UPDATE", "1", ("a", "decoy", False), ("b", "z", True)),   # -> a=x, b=z
    _change(3, "INSERT", "2", ("a", "x", True)),
    _change(4, "UPDATE", "2", ("a", "decoy", False)),                     # -> a=x
    _change(5, "INSERT", "3", ("a", "x", True)),
    _change(6, "DELETE", "3", ("a", "x", False)),                         # -> absent
    _change(7, "INSERT", "4", ("a", "x", True), ("b", "y", True)),
    _change(8, "DELETE", "4"),
    _change(9, "INSERT", "4", ("a", "w", True)),                          # -> a=w only
    _change(10, "UPDATE", "5", ("a", "x", True)),                         # -> partial row a=x
    _change(11, "DELETE", "6"),                                           # -> absent
]

EXPECTED = {
    ("1", "id"): "1", ("1", "a"): "x", ("1", "b"): "z",
    ("2", "id"): "2", ("2", "a"): "x",
    ("4", "id"): "4", ("4", "a"): "w",
    ("5", "a"): "x",
}


def _mirror(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {(r.row_key, r.column_name): r.column_value
            for r in cg.apply_mutations(cg.to_mutations(df)).collect()}


def test_cases_fold_to_expected_rows(spark):
    assert _mirror(spark, CHANGES) == EXPECTED


def test_order_and_copies_do_not_matter(spark):
    rng = random.Random(7)
    shuffled = CHANGES + rng.sample(CHANGES, 5)
    rng.shuffle(shuffled)
    assert _mirror(spark, shuffled) == EXPECTED


def test_matches_sequential_replay(spark):
    rng = random.Random(11)
    rows = []
    for seq in range(1, 300):
        key = str(rng.randint(1, 12))
        op = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        cols = [(c, f"{c}{seq}", rng.random() < 0.5) for c in ("a", "b", "c")]
        rows.append(("db", "t", op, 999999 + seq // 100, seq % 100, seq % 3, key, [("id", key, False)] + cols))
    model: dict[str, dict[str, str]] = {}
    for _, _, op, _, _, _, key, cols in sorted(rows, key=lambda r: (r[3], r[4], r[5])):
        if op == "DELETE":
            model.pop(key, None)
        elif op == "INSERT":
            model.setdefault(key, {}).update({n: v for n, v, _ in cols})
        else:
            changed = {n: v for n, v, c in cols if c}
            if changed:
                model.setdefault(key, {}).update(changed)
    expected = {(k, n): v for k, cells in model.items() for n, v in cells.items()}
    rng.shuffle(rows)
    assert _mirror(spark, rows) == expected


def test_log_file_numbers_compare_as_numbers(spark):
    rows = [("db", "t", "INSERT", 999999, 5, 0, "1", [("id", "1", True), ("a", "old", True)]),
            ("db", "t", "UPDATE", 1000000, 1, 0, "1", [("id", "1", False), ("a", "new", True)])]
    assert _mirror(spark, rows)[("1", "a")] == "new"
