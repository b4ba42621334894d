"""Stored tables and histories built from changes, against a plain replay of the changes one by one."""

from __future__ import annotations

import pytest

from flowtally.operators import changes as cg
from flowtally.plans import change_jobs, changes
from tests.compare import data_dir


def _replay(rows, columns):
    """Yield (change, key, state before, state after) in log order; a state is a dict of cells, None if there is no row."""
    state = {}
    for row in sorted(rows, key=lambda r: (r.log_file_no, r.log_offset, r.row_index)):
        before = state.get(row.row_key)
        if row.op == "DELETE":
            after = None
        else:
            cells = {c.name: c.value for c in row.columns if row.op == "INSERT" or c.changed}
            after = {**(before or {}), **cells} if cells else before
        state[row.row_key] = after
        yield row, row.row_key, *(None if s is None else tuple(s.get(c) for c in columns) for s in (before, after))


def _versions(rows, columns):
    found, last = [], {}
    for row, key, before, after in _replay(rows, columns):
        if before != after:
            if before is not None:
                last[key][3] = row.event_time
            if after is not None:
                number = last[key][1] + 1 if key in last else 1
                last[key] = [key, number, row.event_time, None, *after]
                found.append(last[key])
    return sorted(map(str, found))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_member_history_is_every_state_in_turn(spark, scale):
    folder = data_dir(scale)
    history = change_jobs.member_history(spark, folder)
    wanted = _versions(changes.member_changes(spark, folder).collect(), changes.MEMBER_COLUMNS[1:])
    assert history.columns == ["member_id", "version", "valid_from", "valid_to", *changes.MEMBER_COLUMNS[1:]]
    assert sorted(str(list(row)) for row in history.collect()) == wanted
    current = history.filter("valid_to IS NULL").select(*changes.MEMBER_COLUMNS)
    assert sorted(map(tuple, current.collect()), key=str) == sorted(map(tuple, changes.member_current(spark, folder).collect()), key=str)


def test_history_of_a_deleted_and_recreated_row(spark):
    def change(offset, op, **cells):
        columns = [(name, value[0], value[1]) for name, value in cells.items()]
        return ("s", "t", op, 1, offset, 0, "k", columns, f"2025-01-01 00:00:0{offset}")

    schema = ("db_name STRING, table_name STRING, op STRING, log_file_no BIGINT, log_offset BIGINT, row_index INT, row_key STRING, "
              "columns ARRAY<STRUCT<name: STRING, value: STRING, changed: BOOLEAN>>, event_time STRING")
    rows = spark.createDataFrame([
        change(1, "INSERT", a=("1", True), b=("x", True)), change(2, "UPDATE", a=("1", True)), change(3, "UPDATE", a=("2", False), b=("", True)),
        change(4, "DELETE", a=("1", False)), change(5, "DELETE", a=("1", False)), change(6, "UPDATE", b=("y", True)),
        change(7, "UPDATE", a=("9", False))], schema)
    found = cg.row_versions(rows, ["a", "b"]).orderBy("version").collect()
    assert [(r.version, r.valid_from[-1], r.valid_to and r.valid_to[-1], r.a, r.b) for r in found] == [
        (1, "1", "3", "1", "x"), (2, "3", "4", "1", ""), (3, "6", None, None, "y")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_members_by_city_move_with_their_key(spark, scale):
    folder = data_dir(scale)
    entries = changes.binlog_entries(spark, folder).filter("table_name = 'member'").collect()
    seen, held = set(), {}
    for entry in sorted(entries, key=lambda e: (int(e.log_file.rsplit(".")[-1]), e.log_offset, e.fetch_no)):
        if (entry.log_file, entry.log_offset) in seen:
            continue
        seen.add((entry.log_file, entry.log_offset))
        for row in entry.rows if entry.op in cg.CHANGE_OPS else []:
            before, after = ({c.name: c.value or "" for c in image} if image and op != entry.op else None
                             for image, op in ((row.before, "INSERT"), (row.after, "DELETE")))
            key = after and (after.get("city", ""), after.get("member_id", ""))
            since = held[key][-1] if key in held else entry.event_time
            if before:
                held.pop((before.get("city", ""), before.get("member_id", "")), None)
            if after:
                held[key] = (*key, *(after.get(c) for c in ("nick", "level", "points", "remark")), since)
    found = change_jobs.member_by_city(spark, folder)
    assert found.columns == ["city", "member_id", "nick", "level", "points", "remark", "since"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, held.values())) and held


def test_chosen_keys_route_and_fold_rows(spark):
    columns = "columns ARRAY<STRUCT<name: STRING, value: STRING, changed: BOOLEAN>>"
    schema = f"db_name STRING, table_name STRING, op STRING, log_file_no BIGINT, log_offset BIGINT, row_index INT, row_key STRING, {columns}"

    def change(offset, op, a, b, c, table="t"):
        return ("s", table, op, 1, offset, 0, a, [("a", a, False), ("b", b, False), ("c", c, True)])

    rows = spark.createDataFrame([
        change(1, "INSERT", "x:", "y", "1"), change(2, "INSERT", "x", ":y", "2"), change(3, "UPDATE", "x:", "y", "3"),
        change(4, "DELETE", "x", ":y", ""), change(5, "INSERT", "p", None, "5"), change(6, "INSERT", "p", "q", "6", table="u")], schema)
    cells = cg.apply_mutations(cg.to_mutations(cg.choose_keys(rows, {"s.t": ["a", "b"], "s.u": ["b"]}))).filter("column_name = 'c'")
    assert {(r.target_table, r.row_key, r.column_value) for r in cells.collect()} == {
        ("mysql.s.t", r"x\::y", "3"), ("mysql.s.t", "p:", "5"), ("mysql.s.u", "q", "6")}
