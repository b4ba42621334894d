"""Odd records and restarts: each gets its row or reason, and nothing is lost. All records are made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from flowtally.functions.positions import log_file_number
from flowtally.operators.changes import apply_mutations, change_rejects, parse_changes
from flowtally.operators.clicks import click_rejects, parse_clicks
from flowtally.operators.history import upsert
from flowtally.plans import clicks

TOPIC = "msg_offset BIGINT, msg_partition INT, broker_time TIMESTAMP, value STRING"


def _topic(spark, *values):
    rows = [(i, 0, None, value) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC)


def _envelope(timestamp: str, count: str = "1", entry: str = "1735689600000") -> str:
    click = json.dumps('{"channelID": 1, "userID": 2, "entryTime": %s}' % entry)
    return f'{{"count": {count}, "timestamp": {timestamp}, "message": {click}}}'


def test_odd_numbers_are_read_or_rejected(spark):
    topic = _topic(spark, _envelope("9000000000000000000"), _envelope("1735689600000.0", "2.0", "1.5e12"), _envelope("253402300800000"))
    assert [(r.msg_offset, r.hits, r.entry_ms) for r in parse_clicks(topic).withColumnsRenamed(
        {c: "entry_ms" for c in parse_clicks(topic).columns if c.startswith("entry")}).collect()] == [(1, 2, 1_500_000_000_000)]
    assert sorted((r.msg_offset, r.reason) for r in click_rejects(topic).collect()) == [(0, "bad_envelope"), (2, "bad_envelope")]


def test_text_for_numbers_and_trailing_text_are_rejected(spark):
    good = _envelope("1735689600000", "123456789012345678")
    click = '{"channelID": 1, "userID": 2}'
    inner = [json.dumps({"timestamp": 1735689600000, "message": click + rest}) for rest in ("", " x", "}", ', {"userID": 3}')]
    topic = _topic(spark, good, good + " x", good + "}", f"{good}, {good}", f"[{good}]", _envelope('"1735689600000"'), _envelope("true"),
                   _envelope("1735689600000", "9" * 30), _envelope("1735689600000", "null"), *inner)
    assert sorted((r.msg_offset, r.hits) for r in parse_clicks(topic).collect()) == [(0, 123456789012345678), (8, 1), (9, 1)]
    assert sorted((r.msg_offset, r.reason) for r in click_rejects(topic).collect()) == [
        *[(i, "bad_envelope") for i in range(1, 8)], *[(i, "bad_message") for i in range(10, 13)]]


def test_changes_with_trailing_text_or_no_column_list_are_rejected(spark):
    fields = {"eventType": "INSERT", "dbName": "d", "tableName": "t", "logFileName": "b.1", "logFileOffset": 5}
    columns = [{"columnName": "id", "columnValue": "1", "isValid": True}]
    good = json.dumps(fields | {"columnValueList": columns})
    topic = _topic(spark, good, good + " x", good + "}", f"[{good}]", json.dumps(fields | {"columnValueList": "x"}), json.dumps(fields))
    assert [r.msg_offset for r in parse_changes(topic).collect()] == [0]
    assert sorted((r.msg_offset, r.reason) for r in change_rejects(topic).collect()) == [
        (1, "bad_json"), (2, "bad_json"), (3, "bad_json"), (4, "empty_columns"), (5, "empty_columns")]


def test_long_log_file_suffix_is_no_number(spark):
    names = spark.createDataFrame([("bin.000012",), ("bin." + "9" * 20,), ("bin",), (None,)], "name STRING")
    assert [r[0] for r in names.select(log_file_number(F.col("name"))).collect()] == [12, None, None, None]


def test_column_without_a_name_deletes_nothing(spark):
    schema = ("target_table STRING, row_key STRING, op STRING, log_file_no BIGINT, log_offset BIGINT, row_index INT, "
              "column_name STRING, column_value STRING")
    put = spark.createDataFrame([("t", "1", "INSERT", 1, 1, 0, "", "x"), ("t", "1", "INSERT", 1, 1, 0, "a", "y")], schema)
    assert sorted(r.column_value for r in apply_mutations(put).collect()) == ["x", "y"]
    gone = put.union(spark.createDataFrame([("t", "1", "DELETE", 1, 2, 0, "", "")], schema))
    assert apply_mutations(gone).count() == 0


def test_upsert_adds_new_columns(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, x STRING")
    new = spark.createDataFrame([(2, "c"), (3, "d")], "k INT, y STRING")
    assert sorted(map(tuple, upsert(stored, new, ["k"]).collect())) == [(1, "a", None), (2, "b", "c"), (3, None, "d")]
