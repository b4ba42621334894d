"""Queries whose answers are approximate or formatted: checked against exact
results within their stated tolerance, or by an exact round trip."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from flowtally.operators import clicks as ck
from flowtally.plans import click_jobs, clicks
from tests.compare import data_dir


def test_uv_estimate_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = {(r.channel_id, r.day): (r.pv, r.uv_estimate)
              for r in click_jobs.channel_uv_approx(spark, folder).collect()}
    exact = {(r.channel_id, r.period): (r.pv, r.uv) for r in clicks.channel_pvuv(spark, folder)
             .filter("grain = 'day'").collect()}
    assert approx.keys() == exact.keys()
    for key, (pv, uv) in exact.items():
        assert approx[key][0] == pv
        assert abs(approx[key][1] - uv) <= 0.05 * uv


def test_delay_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    messages = spark.read.parquet(f"{folder}/click_messages.parquet")
    valid = ck.decode_clicks(messages).filter("reason IS NULL").dropDuplicates(["msg_partition", "msg_offset"])
    delays = valid.select(
        F.date_format("broker_time", "yyyyMMdd").alias("day"),
        (F.unix_millis("broker_time") - F.unix_millis("event_time")).alias("d")).collect()
    per_day: dict[str, list[int]] = {}
    for r in delays:
        per_day.setdefault(r.day, []).append(r.d)
    got = {r.day: r for r in click_jobs.ingest_delay_quantiles(spark, folder).collect()}
    assert got.keys() == per_day.keys()
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        assert got[day].clicks == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = getattr(got[day], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_envelopes_round_trip(spark):
    folder = data_dir("odd")
    original = clicks.parse_clicks(spark, folder)
    republished = click_jobs.click_envelope_roundtrip(spark, folder)
    messages = republished.withColumn("broker_time", F.current_timestamp())
    again = ck.parse_clicks(messages)
    assert sorted(map(tuple, again.select(*ck.CLICK_COLUMNS).collect())) == \
        sorted(map(tuple, original.collect()))
