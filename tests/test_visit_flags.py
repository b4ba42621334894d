"""First-visit flags and reports on small hand-worked clicks (made up for
the test), including period boundaries, ties and first-touch attribution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowtally.operators import clicks as ck
from flowtally.operators import reports as rp
from flowtally.operators.history import stored_last_visits
from flowtally.plans.click_jobs import run_backfill

UTC = dt.timezone.utc

# (offset, user, channel, browser, hits, event time UTC)
CLICKS = [
    (1, "u1", "c1", "A", 1, dt.datetime(2023, 12, 31, 22, 10, 0, tzinfo=UTC)),
    (2, "u1", "c1", "B", 1, dt.datetime(2023, 12, 31, 22, 59, 59, tzinfo=UTC)),
    (3, "u1", "c1", "B", 2, dt.datetime(2023, 12, 31, 23, 0, 0, tzinfo=UTC)),
    (4, "u2", "c1", "A", 1, dt.datetime(2023, 12, 31, 23, 30, 0, tzinfo=UTC)),
    (5, "u1", "c1", "A", 1, dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=UTC)),
    (6, "u1", "c1", "B", 1, dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=UTC)),
    (7, "u1", "c2", "A", 1, dt.datetime(2024, 1, 1, 0, 5, 0, tzinfo=UTC)),
    (8, "u1", "c1", "B", 1, dt.datetime(2024, 1, 2, 9, 0, 0, tzinfo=UTC)),
]
# is_new, is_hour_new, is_day_new, is_month_new per offset
EXPECTED_FLAGS = {
    1: (1, 1, 1, 1), 2: (0, 0, 0, 0), 3: (0, 1, 0, 0), 4: (1, 1, 1, 1),
    5: (0, 1, 1, 1), 6: (0, 0, 0, 0), 7: (1, 1, 1, 1), 8: (0, 1, 1, 0),
}
# (grain, period) -> pv, uv, new_count, old_count for channel c1
EXPECTED_C1 = {
    ("hour", "2023123122"): (2, 1, 1, 0), ("hour", "2023123123"): (3, 2, 1, 1),
    ("hour", "2024010100"): (2, 1, 0, 1), ("hour", "2024010209"): (1, 1, 0, 1),
    ("day", "20231231"): (5, 2, 2, 0), ("day", "20240101"): (2, 1, 0, 1), ("day", "20240102"): (1, 1, 0, 1),
    ("month", "202312"): (5, 2, 2, 0), ("month", "202401"): (3, 1, 0, 1),
}


def _clicks(spark, rows=CLICKS):
    df = spark.createDataFrame(
        [(0, o, u, c, b, h, t) for o, u, c, b, h, t in rows],
        "msg_partition INT, msg_offset BIGINT, user_id STRING, channel_id STRING, browser STRING, "
        "hits BIGINT, event_time TIMESTAMP")
    return ck.widen_clicks(df.withColumns({
        "country": F.lit("X"), "province": F.lit(None).cast("string"), "city": F.col("browser"),
        "network": F.lit(None).cast("string"), "source": F.lit("s")}))


def test_flags_follow_period_boundaries(spark):
    flags = ck.flag_visits(_clicks(spark)).collect()
    got = {r.msg_offset: (r.is_new, r.is_hour_new, r.is_day_new, r.is_month_new) for r in flags}
    assert got == EXPECTED_FLAGS


def test_channel_report_per_grain(spark):
    report = rp.traffic_report(_clicks(spark)).filter("channel_id = 'c1'").collect()
    got = {(r.grain, r.period): (r.pv, r.uv, r.new_count, r.old_count) for r in report}
    assert got == EXPECTED_C1


def test_first_touch_attribution(spark):
    report = rp.traffic_report(_clicks(spark), "browser").filter(
        "channel_id = 'c1' AND grain = 'month' AND period = '202312' AND browser = 'B'").collect()
    assert [(r.pv, r.uv) for r in report] == [(3, 0)]


def test_reports_obey_laws(spark):
    rows = rp.click_reports(_clicks(spark)).collect()
    pvuv = {(r.channel_id, r.grain, r.period): (r.pv, r.uv) for r in rows if r.report == "channel_pvuv"}
    fresh = {(r.channel_id, r.grain, r.period): (r.new_count, r.old_count)
             for r in rows if r.report == "channel_freshness"}
    for key, (_, uv) in pvuv.items():
        assert uv == sum(fresh[key])
    for report in ("channel_area", "channel_network", "channel_browser"):
        sums = {}
        for r in rows:
            if r.report == report:
                pv, uv = sums.get((r.channel_id, r.grain, r.period), (0, 0))
                sums[(r.channel_id, r.grain, r.period)] = (pv + r.pv, uv + r.uv)
        assert sums == pvuv
    for channel in ("c1", "c2"):
        per_grain = {g: sum(pv for (c, gg, _), (pv, _) in pvuv.items() if c == channel and gg == g)
                     for g in ("hour", "day", "month")}
        assert len(set(per_grain.values())) == 1


def test_ties_break_by_partition_and_offset(spark):
    same = dt.datetime(2024, 5, 1, 10, 0, 0, tzinfo=UTC)
    rows = [(20, "u9", "c9", "late-offset", 1, same), (10, "u9", "c9", "early-offset", 1, same)]
    flags = {r.msg_offset: r.is_new for r in ck.flag_visits(_clicks(spark, rows)).collect()}
    assert flags == {10: 1, 20: 0}


def test_history_seeds_flags(spark):
    # u1 last visited c1 at 2023-12-31 22:30: no click is new, the 22h hour is not new again.
    history = spark.createDataFrame(
        [("u1:c1", None, None, int(dt.datetime(2023, 12, 31, 22, 30, tzinfo=UTC).timestamp() * 1000))],
        "row_key STRING, user_id STRING, channel_id STRING, last_visited_ms BIGINT")
    flags = ck.flag_visits(_clicks(spark), history=stored_last_visits(history)).collect()
    got = {r.msg_offset: (r.is_new, r.is_hour_new, r.is_day_new, r.is_month_new) for r in flags}
    assert got[1] == (0, 0, 0, 0)
    assert got[3] == (0, 1, 0, 0)
    assert got[4] == (1, 1, 1, 1)
    assert got[5] == (0, 1, 1, 1)


def test_daily_backfill_equals_batch_for_ids_with_colons_and_resumes(spark, scratch):
    rows = [(i, f"u{i % 3}:{i % 2}", "c" if i % 2 else "c:1", ["A", "1:A", ":", None][i % 4], 1, dt.datetime(2024, 1, 1 + i % 3, i % 5, tzinfo=UTC))
            for i in range(24)]
    clicks = _clicks(spark, rows).withColumn("network", F.col("browser"))
    wanted = sorted(map(str, rp.click_reports(clicks).select(*rp.REPORT_COLUMNS).collect()))
    stored = clicks.withColumns({c: F.lit(None).cast("string") for c in ("category_id", "product_id")} | {
        c: F.lit(None).cast("bigint") for c in ("entry_time", "leave_time")})
    for _ in range(2):
        assert sorted(map(str, run_backfill(stored, scratch).select(*rp.REPORT_COLUMNS).collect())) == wanted
