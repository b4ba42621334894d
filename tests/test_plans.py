"""Plan checks: batch queries stay on the JVM (no Python UDF), windows are
never without a partition key over raw clicks, filters and column pruning
reach the scan, and first-visit flags are combined before their shuffle."""

from __future__ import annotations

import pytest

from flowtally.operators.history import upsert
from flowtally.operators.reports import REPORT_DIMS, click_reports
from flowtally.plans import changes, click_jobs, clicks
from tests.compare import data_dir

BATCH = [clicks.flag_visits, clicks.channel_browser, clicks.first_touch_by_visitor, clicks.top_channels_daily,
         changes.mirror_row_view, changes.goods_current, changes.transaction_summary,
         click_jobs.late_click_profile]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_no_python_in_batch_plans(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_first_visit_flags_combine_before_shuffle(spark):
    plan = _plan(clicks.channel_pvuv(spark, data_dir("sf0.001")))
    assert "partial_min" in plan


@pytest.mark.parametrize("query", [clicks.channel_area, clicks.channel_pvuv, clicks.flag_visits], ids=lambda q: q.__name__)
def test_first_visit_flags_sort_the_visits_once(spark, query):
    """Every further sort holds all rows of a task in memory once more."""
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(changes.replication_lag(spark, data_dir("sf0.001")))
    assert "msg_key" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_replacing_a_few_whole_rows_leaves_the_table_where_it_is(spark):
    stored = spark.range(1000).selectExpr("id", "'old' AS name", "id AS n")
    new = spark.createDataFrame([(5, "new", None), (5000, "new", 1)], "id BIGINT, name STRING, n BIGINT")
    merged = upsert(stored, new.limit(2), ["id"])
    assert "FullOuter" not in _plan(merged)
    assert sorted(map(tuple, merged.filter("name = 'new'").collect()), key=str) == [(5, "new", None), (5000, "new", 1)]
    assert merged.count() == 1001


def test_click_reports_count_hours_before_days_and_months(spark):
    """Else every visit is grouped once for each grain and breakdown."""
    plan = click_reports(clicks.valid_clicks(spark, data_dir("sf0.001")))._jdf.queryExecution().optimizedPlan().toString()
    visits = plan[plan.index("Expand"):]
    assert "Generate inline" not in visits and all(d in visits for d in REPORT_DIMS)


@pytest.mark.parametrize("query", [clicks.parse_clicks, clicks.channel_area], ids=lambda q: q.__name__)
def test_records_are_spread_before_copies_are_looked_for(spark, query):
    """A sort before the first shuffle would hold a task's whole part of the input in memory."""
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "Sort" not in plan[plan.rindex("Exchange"):]
