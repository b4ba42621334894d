"""Click-flow queries over a data folder holding the click topic copy.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame. Functions whose job writes tables
(quarantine, reports, history) keep them in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowtally.operators import clicks as ck
from flowtally.operators import reports as rp
from flowtally.operators.history import visitor_history
from flowtally.session import use_utc
from flowtally.sources.tables import read_table


def click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "click_messages")


def valid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, widened clicks, one per topic record."""
    return ck.widen_clicks(ck.parse_clicks(click_messages(spark, data_dir)))


def parse_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ck.parse_clicks(click_messages(spark, data_dir))


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ck.click_rejects(click_messages(spark, data_dir))


def widen_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_clicks(spark, data_dir).select(
        "msg_partition", "msg_offset", "user_id", "channel_id", "address",
        "month_key", "day_key", "hour_key", "hits", "event_time")


def flag_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ck.flag_visits(valid_clicks(spark, data_dir))


def expand_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    carry = ("channel_id", "user_id", "address", "network", "browser", "hits")
    flagged = ck.flag_visits(valid_clicks(spark, data_dir),
                             keep=("address", "network", "browser", "hits",
                                   "hour_key", "day_key", "month_key"))
    return ck.expand_grains(flagged, carry).select(
        "msg_partition", "msg_offset", "grain", "period", "channel_id", "user_id", "address",
        "network", "browser", "hits", "f", "is_new", "is_old")


def channel_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = parse_clicks(spark, data_dir)
    return clicks.groupBy("channel_id").agg(F.sum("hits").alias("visited"))


def channel_pvuv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    report = rp.traffic_report(valid_clicks(spark, data_dir), grains=("hour",))
    return report.select("channel_id", "period", "pv", "uv")


def channel_pvuv(spark: SparkSession, data_dir: str) -> DataFrame:
    report = rp.traffic_report(valid_clicks(spark, data_dir))
    return report.select("channel_id", "grain", "period", "pv", "uv")


def channel_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    report = rp.traffic_report(valid_clicks(spark, data_dir))
    return report.select("channel_id", "grain", "period", "new_count", "old_count")


def _breakdown(spark: SparkSession, data_dir: str, dim: str, name: str) -> DataFrame:
    report = rp.traffic_report(valid_clicks(spark, data_dir), dim)
    return report.select("channel_id", F.col(dim).alias(name), "grain", "period", *rp.MEASURES)


def channel_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _breakdown(spark, data_dir, "address", "area")


def channel_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return _breakdown(spark, data_dir, "network", "network")


def channel_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    return _breakdown(spark, data_dir, "browser", "browser")


def traffic_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return _breakdown(spark, data_dir, "source", "source")


def top_channels_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five channels by page views per UTC day (rank 1 is the highest;
    ties go to the smaller channel id as text)."""
    daily = rp.traffic_report(valid_clicks(spark, data_dir), grains=("day",))
    return rp.top_channels(daily, 5)


def browser_share(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = rp.traffic_report(valid_clicks(spark, data_dir), "browser", grains=("month",))
    return rp.share_of_channel(monthly, "browser")


def first_touch_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.first_touch(valid_clicks(spark, data_dir))


def visitor_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, data_dir)
    return clicks.groupBy("user_id", "channel_id").agg(
        F.min("event_time").alias("first_visit"), F.max("event_time").alias("last_visit"),
        F.sum("hits").alias("clicks"), F.count_distinct("day_key").alias("active_days"))


def visitor_history_from_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_history(parse_clicks(spark, data_dir))


def channel_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per channel in 3-second tumbling event-time windows (batch:
    every window is closed, nothing is late)."""
    clicks = parse_clicks(spark, data_dir)
    w = F.window("event_time", "3 seconds")
    return (clicks.groupBy("channel_id", w.alias("w")).agg(F.sum("hits").alias("clicks"))
            .select("channel_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "clicks"))


def channel_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.retention(parse_clicks(spark, data_dir))
