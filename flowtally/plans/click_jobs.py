"""Click jobs that write tables: the full batch, incremental runs, the daily
backfill, the typed archive, and the collector.

The ``run_*`` functions take explicit input DataFrames and output folders,
for scheduling by a data team. The ``(spark, data_dir)`` functions below them
run one job over a data folder into a fresh folder under the session's
``spark.checkpoint.dir`` and return what it wrote.

Tables that are updated run after run (report totals, visitor history) are
kept as versioned snapshots (see ``flowtally.sources.storage``): run ``n``
reads the newest finished snapshot below ``n`` and writes snapshot ``n``, so
repeating a run changes nothing and a stopped backfill resumes where it
stopped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from flowtally.operators import clicks as ck
from flowtally.operators import reports as rp
from flowtally.operators.history import (
    HISTORY_COLUMNS, history_row_key, last_visits, lookup, stored_last_visits, upsert_history, visitor_history)
from flowtally.operators.monitoring import (
    channel_uv_approx as uv_approx, ingest_delay_quantiles as delay_quantiles,
    ingest_quality, late_click_profile as late_profile, offset_gaps)
from flowtally.operators.visits import peak_visitors, site_visits, stays
from flowtally.plans.clicks import click_messages, parse_clicks, valid_clicks
from flowtally.session import new_run_dir, use_utc
from flowtally.sources import storage
from flowtally.sources.messages import wrap_clicks, write_messages
from flowtally.sources.tables import read_table

COUNTER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_key", T.StringType()),
    T.StructField("channel_id", T.StringType()), T.StructField("dim", T.StringType()),
    T.StructField("period", T.StringType()),
    *[T.StructField(m, T.LongType()) for m in rp.MEASURES]])
HISTORY_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("channel_id", T.StringType()), T.StructField("last_visited_ms", T.LongType())])


def _empty(spark: SparkSession, schema: T.StructType):
    return lambda: spark.createDataFrame([], schema)


# ------------------------------------------------------------------ batch

def run_click_reports(messages: DataFrame, out_dir: str) -> dict[str, str]:
    """The whole click job over a topic copy.

    Writes ``rejects`` (quarantined records with their reason), ``reports``
    (the six report tables, one folder per report) and ``visitor_history``.
    The decoded topic is persisted once and feeds all three writes.
    """
    decoded = (ck.decode_clicks(ck.once_each(messages.select("msg_partition", "msg_offset", "value")))
               .withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        rejects = decoded.filter(F.col("reason").isNotNull()).select("msg_partition", "msg_offset", "reason", "value")
        rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
        clicks = ck.widen_clicks(decoded.filter(F.col("reason").isNull()).select(*ck.CLICK_COLUMNS))
        rp.click_reports(clicks).write.mode("overwrite").partitionBy("report").parquet(f"{out_dir}/reports")
        visitor_history(clicks).write.mode("overwrite").parquet(f"{out_dir}/visitor_history")
    finally:
        decoded.unpersist()
    return {name: f"{out_dir}/{name}" for name in ("rejects", "reports", "visitor_history")}


def read_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    return spark.read.parquet(reports_dir).select(*rp.REPORT_COLUMNS)


def click_reports_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = run_click_reports(click_messages(spark, data_dir), new_run_dir(spark, "click-reports"))
    return read_reports(spark, paths["reports"])


# ------------------------------------------------------------ incremental

def run_incremental(clicks: DataFrame, state_dir: str, version: int,
                    seed_history: DataFrame | None = None,
                    seed_counters: DataFrame | None = None) -> tuple[str, str]:
    """Apply one batch of widened clicks to stored history and report totals.

    State lives in ``state_dir/{counters,history}/v=<n>``. The batch reads
    the newest finished snapshots below ``version`` (or the seeds, or empty
    tables) and writes snapshot ``version``; a snapshot already finished is
    left alone, so a rerun of the same batch never adds twice.
    """
    spark = clicks.sparkSession
    counters_table, history_table = f"{state_dir}/counters", f"{state_dir}/history"
    if not (storage.is_finished(spark, f"{counters_table}/v={version}")
            and storage.is_finished(spark, f"{history_table}/v={version}")):
        prev_c = storage.latest_version_below(spark, counters_table, version)
        prev_h = storage.latest_version_below(spark, history_table, version)
        counters = (storage.read_version(spark, counters_table, prev_c, _empty(spark, COUNTER_SCHEMA))
                    if prev_c is not None or seed_counters is None else seed_counters)
        history = (storage.read_version(spark, history_table, prev_h, _empty(spark, HISTORY_SCHEMA))
                   if prev_h is not None or seed_history is None else seed_history)
        delta = rp.to_counters(rp.click_reports(clicks, history=stored_last_visits(history)))
        updated = rp.accumulate(counters.select(*rp.COUNTER_COLUMNS), delta)
        storage.write_version(updated, counters_table, version, partition_by=["table_name"])
        merged = upsert_history(history.select(*HISTORY_COLUMNS), visitor_history(clicks))
        storage.write_version(merged, history_table, version)
    return f"{counters_table}/v={version}", f"{history_table}/v={version}"


def read_counters(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*rp.COUNTER_COLUMNS)


def click_reports_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click topic as one new batch on top of the stored history and totals."""
    use_utc(spark)
    state = new_run_dir(spark, "click-incremental")
    history = read_table(spark, data_dir, "visitor_history")
    counters = read_table(spark, data_dir, "report_counters")
    clicks = valid_clicks(spark, data_dir)
    counters_path, _ = run_incremental(clicks, state, 1, history, counters)
    return read_counters(spark, counters_path)


# --------------------------------------------------------------- archive

def archive_clicks(clicks: DataFrame, folder: str) -> DataFrame:
    """Write typed clicks partitioned by UTC event day (``event_day``).

    Only the days present in ``clicks`` are replaced (dynamic partition
    overwrite); other days' files stay as they are.
    """
    spark = clicks.sparkSession
    day = F.date_format("event_time", "yyyyMMdd")
    rows = clicks.select(*ck.CLICK_COLUMNS, day.alias("event_day"))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.mode("overwrite").partitionBy("event_day").parquet(folder)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.read.parquet(folder)


def archive_clicks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    archived = archive_clicks(parse_clicks(spark, data_dir), new_run_dir(spark, "click-archive"))
    return archived.select("msg_partition", "msg_offset", F.col("event_day").cast("string"),
                           "channel_id", "user_id", "hits", "event_time")


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of site visits and return it."""
    visits = site_visits(stays(parse_clicks(spark, data_dir)))
    path = f"{new_run_dir(spark, 'visits')}/visits"
    visits.write.parquet(path)
    return spark.read.parquet(path)


def peak_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most visitors at the same time in every hour, from the table of site visits."""
    return peak_visitors(visitor_sessions(spark, data_dir))


# ---------------------------------------------------------------- backfill

def run_backfill(clicks: DataFrame, state_dir: str) -> DataFrame:
    """Apply the clicks one UTC day at a time, oldest first, and return the reports.

    The clicks are archived by day once. Each day then stores what it adds to
    the reports, given the visits of all earlier days, and its own last visits;
    both tables are merged when read. Finished days are skipped, so a stopped
    backfill resumes at the first unfinished day.
    """
    spark = clicks.sparkSession
    archive, reports, history = (f"{state_dir}/{name}" for name in ("archive", "reports", "history"))
    if not storage.is_finished(spark, archive):
        archive_clicks(clicks, archive)
    archived = spark.read.parquet(archive)
    # One small row per calendar day: the schedule of the backfill.
    days = sorted(int(r[0]) for r in archived.select(F.col("event_day").cast("string")).distinct().collect())
    for day in days:
        if storage.is_finished(spark, f"{history}/v={day}"):
            continue
        day_clicks = ck.widen_clicks(archived.filter(F.col("event_day") == day).drop("event_day"))
        seen = storage.read_merged(spark, history, last_visits, day)
        if seen is not None:
            seen = seen.select("user_id", "channel_id", F.col("last_visited_ms").alias("last_ms"))
        storage.write_change(rp.click_reports(day_clicks, seen), reports, day, rp.merge_reports)
        storage.write_change(visitor_history(day_clicks), history, day, last_visits)
    found = storage.read_merged(spark, reports, rp.merge_reports)
    return found if found is not None else rp.click_reports(ck.widen_clicks(clicks))


def click_backfill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_backfill(parse_clicks(spark, data_dir), new_run_dir(spark, "click-backfill")).select(*rp.REPORT_COLUMNS)


# ------------------------------------------------------------ keyed tables

def lookup_last_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = parse_clicks(spark, data_dir)
    history = read_table(spark, data_dir, "visitor_history")
    looked = lookup(clicks, history.select("row_key", F.col("last_visited_ms").alias("stored_last_ms")),
                    history_row_key(F.col("user_id"), F.col("channel_id")), "row_key",
                    ["stored_last_ms"], found="found")
    return looked.select("msg_partition", "msg_offset", "user_id", "channel_id", "found", "stored_last_ms")


def visitor_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_table(spark, data_dir, "visitor_history")
    merged = upsert_history(stored, visitor_history(parse_clicks(spark, data_dir)))
    out = new_run_dir(spark, "visitor-history")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*HISTORY_COLUMNS)


def run_channel_totals(delta: DataFrame, stored: DataFrame, table: str, version: int) -> str:
    """Add a batch's per-channel clicks to stored totals, once per version."""
    spark = delta.sparkSession
    if not storage.is_finished(spark, f"{table}/v={version}"):
        prev = storage.latest_version_below(spark, table, version)
        base = stored if prev is None else spark.read.parquet(f"{table}/v={prev}")
        s = base.select("channel_id", F.col("visited").alias("_s"))
        d = delta.select("channel_id", F.col("visited").alias("_d"))
        totals = s.join(d, "channel_id", "full_outer").select(
            "channel_id", (F.coalesce("_s", F.lit(0)) + F.coalesce("_d", F.lit(0))).alias("visited"))
        storage.write_version(totals, table, version)
    return f"{table}/v={version}"


def channel_visits_accumulated(spark: SparkSession, data_dir: str) -> DataFrame:
    counters = read_table(spark, data_dir, "report_counters")
    stored = (counters.filter(F.col("table_name") == rp.CHANNEL)
              .groupBy("channel_id").agg(F.sum(F.coalesce("pv", F.lit(0))).alias("visited")))
    delta = parse_clicks(spark, data_dir).groupBy("channel_id").agg(F.sum("hits").alias("visited"))
    table = new_run_dir(spark, "channel-totals")
    path = run_channel_totals(delta, stored, table, 1)
    return spark.read.parquet(path).select("channel_id", "visited")


def counters_to_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counters as typed report tables, one folder per report."""
    use_utc(spark)
    typed = rp.typed_counters(read_table(spark, data_dir, "report_counters"))
    out = new_run_dir(spark, "typed-counters")
    typed.write.mode("overwrite").partitionBy("table_name").parquet(out)
    return spark.read.parquet(out).select(
        "table_name", "row_key", "channel_id", "dim", "grain", "period", *rp.MEASURES)


# --------------------------------------------------------------- messages

def dedupe_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = click_messages(spark, data_dir)
    return messages.dropDuplicates(["msg_partition", "msg_offset"]).select(
        "msg_offset", "msg_partition", "broker_time", "value")


def click_envelopes(clicks: DataFrame) -> DataFrame:
    """Valid clicks back in the topic's wire format (nulls omitted)."""
    inner = F.struct(*[F.col(col).alias(wire) for wire, col in ck.CLICK_FIELDS])
    envelope = F.struct(F.col("hits").alias("count"), F.to_json(inner).alias("message"),
                        F.unix_millis("event_time").alias("timestamp"))
    return clicks.select("msg_partition", "msg_offset", F.to_json(envelope).alias("value"))


def click_envelope_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-publish valid clicks into a topic-layout folder for replay."""
    out = new_run_dir(spark, "click-envelopes")
    click_envelopes(parse_clicks(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("msg_partition", "msg_offset", "value")


def collect_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap every posted body (no validation, no dedupe) and publish it."""
    use_utc(spark)
    wrapped = wrap_clicks(read_table(spark, data_dir, "click_requests"))
    out = new_run_dir(spark, "click-topic")
    write_messages(wrapped, "json", out)
    return wrapped.select("request_id", "hits", "event_ms", "message")


# ------------------------------------------------------------------ audits

def click_ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_quality(click_messages(spark, data_dir))


def late_click_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = (ck.decode_clicks(click_messages(spark, data_dir))
              .select("reason", "msg_partition", "msg_offset", "broker_time", "event_time")
              .dropDuplicates(["msg_partition", "msg_offset"]).filter(F.col("reason").isNull()))
    return late_profile(clicks)


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = (ck.decode_clicks(click_messages(spark, data_dir))
              .select("reason", "msg_partition", "msg_offset", "broker_time", "event_time")
              .dropDuplicates(["msg_partition", "msg_offset"]).filter(F.col("reason").isNull()))
    return delay_quantiles(clicks)


def channel_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return uv_approx(valid_clicks(spark, data_dir))


def topic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records lost before they reached the stored copies of the click and the change topic."""
    use_utc(spark)
    gaps = [offset_gaps(read_table(spark, data_dir, table)).select(F.lit(topic).alias("topic"), "*")
            for topic, table in (("clicks", "click_messages"), ("changes", "change_messages"))]
    return gaps[0].unionByName(gaps[1])
