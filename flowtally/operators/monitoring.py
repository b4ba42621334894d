"""Ingest audits of the click topic: replays, rejects, lateness and delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from flowtally.operators.clicks import BAD_ENVELOPE, BAD_MESSAGE, MISSING_FIELD, decode_clicks

# Offsets per chunk when scanning a topic partition in order. A running
# maximum is computed inside a chunk and carried across chunks, so no task
# ever holds a whole partition.
OFFSET_CHUNK = 1 << 16


def ingest_quality(messages: DataFrame) -> DataFrame:
    """Per UTC day of broker time: records read, replays, valid clicks and
    rejects by reason (counted once per topic record)."""
    day = F.date_format(F.col("broker_time").cast("timestamp"), "yyyyMMdd")
    records = messages.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("records"))
    decoded = (decode_clicks(messages)
               .select(day.alias("day"), "msg_partition", "msg_offset", "reason")
               .dropDuplicates(["msg_partition", "msg_offset"]))

    def count_reason(reason: str | None) -> F.Column:
        hit = F.col("reason").isNull() if reason is None else F.col("reason").eqNullSafe(reason)
        return F.sum(hit.cast("long"))

    kept = decoded.groupBy("day").agg(
        F.count(F.lit(1)).alias("_kept"), count_reason(None).alias("valid"),
        count_reason(BAD_ENVELOPE).alias("bad_envelope"), count_reason(BAD_MESSAGE).alias("bad_message"),
        count_reason(MISSING_FIELD).alias("missing_field"))
    return records.join(kept, "day").select(
        "day", "records", (F.col("records") - F.col("_kept")).alias("replays"),
        "valid", "bad_envelope", "bad_message", "missing_field")


def late_click_profile(clicks: DataFrame, delay_ms: int = 2000, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Hourly (by broker time) count of clicks behind the event-time front.

    Within a topic partition in offset order, the front is the greatest
    event time of the earlier clicks; a click is late when it is more than
    ``delay_ms`` behind. The running maximum is computed per offset chunk and
    carried in from a one-row-per-chunk summary.
    """
    t = F.unix_millis("event_time")
    c = clicks.select("msg_partition", "msg_offset", "broker_time", t.alias("_t"),
                      F.floor(F.col("msg_offset") / chunk).alias("_chunk"))
    earlier = Window.partitionBy("msg_partition", "_chunk").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    c = c.withColumn("_front_in", F.max("_t").over(earlier))
    chunks = c.groupBy("msg_partition", "_chunk").agg(F.max("_t").alias("_chunk_max"))
    before = Window.partitionBy("msg_partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("msg_partition", "_chunk", F.max("_chunk_max").over(before).alias("_carry"))
    front = F.greatest("_front_in", "_carry")
    scored = c.join(carry, ["msg_partition", "_chunk"], "left").withColumn("_lateness", front - F.col("_t"))
    late = F.coalesce(F.col("_lateness") > delay_ms, F.lit(False))
    hour = F.date_format(F.col("broker_time").cast("timestamp"), "yyyyMMddHH")
    return scored.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum(late.cast("long")).alias("late_clicks"),
        F.max(F.when(late, F.col("_lateness"))).alias("max_lateness_ms"))


def ingest_delay_quantiles(clicks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile of broker arrival delay per UTC day.

    ``percentile_approx`` keeps a bounded sketch per day (rank error about
    n/accuracy), so the cost does not grow with the clicks of a day.
    """
    delay = F.unix_millis(F.col("broker_time").cast("timestamp")) - F.unix_millis("event_time")
    day = F.date_format(F.col("broker_time").cast("timestamp"), "yyyyMMdd")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return clicks.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("clicks"), q.alias("_q")).select(
        "day", "clicks", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def channel_uv_approx(clicks: DataFrame, rsd: float | None = None) -> DataFrame:
    """Page views and distinct visitors per channel and UTC day.

    By default the visitor count is exact: Spark plans ``count(DISTINCT)``
    as two aggregations, the first combining (channel, day, visitor) map-side,
    so a heavy visitor costs one row per task. With ``rsd`` it is a
    HyperLogLog estimate with that relative standard deviation (a fixed-size
    sketch per group); small counts can then miss by one, which exceeds a 5%
    bound below twenty visitors.
    """
    visitors = (F.count_distinct("user_id") if rsd is None
                else F.approx_count_distinct("user_id", rsd))
    return clicks.groupBy("channel_id", F.col("day_key").alias("day")).agg(
        F.sum("hits").alias("pv"), visitors.cast("double").alias("uv_estimate"))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Gaps in the offsets of each topic partition, with the arrival times of the records around them.

    Offsets are compared within blocks, and blocks by a summary of one row each,
    so no task holds a whole partition of the topic.
    """
    seen = messages.groupBy("msg_partition", "msg_offset").agg(F.min(F.col("broker_time").cast("timestamp")).alias("time")).withColumn(
        "block", F.floor(F.col("msg_offset") / OFFSET_CHUNK))
    record = F.struct(F.col("msg_offset").alias("offset"), "time")
    in_block = Window.partitionBy("msg_partition", "block").orderBy("msg_offset")
    inside = seen.select("msg_partition", F.lag(record).over(in_block).alias("before"), record.alias("after"))
    blocks = seen.groupBy("msg_partition", "block").agg(F.min(record).alias("after"), F.max(record).alias("last"))
    between = blocks.select("msg_partition", F.lag("last").over(Window.partitionBy("msg_partition").orderBy("block")).alias("before"), "after")
    gaps = inside.unionByName(between).filter(F.col("after.offset") > F.col("before.offset") + 1)
    return gaps.select("msg_partition", (F.col("before.offset") + 1).alias("first_missing"), (F.col("after.offset") - 1).alias("last_missing"),
                       (F.col("after.offset") - F.col("before.offset") - 1).alias("missing"),
                       F.col("before.time").alias("before_time"), F.col("after.time").alias("after_time"))
