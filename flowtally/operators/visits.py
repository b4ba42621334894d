"""Site visits: the overlapping stays of a visitor joined into one, and how many visitors were there at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

HOUR_MS = 3_600_000

_VISITOR = ["user_id", "chunk"]


def stays(clicks: DataFrame) -> DataFrame:
    """Each click's stay on the site, ``start_ms`` to ``end_ms`` with both included.

    A click without a sensible entry and leave time counts as present in the
    millisecond of its event time.
    """
    timed, at = F.coalesce(F.col("leave_time") >= F.col("entry_time"), F.lit(False)), F.unix_millis("event_time")
    return clicks.select("user_id", "channel_id", "source", "hits", "msg_partition", "msg_offset",
                         F.when(timed, F.col("entry_time")).otherwise(at).alias("start_ms"),
                         F.when(timed, F.col("leave_time")).otherwise(at).alias("end_ms"))


def site_visits(stays: DataFrame) -> DataFrame:
    """One row per visit: stays of a visitor that share a millisecond, directly or through further stays.

    A stay opens a visit if it starts after all earlier ones have ended. Stays
    are looked at by the hour in which they start, and one row an hour carries
    over how far the visitor's stays have reached and which visit is open. So a
    window holds one hour of a visitor, or one row for each of their hours, but
    never all clicks of a crawler.
    """
    chunked = stays.withColumn("chunk", F.floor(F.col("start_ms") / HOUR_MS))
    earlier_hours = Window.partitionBy("user_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    in_hour = Window.partitionBy(*_VISITOR).orderBy("start_ms", "msg_partition", "msg_offset")

    reached = (chunked.groupBy(*_VISITOR).agg(F.max("end_ms").alias("reached"))
               .select(*_VISITOR, F.max("reached").over(earlier_hours).alias("reached")))
    before = F.greatest("reached", F.max("end_ms").over(in_hour.rowsBetween(Window.unboundedPreceding, -1)))
    opened = (chunked.join(reached, _VISITOR).withColumn("before", before)
              .withColumn("opens", F.when(F.col("before").isNull() | (F.col("start_ms") > F.col("before")), F.col("start_ms"))))
    carried = (opened.groupBy(*_VISITOR).agg(F.max("opens").alias("open"))
               .select(*_VISITOR, F.max("open").over(earlier_hours).alias("open")))
    placed = opened.join(carried, _VISITOR).withColumn(
        "started_ms", F.greatest("open", F.max("opens").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    by_channel = placed.groupBy("user_id", "started_ms", "channel_id").agg(
        F.sum("hits").alias("clicks"),
        F.min(F.struct("start_ms", "msg_partition", "msg_offset", "channel_id", "source")).alias("entry"),
        F.max(F.struct("end_ms", -F.col("msg_partition"), -F.col("msg_offset"), "channel_id")).alias("exit"))
    return (by_channel.groupBy("user_id", "started_ms")
            .agg(F.sum("clicks").alias("clicks"), F.count("*").alias("channels"), F.min("entry").alias("entry"), F.max("exit").alias("exit"))
            .select("user_id", "started_ms", F.col("exit.end_ms").alias("ended_ms"), "clicks", "channels",
                    F.col("entry.channel_id").alias("entry_channel"), F.col("exit.channel_id").alias("exit_channel"), "entry.source"))


def peak_visitors(visits: DataFrame) -> DataFrame:
    """For each UTC hour with anyone present: the most visitors in one millisecond, the first such one, and all visitors.

    Arrivals and departures are first summed by millisecond, so an hour has a
    bounded number of rows however many visitors it has.
    """
    hours = F.sequence(F.floor(F.col("started_ms") / HOUR_MS), F.floor(F.col("ended_ms") / HOUR_MS))
    present = visits.select("user_id", "started_ms", "ended_ms", F.explode(hours).alias("hour"))
    first, last = F.greatest("started_ms", F.col("hour") * HOUR_MS), F.col("ended_ms") + 1
    steps = F.array(F.struct(first.alias("ms"), F.lit(1).alias("step")), F.struct(last.alias("ms"), F.lit(-1).alias("step")))
    changes = (present.select("hour", F.inline(steps)).where(F.col("ms") < (F.col("hour") + 1) * HOUR_MS)
               .groupBy("hour", "ms").agg(F.sum("step").alias("step")))
    there = F.sum("step").over(Window.partitionBy("hour").orderBy("ms"))
    peaks = (changes.select("hour", "ms", there.alias("there")).groupBy("hour")
             .agg(F.max(F.struct("there", (-F.col("ms")).alias("minus_ms"))).alias("peak")))
    visitors = present.select("hour", "user_id").distinct().groupBy("hour").agg(F.count("*").alias("visitors"))
    return peaks.join(visitors, "hour").select(
        F.date_format(F.timestamp_millis(F.col("hour") * HOUR_MS), "yyyyMMddHH").alias("hour"),
        F.col("peak.there").alias("peak_visitors"), (-F.col("peak.minus_ms")).alias("peak_ms"), "visitors")
