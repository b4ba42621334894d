"""Click decoding, calendar widening and first-visit flags.

A click topic record holds an envelope ``{"count", "timestamp", "message"}``
whose ``message`` is the click itself as a JSON string. Decoding parses both
layers once, classifies records that cannot become clicks, and keeps one row
per topic record (a replay carries the same partition and offset).

First-visit flags follow one rule: per (visitor, channel), clicks are ordered
by event time, then topic partition, then offset; a click is new in its hour,
day or month when it is the first of that visitor and channel in the period,
and new ever when it is the first at all. Because "first in the period" is a
minimum, the flags come from aggregations (combined map-side, so a crawler
with a tenth of all clicks never lands in one task) instead of a per-visitor
window over raw clicks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from flowtally.functions.calendar import day_key, hour_key, month_key
from flowtally.functions.wire import is_object, read_object

# Envelope on the click topic. A DOUBLE takes numbers only, never text that looks
# like one, and holds every valid time exactly. ``message`` is read as VARIANT so
# that a string can be told apart from an object or number holding the same text.
ENVELOPE_FIELDS = "count STRING, timestamp DOUBLE, message VARIANT"
# Epoch milliseconds of the years 1 to 9999, which a timestamp can hold.
EVENT_TIME_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

# Click fields on the wire and the column each becomes, in wire order.
CLICK_FIELDS = (
    ("channelID", "channel_id"),
    ("categoryID", "category_id"),
    ("produceID", "product_id"),
    ("userID", "user_id"),
    ("country", "country"),
    ("province", "province"),
    ("city", "city"),
    ("network", "network"),
    ("source", "source"),
    ("browserType", "browser"),
    ("entryTime", "entry_time"),
    ("leaveTime", "leave_time"),
)
_TIME_FIELDS = {"entry_time", "leave_time"}

# Every click field is read as text: a JSON number becomes its digits and a
# quoted id its text, and no field can fail on type.
WIRE_FIELDS = ", ".join(f"{wire} STRING" for wire, _ in CLICK_FIELDS)

# Reasons a record is quarantined, in the order they are tested.
BAD_ENVELOPE = "bad_envelope"
BAD_MESSAGE = "bad_message"
MISSING_FIELD = "missing_field"

CLICK_COLUMNS = ["msg_partition", "msg_offset"] + [c for _, c in CLICK_FIELDS if c not in _TIME_FIELDS] \
    + ["entry_time", "leave_time", "hits", "event_time"]

# Order of clicks within a visitor and channel; the last two break ties.
CLICK_ORDER = ("event_time", "msg_partition", "msg_offset")


def decode_clicks(messages: DataFrame) -> DataFrame:
    """Parse every topic record; ``reason`` is null for a valid click.

    A missing or null ``count`` is 1; one that is no whole number that fits
    makes a bad envelope, as does a timestamp outside the years 1 to 9999.

    Keeps the topic columns and the raw ``value`` next to the typed click
    columns. Replays are not removed here.
    """
    step = messages.withColumn("_env", read_object(F.col("value"), ENVELOPE_FIELDS))
    env = F.col("_env.object")
    is_text = F.coalesce(F.schema_of_variant(env["message"]) == "STRING", F.lit(False))
    inner_text = F.when(is_text, F.variant_get(env["message"], "$", "string"))
    step = step.withColumn("_read", read_object(inner_text, WIRE_FIELDS))
    click = F.col("_read.object")
    in_range = F.coalesce(env["timestamp"].between(*EVENT_TIME_RANGE), F.lit(False))
    hits = F.when(env["count"].isNull(), F.lit(1)).otherwise(env["count"].try_cast("decimal(38,3)").try_cast("bigint"))
    reason = (
        F.when(~(is_object(F.col("_env")) & in_range & hits.isNotNull()), F.lit(BAD_ENVELOPE))
        .when(~is_object(F.col("_read")), F.lit(BAD_MESSAGE))
        .when(click["userID"].isNull() | click["channelID"].isNull(), F.lit(MISSING_FIELD)))
    typed = [click[wire].alias(name) if name not in _TIME_FIELDS
             else F.expr(f"try_cast(try_cast(_read.object.{wire} AS DECIMAL(38,3)) AS BIGINT)").alias(name)
             for wire, name in CLICK_FIELDS]
    keep = [c for c in messages.columns if c != "value"]
    return step.select(*keep, "value", reason.alias("reason"), *typed, hits.alias("hits"),
                       F.when(in_range, F.timestamp_millis(env["timestamp"].try_cast("bigint"))).alias("event_time"))


def once_each(records: DataFrame) -> DataFrame:
    """One copy of each topic record.

    Records are spread by their place in the topic first. Otherwise each task
    would sort its whole part of the input in memory, to look for copies there.
    """
    place = ["msg_partition", "msg_offset"]
    return records.repartition(*place).dropDuplicates(place)


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Typed clicks, one per topic record (partition, offset).

    Producer retries carry a new offset and stay separate clicks; replays of
    one record are identical, so any copy may be kept.
    """
    # Filtering after the dedupe keeps the reason test from being pushed
    # into the decoding projection, where it would parse the JSON again.
    decoded = decode_clicks(messages)
    return once_each(decoded.select("reason", *CLICK_COLUMNS)).filter(F.col("reason").isNull()).drop("reason")


def click_rejects(messages: DataFrame) -> DataFrame:
    """Topic records that cannot become clicks, each once, with the reason."""
    decoded = decode_clicks(messages)
    rejected_value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return (decoded.select("msg_partition", "msg_offset", "reason", rejected_value)
            .dropDuplicates(["msg_partition", "msg_offset"])
            .filter(F.col("reason").isNotNull()))


def address(country: Column, province: Column, city: Column) -> Column:
    """Country, province and city joined with no separator, null parts
    skipped; null when all three are null."""
    all_null = country.isNull() & province.isNull() & city.isNull()
    return F.when(~all_null, F.concat_ws("", country, province, city))


def widen_clicks(clicks: DataFrame) -> DataFrame:
    """Add ``address`` and the month, day and hour keys (UTC)."""
    ts = F.col("event_time")
    return clicks.withColumns({
        "address": address(F.col("country"), F.col("province"), F.col("city")),
        "month_key": month_key(ts),
        "day_key": day_key(ts),
        "hour_key": hour_key(ts),
    })


def first_visits(clicks: DataFrame) -> DataFrame:
    """The first click per (visitor, channel, hour), as a struct of the ordering columns.

    Combined map-side, so its size is the number of distinct (visitor,
    channel, hour), whatever the skew of the clicks.
    """
    return clicks.groupBy("user_id", "channel_id", "hour_key").agg(F.min(F.struct(*CLICK_ORDER)).alias("first"))


def _later_than(last_ms: Column) -> dict[str, Column]:
    """Per grain: whether the row's period is later than that of a stored visit, or there is none."""
    last = F.timestamp_millis(last_ms)
    return {grain: last_ms.isNull() | (F.col(f"{grain}_key") > key(last))
            for grain, key in (("hour", hour_key), ("day", day_key), ("month", month_key))}


def flag_firsts(firsts: DataFrame, history: DataFrame | None = None, group: tuple[str, ...] = ()) -> DataFrame:
    """Add day and month keys and the four first-visit flags to first clicks per hour.

    ``firsts`` has ``user_id, channel_id, hour_key, first``, one row an hour. One
    window runs per (visitor, channel) over hour rows, whose number is bounded
    by the hours in the data, not by the clicks. Hours are in order of time, so
    a row leads its day or month if the row before lies in another; a task sorts
    its rows once for all flags. ``group`` names further columns that keep rows
    apart.

    With ``history`` (``user_id, channel_id, last_ms``: the stored last visit
    of each pair), a pair with history is never new, and a period flag is
    set only when the period is later than that of the stored visit.
    """
    keys = ["user_id", "channel_id", *group]
    in_order = Window.partitionBy(*keys).orderBy("hour_key", "first")

    def leads(period: str) -> Column:
        before = F.lag(period).over(in_order)
        return before.isNull() | (before != F.col(period))

    flagged = firsts.withColumns({"day_key": F.substring("hour_key", 1, 8), "month_key": F.substring("hour_key", 1, 6)})
    if history is None:
        flagged, last_ms = flagged.repartition(*keys), F.lit(None).cast("bigint")
    else:
        known = history.select("user_id", "channel_id", *[F.lit(0).alias(c) for c in group], F.col("last_ms").alias("_last_ms"))
        flagged, last_ms = flagged.join(known, keys, "left"), F.col("_last_ms")
    later = _later_than(last_ms)
    return flagged.withColumns({
        "is_new": (F.lag("hour_key").over(in_order).isNull() & last_ms.isNull()).cast("int"),
        "is_hour_new": later["hour"].cast("int"),
        "is_day_new": (leads("day_key") & later["day"]).cast("int"),
        "is_month_new": (leads("month_key") & later["month"]).cast("int")}).drop("_last_ms")


FLAGS = ("is_new", "is_hour_new", "is_day_new", "is_month_new")


def _give_flags(clicks: DataFrame, flagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every click with the flags of ``flagged`` where it is that row's first click, else zeros.

    The join is by topic record, so no visitor's clicks meet in one task.
    """
    firsts = flagged.select(F.col("first.msg_partition").alias("msg_partition"),
                            F.col("first.msg_offset").alias("msg_offset"), *FLAGS)
    return clicks.join(firsts, ["msg_partition", "msg_offset"], "left").select(
        "msg_partition", "msg_offset", "user_id", "channel_id", "event_time", *keep,
        *[F.coalesce(flag, F.lit(0)).alias(flag) for flag in FLAGS])


def flag_visits(clicks: DataFrame, history: DataFrame | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-click first-visit flags; ``clicks`` must be widened and hold each topic record once."""
    return _give_flags(clicks, flag_firsts(first_visits(clicks), history), keep)


def expand_grains(flagged: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """One row per grain for each flagged click.

    ``flagged`` needs the hour, day and month keys and the four flags.
    ``f`` is the grain's first-in-period flag; ``is_old`` marks a returning
    visitor's first click of the period.
    """
    rows = F.inline(F.array(
        F.struct(F.lit("hour").alias("grain"), F.col("hour_key").alias("period"),
                 F.col("is_hour_new").alias("f")),
        F.struct(F.lit("day").alias("grain"), F.col("day_key").alias("period"),
                 F.col("is_day_new").alias("f")),
        F.struct(F.lit("month").alias("grain"), F.col("month_key").alias("period"),
                 F.col("is_month_new").alias("f"))))
    out = flagged.select("msg_partition", "msg_offset", *carry, "is_new", rows)
    is_old = ((F.col("is_new") == 0) & (F.col("f") == 1)).cast("int")
    return out.select("msg_partition", "msg_offset", "grain", "period", *carry,
                      "f", "is_new", is_old.alias("is_old"))
