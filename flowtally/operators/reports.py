"""Traffic reports: page views, unique visitors, new and returning visitors.

Every report is a keyed sum over flagged clicks. With ``f`` the grain's
first-in-period flag of a click:

* ``pv``  = sum of click weights (``hits``), not the number of rows;
* ``uv``  = sum of ``f``: a visitor counts once per channel and period, under
  the dimension value (area, carrier, browser, referrer) of their first
  click in the period (first-touch attribution, not a distinct count);
* ``new_count`` = sum of ``is_new`` (first click ever on the channel);
* ``old_count`` = clicks with ``is_new = 0`` and ``f = 1``.

Only first clicks carry a non-zero ``f`` or ``is_new``, so the visitor
measures are computed from the per-(visitor, channel, hour) firsts and the
page views from an hourly pre-aggregate of the clicks; no per-click join is
needed. Both are summed per hour for all requested breakdowns in one
grouping-sets aggregation; days and months are added up from the hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from flowtally.operators.clicks import CLICK_ORDER, flag_firsts

MEASURES = ("pv", "uv", "new_count", "old_count")

# The six stored report tables: breakdown column (None for channel level)
# and the measures each one keeps.
CHANNEL = "channel"
CHANNEL_PVUV = "channel_pvuv"
CHANNEL_FRESHNESS = "channel_freshness"
BREAKDOWNS = {"channel_area": "address", "channel_network": "network", "channel_browser": "browser"}
REPORT_DIMS = tuple(BREAKDOWNS.values())
STORED_MEASURES = {
    CHANNEL: ("pv",),
    CHANNEL_PVUV: ("pv", "uv"),
    CHANNEL_FRESHNESS: ("new_count", "old_count"),
    "channel_area": MEASURES,
    "channel_network": MEASURES,
    "channel_browser": MEASURES,
}
REPORT_COLUMNS = ["report", "channel_id", "dim", "grain", "period", *MEASURES]
COUNTER_COLUMNS = ["table_name", "row_key", "channel_id", "dim", "period", *MEASURES]


ALL_GRAINS = ("hour", "day", "month")
# Characters of an hour's key that name the period of each grain.
KEY_LENGTHS = {"hour": 10, "day": 8, "month": 6}
HOUR_COUNTS = ("pv", "new_count", "uv_hour", "uv_day", "uv_month")


def hourly_groups(clicks: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    """What the reports need of widened clicks, in one pass over them.

    Page-view rows have a null ``user_id``: ``pv`` per channel, ``dims`` and
    hour. Visitor rows have null ``dims``: the ``first`` click per visitor,
    channel and hour, with its ``dims``.
    """
    keys = ["user_id", "channel_id", "hour_key", *dims]
    sets = [["user_id", "channel_id", "hour_key"], ["channel_id", "hour_key", *dims]]
    return clicks.groupingSets(sets, *keys).agg(F.sum("hits").alias("pv"), F.min(F.struct(*CLICK_ORDER, *dims)).alias("first"))


def measure_rows(groups: DataFrame, dims: tuple[str, ...], history: DataFrame | None = None) -> DataFrame:
    """Counts per hour from ``hourly_groups``: ``channel_id, *dims, hour_key`` and ``HOUR_COUNTS``.

    One row per page-view group, and one per visitor and hour. A visitor who is
    first in a day or month counts for it in the hour of that first click, so
    sums over hours give every period. Page-view rows need no windows; a hash
    spreads them.
    """
    is_view = F.col("user_id").isNull()
    spread = F.when(is_view, F.hash("hour_key", *dims)).otherwise(0)
    # Only visitor rows need their first click; it would double what a page-view row takes in the sort.
    groups = groups.withColumns({"spread": spread, "first": F.when(~is_view, F.col("first"))})
    flagged = flag_firsts(groups, history, group=("spread",))
    flags = {"new_count": "is_new"} | {f"uv_{grain}": f"is_{grain}_new" for grain in ALL_GRAINS}
    return flagged.select(
        "channel_id", *[F.when(is_view, F.col(d)).otherwise(F.col(f"first.{d}")).alias(d) for d in dims], "hour_key",
        F.when(is_view, F.col("pv")).otherwise(0).alias("pv"),
        *[F.when(is_view, 0).otherwise(F.col(flag)).cast("bigint").alias(count) for count, flag in flags.items()])


def period_rows(hours: DataFrame, keys: list[str], grains: tuple[str, ...] = ALL_GRAINS, total: Column | None = None) -> DataFrame:
    """All four measures per ``keys``, grain and period, from counts per hour.

    Rows where ``total`` holds also count for a row of all time, whose grain and period are null.
    """
    def row(grain: Column, period: Column, uv: Column) -> Column:
        return F.struct(grain.alias("grain"), period.alias("period"), uv.alias("uv"), (uv - F.col("new_count")).alias("old_count"))

    periods = F.array(*[row(F.lit(grain), F.substring("hour_key", 1, KEY_LENGTHS[grain]), F.col(f"uv_{grain}")) for grain in grains])
    if total is not None:
        no_text = F.lit(None).cast("string")
        periods = F.when(total, F.concat(periods, F.array(row(no_text, no_text, F.col("new_count"))))).otherwise(periods)
    return (hours.select(*keys, "pv", "new_count", F.inline(periods)).groupBy(*keys, "grain", "period")
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))


def traffic_report(clicks: DataFrame, dim: str | None = None,
                   history: DataFrame | None = None,
                   grains: tuple[str, ...] = ALL_GRAINS) -> DataFrame:
    """The report template: all four measures per channel[, dim], grain, period.

    ``dim`` is any click column (``address``, ``network``, ``browser``,
    ``source``...); a null value is its own group and text is compared
    exactly. Visitors are attributed to the value of their first click in
    the period, so summing a breakdown over its values gives the channel row.
    """
    dims = (dim,) if dim else ()
    return period_rows(measure_rows(hourly_groups(clicks, dims), dims, history), ["channel_id", *dims], grains)


def click_reports(clicks: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """All six stored reports in long form (``REPORT_COLUMNS``)."""
    return report_rows(measure_rows(hourly_groups(clicks, REPORT_DIMS), REPORT_DIMS, history))


def report_rows(rows: DataFrame) -> DataFrame:
    """All six stored reports of ``measure_rows`` over ``REPORT_DIMS``.

    ``channel`` holds all-time page views per channel; ``channel_pvuv`` and
    ``channel_freshness`` are the channel-level rows of each grain and
    period; the three breakdowns carry their value in ``dim``. Measures a
    report does not keep are null.
    """
    # Every breakdown is summed per hour first; days and months are added up from those few rows.
    base = ["channel_id", "hour_key"]
    grouped = rows.groupingSets([base] + [base + [d] for d in REPORT_DIMS], *base, *REPORT_DIMS).agg(
        *[F.sum(c).alias(c) for c in HOUR_COUNTS], *[F.grouping(d).alias(f"_g_{d}") for d in REPORT_DIMS])
    report, dim = F.lit(CHANNEL_PVUV), F.lit(None).cast("string")
    for name, d in BREAKDOWNS.items():
        report = F.when(F.col(f"_g_{d}") == 0, F.lit(name)).otherwise(report)
        dim = F.when(F.col(f"_g_{d}") == 0, F.col(d)).otherwise(dim)
    hours = grouped.select(report.alias("report"), "channel_id", dim.alias("dim"), "hour_key", *HOUR_COUNTS)
    periods = period_rows(hours, ["report", "channel_id", "dim"], total=F.col("report") == CHANNEL_PVUV)

    def row(name: Column, measures: tuple[str, ...]) -> Column:
        return F.struct(name.alias("report"), "channel_id", "dim", "grain", "period",
                        *[(F.col(m) if m in measures else F.lit(None).cast("bigint")).alias(m) for m in MEASURES])

    # The channel level gives a PV/UV row and a freshness row, or the all-time row.
    emitted = (F.when(F.col("report") != CHANNEL_PVUV, F.array(row(F.col("report"), MEASURES)))
               .when(F.col("grain").isNull(), F.array(row(F.lit(CHANNEL), STORED_MEASURES[CHANNEL])))
               .otherwise(F.array(*[row(F.lit(name), STORED_MEASURES[name]) for name in (CHANNEL_PVUV, CHANNEL_FRESHNESS)])))
    return periods.select(F.inline(emitted))


def merge_reports(rows: DataFrame) -> DataFrame:
    """Add up report rows of several batches by key; a null value and an empty one stay apart."""
    keys = [c for c in REPORT_COLUMNS if c not in MEASURES]
    return rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])


def merge_first_visits(groups: DataFrame) -> DataFrame:
    """Visitor rows of several ``hourly_groups``, one per visitor, channel and hour."""
    return groups.groupBy("user_id", "channel_id", "hour_key").agg(F.min("first").alias("first"))


def report_changes(clicks: DataFrame, stored: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """What new clicks add to the reports, and their own first visits to store.

    ``stored`` holds the first visits of all earlier clicks. For each visitor
    and channel among the new clicks, the counts that their earlier visits gave
    are taken back and counted anew with the new ones, so a click that arrives
    late corrects the rows that a later click had filled.
    """
    groups = hourly_groups(clicks, REPORT_DIMS)
    visits = groups.filter(F.col("user_id").isNotNull()).select("user_id", "channel_id", "hour_key", "first")
    if stored is None:
        return report_rows(measure_rows(groups, REPORT_DIMS)), visits
    pairs = clicks.select("user_id", "channel_id").distinct()
    earlier = stored.join(pairs, ["user_id", "channel_id"], "left_semi")
    no_views = {"pv": F.lit(0).cast("bigint")} | {d: F.lit(None).cast("string") for d in REPORT_DIMS}
    views = groups.filter(F.col("user_id").isNull())
    anew = merge_first_visits(earlier.unionByName(visits)).withColumns(no_views)
    counted = measure_rows(views.unionByName(anew), REPORT_DIMS)
    taken_back = measure_rows(earlier.withColumns(no_views), REPORT_DIMS).withColumns({c: -F.col(c) for c in HOUR_COUNTS})
    return report_rows(counted.unionByName(taken_back)), visits


def counter_row_key(report: Column, channel_id: Column, dim: Column, period: Column) -> Column:
    """Stored row key of a report row: ``c``, ``c:period``, ``c:area:period``,
    ``c:period:network`` or ``c:period:browser``. A null dim is written as
    the text ``null``, an empty one as nothing."""
    d = F.coalesce(dim, F.lit("null"))
    return (F.when(report == CHANNEL, channel_id)
            .when(report.isin(CHANNEL_PVUV, CHANNEL_FRESHNESS), F.concat_ws(":", channel_id, period))
            .when(report == "channel_area", F.concat_ws(":", channel_id, d, period))
            .otherwise(F.concat_ws(":", channel_id, period, d)))


def to_counters(reports: DataFrame) -> DataFrame:
    """Report rows in the stored counter layout (``COUNTER_COLUMNS``); the
    value ``null`` has the same key as a missing one and counts as missing."""
    return reports.select(
        F.col("report").alias("table_name"),
        counter_row_key(F.col("report"), F.col("channel_id"), F.col("dim"), F.col("period")).alias("row_key"),
        "channel_id", F.nullif("dim", F.lit("null")).alias("dim"), "period", *MEASURES)


def _stored_only(table: Column, measure: str, value: Column) -> Column:
    keeps = [t for t, ms in STORED_MEASURES.items() if measure in ms]
    return F.when(table.isin(*keeps), value).otherwise(F.lit(None).cast("bigint"))


def accumulate(totals: DataFrame, delta: DataFrame) -> DataFrame:
    """Add new counts to stored totals, per (table_name, row_key).

    A missing total or a null stored measure counts as 0; keys without a
    delta keep their stored values; measures a table does not keep stay
    null. Both inputs are in the counter layout.
    """
    stored = totals.select(*COUNTER_COLUMNS, F.lit(1).alias("_src"))
    new = delta.select(*COUNTER_COLUMNS, F.lit(0).alias("_src"))
    both = stored.unionByName(new)

    def prefer_stored(c: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("_src") == 1, F.col(c))),
                          F.max(F.when(F.col("_src") == 0, F.col(c)))).alias(c)

    summed = both.groupBy("table_name", "row_key").agg(
        prefer_stored("channel_id"), prefer_stored("dim"), prefer_stored("period"),
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in MEASURES])
    return summed.select(
        "table_name", "row_key", "channel_id", "dim", "period",
        *[_stored_only(F.col("table_name"), m, F.col(m)).alias(m) for m in MEASURES])


def typed_counters(counters: DataFrame) -> DataFrame:
    """Stored counters with an explicit grain and null measures read as 0
    for the measures each table keeps (others null)."""
    n = F.length("period")
    grain = F.when(n == 6, "month").when(n == 8, "day").when(n == 10, "hour")
    return counters.select(
        "table_name", "row_key", "channel_id", "dim", grain.alias("grain"), "period",
        *[_stored_only(F.col("table_name"), m, F.coalesce(F.col(m), F.lit(0)).cast("bigint")).alias(m)
          for m in MEASURES])


def top_channels(report: DataFrame, k: int) -> DataFrame:
    """The ``k`` channels with the most page views per period.

    Rank 1 is the highest; ties go to the smaller channel id as text. The
    window runs per period over one row per channel, so its groups are as
    small as the number of channels.
    """
    order = Window.partitionBy("period").orderBy(F.col("pv").desc(), F.col("channel_id").asc())
    ranked = report.select("period", "channel_id", "pv", "uv",
                           F.row_number().over(order).alias("rank"))
    return ranked.filter(F.col("rank") <= k).select(
        "period", F.col("rank").cast("int").alias("rank"), "channel_id", "pv", "uv")


def share_of_channel(report: DataFrame, dim: str) -> DataFrame:
    """Each dimension value's share of its channel's page views per period."""
    total = F.sum("pv").over(Window.partitionBy("channel_id", "period"))
    return report.select("channel_id", dim, "period", "pv",
                         (F.col("pv") / total).cast("double").alias("share"))


def first_touch(clicks: DataFrame) -> DataFrame:
    """Per (visitor, channel, month): the first click's time, area, carrier
    and browser (which the breakdown reports attribute the visitor to), and
    the month's clicks. Aggregated map-side, so heavy visitors stay cheap."""
    first = F.min(F.struct("event_time", "msg_partition", "msg_offset", "address", "network", "browser"))
    per_month = clicks.groupBy("user_id", "channel_id", "month_key").agg(
        first.alias("first"), F.sum("hits").alias("clicks"))
    return per_month.select(
        "user_id", "channel_id", F.col("month_key").alias("month"),
        F.col("first.event_time").alias("first_time"), F.col("first.address").alias("area"),
        F.col("first.network").alias("network"), F.col("first.browser").alias("browser"), "clicks")


def retention(clicks: DataFrame) -> DataFrame:
    """How many of a day's new visitors came back to a channel, per later day.

    A visitor's cohort is the UTC day of their first click on the channel. The
    clicks are reduced to one row per visitor, channel and day first, so windows
    hold a visitor's days and a cohort's days, never clicks or visitors.
    """
    days = clicks.select("user_id", "channel_id", F.to_date("event_time").alias("day")).distinct()
    cohort = F.min("day").over(Window.partitionBy("user_id", "channel_id"))
    returned = (days.withColumn("cohort", cohort).groupBy("channel_id", "cohort", F.date_diff("day", "cohort").alias("day_no"))
                .agg(F.count("*").alias("visitors")))
    size = F.max(F.when(F.col("day_no") == 0, F.col("visitors"))).over(Window.partitionBy("channel_id", "cohort"))
    return returned.withColumn("cohort_size", size).select(
        "channel_id", F.date_format("cohort", "yyyyMMdd").alias("cohort_day"), "day_no", "visitors", "cohort_size",
        (F.col("visitors") / F.col("cohort_size")).alias("retention"))
