"""Change-flow queries over a data folder holding the change topic copy,
the decoded log entries and a start-of-span table dump.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowtally.operators import changes as cg
from flowtally.session import use_utc
from flowtally.sources.tables import read_table

GOODS_TABLE = "mysql.shop.goods"
GOODS_TYPE_TABLE = "mysql.shop.goods_type"
# Columns of the mirrored source tables, in source order.
GOODS_COLUMNS = ["goods_id", "goods_name", "type_id", "list_price", "promo_price", "stock", "detail"]
MEMBER_COLUMNS = ["member_id", "nick", "level", "city", "points", "remark"]

# A change counts for the as-of mirror when it happened at or before this
# instant (2025-01-15T00:00:00Z).
AS_OF_MS = 1736899200000


def change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "change_messages")


def binlog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "binlog_entries")


def parse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cg.parse_changes(change_messages(spark, data_dir))


def change_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cg.change_rejects(change_messages(spark, data_dir))


def to_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cg.to_mutations(parse_changes(spark, data_dir))


def mirror_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of every mirror table from the whole change topic."""
    return cg.apply_mutations(cg.cell_writes(parse_changes(spark, data_dir)))


def mirror_row_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return cg.row_view(mirror_cells(spark, data_dir))


def mirror_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror cells as they stood at ``AS_OF_MS``: later changes are ignored
    even when they arrived earlier."""
    changes = parse_changes(spark, data_dir).filter(F.col("event_ms") <= F.lit(AS_OF_MS))
    return cg.apply_mutations(cg.cell_writes(changes))


def dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cg.dedupe_changes(parse_changes(spark, data_dir))


def change_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cg.change_volume_hourly(dedupe_changes(spark, data_dir))


def row_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cg.row_change_counts(dedupe_changes(spark, data_dir))


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly delay between a change in the source database and its arrival
    on the change topic (one row per kept topic record)."""
    changes = (cg.decode_changes(change_messages(spark, data_dir))
               .select("reason", "msg_partition", "msg_offset", "broker_time", "event_ms")
               .dropDuplicates(["msg_partition", "msg_offset"]).filter(F.col("reason").isNull()))
    lag = F.unix_millis(F.col("broker_time").cast("timestamp")) - F.col("event_ms")
    hour = F.date_format(F.col("broker_time").cast("timestamp"), "yyyyMMddHH")
    return changes.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.max(lag).alias("max_lag_ms"),
        F.avg(lag).cast("double").alias("mean_lag_ms"))


def goods_rows(cells: DataFrame) -> DataFrame:
    """Typed goods items, with their ``row_key``, from mirror cells of the goods table; unreadable numbers become null."""
    def number(col: str, sql_type: str):
        return F.expr(f"try_cast(nullif({col}, '') AS {sql_type})").alias(col)

    return cg.pivot_cells(cells, GOODS_COLUMNS[1:]).select(
        "row_key", F.expr("try_cast(row_key AS BIGINT)").alias("goods_id"), "goods_name",
        number("type_id", "INT"), number("list_price", "DECIMAL(12,2)"),
        number("promo_price", "DECIMAL(12,2)"), number("stock", "INT"), "detail")


def goods_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The goods dump with every later goods change applied, typed."""
    snapshot = read_table(spark, data_dir, "goods_snapshot").select(*GOODS_COLUMNS)
    seeded = cg.snapshot_mutations(snapshot, "goods_id", GOODS_TABLE)
    changes = cg.cell_writes(parse_changes(spark, data_dir)).filter(F.col("target_table") == GOODS_TABLE)
    return goods_rows(cg.apply_mutations(seeded.unionByName(changes))).drop("row_key")


def goods_type_current(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = mirror_cells(spark, data_dir).filter(F.col("target_table") == GOODS_TYPE_TABLE)
    text = cg.pivot_cells(cells, ["type_name"])
    return text.select("row_key", F.expr("try_cast(row_key AS INT)").alias("type_id"), "type_name")


def goods_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods added, removed or changed between the dump and the current mirror."""
    before = read_table(spark, data_dir, "goods_snapshot").select(*GOODS_COLUMNS)
    after = goods_current(spark, data_dir)
    compared = GOODS_COLUMNS[1:]
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in GOODS_COLUMNS])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in GOODS_COLUMNS])
    joined = b.join(a, b["b_goods_id"] == a["a_goods_id"], "full_outer")
    differs = F.filter(F.array(*[
        F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull())
    status = (F.when(F.col("b_goods_id").isNull(), F.lit("added"))
              .when(F.col("a_goods_id").isNull(), F.lit("removed"))
              .when(F.size(differs) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    out = joined.select(F.coalesce("b_goods_id", "a_goods_id").alias("goods_id"), status.alias("status"),
                        F.when(status == "changed", differs).otherwise(empty).alias("changed_columns"))
    return out.filter(F.col("status").isNotNull())


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cg.capture_changes(binlog_entries(spark, data_dir)).select(*cg.CAPTURE_COLUMNS)


def member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed changes of the member table, straight from the decoded log entries."""
    captured = cg.capture_changes(binlog_entries(spark, data_dir)).filter(F.col("table_name") == "member")
    return cg.captured_as_changes(captured)


def member_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current member mirror built straight from the decoded log entries."""
    cells = cg.apply_mutations(cg.cell_writes(member_changes(spark, data_dir)))
    text = cg.pivot_cells(cells, MEMBER_COLUMNS[1:])
    return text.select(F.col("row_key").alias("member_id"), *MEMBER_COLUMNS[1:])


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each member, with the time it began and ended."""
    return cg.row_versions(member_changes(spark, data_dir), MEMBER_COLUMNS[1:]).withColumnRenamed("row_key", "member_id")


def member_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member table keyed by city and member, so that a city's members lie together."""
    entries = binlog_entries(spark, data_dir).filter(F.col("table_name") == "member")
    others = [c for c in MEMBER_COLUMNS if c not in ("city", "member_id")]
    return cg.mirror_by_key(entries, ["city", "member_id"], others)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cg.transaction_summary(binlog_entries(spark, data_dir))
