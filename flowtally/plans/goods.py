"""Jobs over the shop's goods: a stored table kept up to date day by day, and the traffic of every item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flowtally.operators import changes as cg
from flowtally.operators.history import delete_keys, upsert
from flowtally.plans.changes import GOODS_COLUMNS, GOODS_TABLE, GOODS_TYPE_TABLE, change_messages, goods_rows
from flowtally.plans.clicks import parse_clicks
from flowtally.session import new_run_dir
from flowtally.sources import storage
from flowtally.sources.tables import read_table


def merge_goods_by_day(snapshot: DataFrame, messages: DataFrame, state_dir: str) -> DataFrame:
    """Bring the stored goods table up to date, one arrival day (UTC) after the other, and report each run.

    ``state_dir`` keeps, per day, the goods table after the run, the items that
    the run touched, and the newest change of every cell. The last lets a change
    that arrives late take its place in the log: it neither overwrites a newer
    value nor brings back a deleted item. A run works on the items that its day's
    changes name, then writes and removes those rows of the table by key. Runs
    that finished are skipped, so a stopped series goes on where it stopped.

    Returns ``day, inserted, updated, deleted, rows_after`` per run.
    """
    spark = messages.sparkSession
    arrivals, cells, table, touched_table = (f"{state_dir}/{name}" for name in ("arrivals", "cells", "goods", "touched"))
    if not storage.is_finished(spark, arrivals):
        decoded = cg.decode_changes(messages).select("reason", F.date_format("broker_time", "yyyyMMdd").alias("day"), *cg.CHANGE_COLUMNS)
        writes = cg.cell_writes(decoded.filter("reason IS NULL"), "day").filter(F.col("target_table") == GOODS_TABLE)
        cg.latest_cells(writes, "day").hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(arrivals)
    arrived = spark.read.parquet(arrivals)
    days = sorted(int(row["day"]) for row in arrived.select("day").distinct().collect())

    dump = snapshot.select(*GOODS_COLUMNS)
    before = dump.withColumn("row_key", F.col("goods_id").cast("string"))
    for day in days:
        new = arrived.filter(F.col("day") == day).drop("day")
        if not storage.is_finished(spark, f"{table}/v={day}"):
            keys = new.select("row_key").distinct()
            was = before.join(keys, "row_key", "left_semi")
            # A value that no change has written since the dump still stands in the table; any change known of the cell is newer.
            held = cg.snapshot_mutations(was.select("row_key", *GOODS_COLUMNS[1:]), "row_key", GOODS_TABLE)
            known = new.unionByName(cg.latest_cells(held))
            # The stored changes are many: they are cut down to the run's items before anything is merged.
            stored = storage.read_merged(spark, cells, lambda rows: rows.join(keys, "row_key", "left_semi"), day)
            if stored is not None:
                known = known.unionByName(stored)
            after = goods_rows(cg.live_cells(cg.merge_cells(known))).withColumn("is_after", F.lit(True))
            now = keys.join(after, "row_key", "left")
            touched = now.select("row_key", F.struct(*GOODS_COLUMNS).alias("after"), F.coalesce("is_after", F.lit(False)).alias("is_after")).join(
                was.select("row_key", F.struct(*GOODS_COLUMNS).alias("before"), F.lit(True).alias("is_before")), "row_key", "left")
            storage.write_version(touched, touched_table, day)
            changed = spark.read.parquet(f"{touched_table}/v={day}")
            kept = delete_keys(before, changed.filter("is_before AND NOT is_after"), ["row_key"])
            storage.write_version(upsert(kept, changed.filter("is_after").select("row_key", "after.*"), ["row_key"]), table, day)
        storage.write_change(new, cells, day, cg.merge_cells)
        before = spark.read.parquet(f"{table}/v={day}")
    return _merge_report(spark, touched_table, dump.count())


def _merge_report(spark: SparkSession, touched_table: str, rows_at_first: int) -> DataFrame:
    if not storage.path_exists(spark, touched_table):
        return spark.createDataFrame([], "day STRING, inserted BIGINT, updated BIGINT, deleted BIGINT, rows_after BIGINT")
    was = F.coalesce("is_before", F.lit(False))
    runs = spark.read.parquet(touched_table).groupBy(F.col("v").cast("string").alias("day")).agg(
        F.count_if(F.col("is_after") & ~was).alias("inserted"),
        F.count_if(F.col("is_after") & was & (F.col("after") != F.col("before"))).alias("updated"),
        F.count_if(~F.col("is_after") & was).alias("deleted"))
    # One row per day.
    grown = F.sum(F.col("inserted") - F.col("deleted")).over(Window.orderBy("day"))
    return runs.withColumn("rows_after", grown + rows_at_first)


def goods_merge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day's run did to the stored goods table."""
    return merge_goods_by_day(read_table(spark, data_dir, "goods_snapshot"), change_messages(spark, data_dir),
                              new_run_dir(spark, "goods-merge"))


def item_traffic(clicks: DataFrame, goods: DataFrame, types: DataFrame) -> DataFrame:
    """Views and visitors of every goods item and of every other product clicked.

    Clicks are summed per product before they meet the goods, so an item that
    draws most of the clicks is one row in the join.
    """
    views = clicks.groupBy("product_id").agg(F.sum("hits").alias("views"), F.count_distinct("user_id").alias("visitors"))
    named = goods.join(types.select(F.col("row_key").alias("type_key"), "type_name"), F.col("type_id").cast("string") == F.col("type_key"), "left")
    listed = named.select(F.col("goods_id").cast("string").alias("item"), "goods_name", "type_id", "type_name", "list_price",
                          F.lit(True).alias("listed"))
    joined = views.join(listed, F.col("product_id") == F.col("item"), "full_outer")
    return joined.select(
        F.coalesce("item", "product_id").alias("product_id"), F.coalesce("listed", F.lit(False)).alias("listed"), "goods_name", "type_id",
        "type_name", "list_price", F.coalesce("views", F.lit(0)).alias("views"), F.coalesce("visitors", F.lit(0)).alias("visitors"))


def goods_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks joined with the mirrored goods and goods types, whose changes are read once."""
    dump = read_table(spark, data_dir, "goods_snapshot").select(*GOODS_COLUMNS)
    writes = cg.cell_writes(cg.parse_changes(change_messages(spark, data_dir)))
    cells = cg.apply_mutations(cg.snapshot_mutations(dump, "goods_id", GOODS_TABLE).unionByName(writes)).checkpoint()
    goods = goods_rows(cells.filter(F.col("target_table") == GOODS_TABLE))
    types = cg.pivot_cells(cells.filter(F.col("target_table") == GOODS_TYPE_TABLE), ["type_name"])
    return item_traffic(parse_clicks(spark, data_dir), goods, types)
