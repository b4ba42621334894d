"""Change jobs that write tables: the batch mirror and the capture job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from flowtally.operators import changes as cg
from flowtally.plans import changes as views
from flowtally.plans.changes import binlog_entries, change_messages
from flowtally.session import new_run_dir
from flowtally.sources.messages import write_messages


def run_mirror(messages: DataFrame, out_dir: str) -> dict[str, str]:
    """Fold a change topic copy into mirror tables.

    Writes ``rejects`` (quarantined records with their reason) and
    ``mirror`` (current cells, one folder per mirrored source table).
    """
    decoded = cg.decode_changes(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (decoded.filter(F.col("reason").isNotNull()).select("msg_partition", "msg_offset", "reason", "value")
         .dropDuplicates(["msg_partition", "msg_offset"]).write.mode("overwrite").parquet(f"{out_dir}/rejects"))
        changes = decoded.filter(F.col("reason").isNull()).select(*cg.CHANGE_COLUMNS)
        cells = cg.apply_mutations(cg.cell_writes(changes))
        cells.write.mode("overwrite").partitionBy("target_table").parquet(f"{out_dir}/mirror")
    finally:
        decoded.unpersist()
    return {"rejects": f"{out_dir}/rejects", "mirror": f"{out_dir}/mirror"}


def mirror_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = run_mirror(change_messages(spark, data_dir), new_run_dir(spark, "mirror"))
    return spark.read.parquet(paths["mirror"]).select(*cg.CELL_COLUMNS)


def run_capture(entries: DataFrame, topic_dir: str, fmt: str = "json",
                options: dict[str, str] | None = None) -> DataFrame:
    """Publish one JSON change message per changed row, keyed by table and
    row (``db.table:row_key``), and return the captured rows."""
    captured = cg.capture_changes(entries).persist(StorageLevel.MEMORY_AND_DISK)
    write_messages(cg.encode_changes(captured), fmt, topic_dir, options=options, key="key")
    return captured


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "change-topic")
    captured = run_capture(binlog_entries(spark, data_dir), f"{out}/messages")
    captured.select(*cg.CAPTURE_COLUMNS).write.mode("overwrite").parquet(f"{out}/rows")
    captured.unpersist()
    return spark.read.parquet(f"{out}/rows")


def _as_table(rows: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    path = f"{new_run_dir(spark, name)}/{name}"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def goods_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed goods table as it stands after all changes, and return it."""
    return _as_table(views.goods_current(spark, data_dir), spark, "goods")


def member_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current member table, and return it."""
    return _as_table(views.member_current(spark, data_dir), spark, "member")


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of the member table, and return it."""
    return _as_table(views.member_history(spark, data_dir), spark, "member_history")


def member_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the member table in order of city and member, and return it."""
    rows = views.member_by_city(spark, data_dir).repartitionByRange("city", "member_id").sortWithinPartitions("city", "member_id")
    return _as_table(rows, spark, "member_by_city")
