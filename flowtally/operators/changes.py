"""Change data capture: log entries to change messages, mutations and mirrors.

Capture side: decoded database log entries become one change message per
changed row (the before image for a DELETE, else the after image), keyed by
table and row so that all changes of a row stay in order on one topic
partition.

Apply side: change messages become cell mutations routed to
``mysql.<db>.<table>`` and keyed by the source row's first column, and the
mutations fold into the current cells of every mirror table. Order comes from
the log position (file number, offset, row index), never from arrival, so
replays, producer retries and shuffled delivery give the same mirror. The
fold is one aggregation per cell (the newest put) plus the newest delete per
row; both are combined map-side, so a row that takes a quarter of all
updates never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from flowtally.functions.positions import log_file_number
from flowtally.functions.wire import is_object, read_object

CHANGE_OPS = ("INSERT", "UPDATE", "DELETE")
ROW_DATA = "ROWDATA"
BEGIN = "TRANSACTIONBEGIN"
END = "TRANSACTIONEND"

# Change message fields. Scalars are read as text so that no field fails on
# type (numbers arrive as digits, ``isValid`` as JSON true/false or as the
# strings "true"/"false"). A column list that is not an array reads as null.
CHANGE_FIELDS = ("emptyCount STRING, logFileName STRING, logFileOffset STRING, dbName STRING, tableName STRING, "
                 "eventType STRING, timestamp STRING, rowIndex STRING, "
                 "columnValueList ARRAY<STRUCT<columnName: STRING, columnValue: STRING, isValid: STRING>>")

# Reasons a change message is quarantined, in the order they are tested.
BAD_JSON = "bad_json"
UNKNOWN_EVENT = "unknown_event"
EMPTY_COLUMNS = "empty_columns"
MISSING_FIELD = "missing_field"

CHANGE_COLUMNS = ["msg_partition", "msg_offset", "db_name", "table_name", "op", "log_file_no",
                  "log_offset", "row_index", "event_ms", "fetch_no", "row_key", "columns"]
MUTATION_COLUMNS = ["target_table", "row_key", "op", "column_name", "column_value",
                    "log_file_no", "log_offset", "row_index"]
CELL_COLUMNS = ["target_table", "row_key", "column_name", "column_value"]
CAPTURE_COLUMNS = ["log_file", "log_offset", "row_index", "db_name", "table_name", "op", "event_ms",
                   "fetch_no", "row_key", "msg_key", "columns"]


# ---------------------------------------------------------------- capture

def distinct_entries(entries: DataFrame) -> DataFrame:
    """One log entry per (log_file, log_offset): the delivery with the least
    fetch number. Copies are few per key, so the window is small."""
    first = Window.partitionBy("log_file", "log_offset").orderBy(F.col("fetch_no").asc_nulls_last())
    return (entries.withColumn("_copy", F.row_number().over(first))
            .filter(F.col("_copy") == 1).drop("_copy"))


def row_changes(entries: DataFrame) -> DataFrame:
    """Changed rows of the data entries (markers and other operations dropped).

    One row per element of ``rows`` with its 0-based ``row_index`` and
    ``image``: the before image for a DELETE, else the after image.
    """
    data = entries.filter((F.col("entry_type") == ROW_DATA) & F.col("op").isin(*CHANGE_OPS))
    exploded = data.select("*", F.posexplode("rows").alias("row_index", "_row")).drop("rows")
    image = F.when(F.col("op") == "DELETE", F.col("_row.before")).otherwise(F.col("_row.after"))
    return exploded.withColumn("image", image).drop("_row").withColumn(
        "row_index", F.col("row_index").cast("int"))


def capture_changes(entries: DataFrame) -> DataFrame:
    """Change rows ready to publish (``CAPTURE_COLUMNS``), one per changed
    row of each distinct log entry."""
    return capture_rows(distinct_entries(entries))


def capture_rows(entries: DataFrame) -> DataFrame:
    """Change rows of log entries already free of redeliveries.

    ``columns`` lists the image as (columnName, columnValue, isValid), a null
    value written as ''. ``row_key`` is the first column's value and
    ``msg_key`` is ``db.table:row_key``.
    """
    rows = row_changes(entries)
    columns = F.transform(F.col("image"), lambda c: F.struct(
        c["name"].alias("columnName"), F.coalesce(c["value"], F.lit("")).alias("columnValue"),
        c["updated"].alias("isValid")))
    out = rows.withColumn("columns", columns)
    row_key = F.get(F.col("columns"), 0)["columnValue"]
    return out.select(
        "log_file", "log_offset", "row_index", "db_name", "table_name", "op",
        F.unix_millis(F.col("event_time").cast("timestamp")).alias("event_ms"), "fetch_no",
        row_key.alias("row_key"),
        F.concat(F.col("db_name"), F.lit("."), F.col("table_name"), F.lit(":"), row_key).alias("msg_key"),
        "columns", F.col("event_time").cast("timestamp").alias("event_time"))


def encode_changes(captured: DataFrame) -> DataFrame:
    """Change messages as topic records: ``key`` (table and row) and JSON ``value``."""
    body = F.struct(
        F.col("fetch_no").alias("emptyCount"), F.col("log_file").alias("logFileName"),
        F.col("log_offset").alias("logFileOffset"), F.col("db_name").alias("dbName"),
        F.col("table_name").alias("tableName"), F.col("op").alias("eventType"),
        F.col("event_ms").alias("timestamp"), F.col("row_index").alias("rowIndex"),
        F.col("columns").alias("columnValueList"))
    return captured.select(F.col("msg_key").alias("key"), F.to_json(body).alias("value"))


def captured_as_changes(captured: DataFrame) -> DataFrame:
    """Captured rows in the parsed-change layout, without a JSON round trip."""
    cols = F.transform(F.col("columns"), lambda c: F.struct(
        c["columnName"].alias("name"), c["columnValue"].alias("value"),
        F.coalesce(c["isValid"], F.lit(False)).alias("changed")))
    return captured.select(
        "db_name", "table_name", "op", log_file_number(F.col("log_file")).alias("log_file_no"),
        "log_offset", "row_index", "event_ms", "fetch_no", "row_key", cols.alias("columns"), "event_time")


# ------------------------------------------------------------------ parse

def decode_changes(messages: DataFrame) -> DataFrame:
    """Parse every change topic record; ``reason`` is null for a valid change."""
    parsed = messages.withColumn("_read", read_object(F.col("value"), CHANGE_FIELDS))
    c = F.col("_read.object")
    file_no = log_file_number(c["logFileName"])
    offset = F.expr("try_cast(_read.object.logFileOffset AS BIGINT)")
    reason = (
        F.when(~is_object(F.col("_read")), F.lit(BAD_JSON))
        .when(~F.coalesce(c["eventType"].isin(*CHANGE_OPS), F.lit(False)), F.lit(UNKNOWN_EVENT))
        .when(F.coalesce(F.size(c["columnValueList"]), F.lit(-1)) <= 0, F.lit(EMPTY_COLUMNS))
        .when(c["dbName"].isNull() | c["tableName"].isNull() | c["logFileName"].isNull()
              | offset.isNull() | file_no.isNull(), F.lit(MISSING_FIELD)))
    columns = F.transform(c["columnValueList"], lambda x: F.struct(
        x["columnName"].alias("name"), x["columnValue"].alias("value"),
        F.coalesce(x["isValid"] == F.lit("true"), F.lit(False)).alias("changed")))
    keep = [x for x in messages.columns if x != "value"]
    return parsed.select(
        *keep, "value", reason.alias("reason"),
        c["dbName"].alias("db_name"), c["tableName"].alias("table_name"), c["eventType"].alias("op"),
        file_no.alias("log_file_no"), offset.alias("log_offset"),
        F.coalesce(F.expr("try_cast(_read.object.rowIndex AS INT)"), F.lit(0)).alias("row_index"),
        F.expr("try_cast(_read.object.timestamp AS BIGINT)").alias("event_ms"),
        F.expr("try_cast(_read.object.emptyCount AS BIGINT)").alias("fetch_no"),
        F.get(c["columnValueList"], 0)["columnValue"].alias("row_key"),
        columns.alias("columns"))


def parse_changes(messages: DataFrame) -> DataFrame:
    """Typed changes, one per topic record (``CHANGE_COLUMNS``)."""
    # Filtering after the dedupe keeps the reason test from being pushed
    # into the decoding projection, where it would parse the JSON again.
    return (decode_changes(messages).select("reason", *CHANGE_COLUMNS)
            .dropDuplicates(["msg_partition", "msg_offset"])
            .filter(F.col("reason").isNull()).drop("reason"))


def change_rejects(messages: DataFrame) -> DataFrame:
    """Change topic records that cannot become changes, each once, with the reason."""
    rejected_value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return (decode_changes(messages).select("msg_partition", "msg_offset", "reason", rejected_value)
            .dropDuplicates(["msg_partition", "msg_offset"])
            .filter(F.col("reason").isNotNull()))


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One change per log position (replays and producer retries removed)."""
    return changes.dropDuplicates(["log_file_no", "log_offset", "row_index"]).select(
        "log_file_no", "log_offset", "row_index", "db_name", "table_name", "op", "event_ms",
        "row_key", "columns")


# ------------------------------------------------------------- mutations

def target_table(db_name: Column, table_name: Column) -> Column:
    return F.concat(F.lit("mysql."), db_name, F.lit("."), table_name)


def choose_keys(changes: DataFrame, keys: dict[str, list[str]]) -> DataFrame:
    """Typed changes whose ``row_key`` comes from chosen columns instead of the first one.

    ``keys`` maps ``db.table`` to its key columns; other tables stay as they are.
    Several values are joined by ``:``, with ``\\`` before each ``:`` and ``\\`` inside
    them, so different keys never look alike. A missing value counts as empty.
    """
    def value(name: str) -> Column:
        return F.coalesce(F.get(F.filter("columns", lambda x: x["name"] == name), 0)["value"], F.lit(""))

    key = F.col("row_key")
    for table, names in keys.items():
        parts = [value(name) if len(names) == 1 else F.regexp_replace(value(name), r"([\\:])", r"\\$1") for name in names]
        key = F.when(F.concat_ws(".", "db_name", "table_name") == table, F.concat_ws(":", *parts)).otherwise(key)
    return changes.withColumn("row_key", key)


def to_mutations(changes: DataFrame) -> DataFrame:
    """Cell mutations of typed changes (``MUTATION_COLUMNS``), copies of one mutation once."""
    return cell_writes(changes).dropDuplicates(
        ["target_table", "row_key", "log_file_no", "log_offset", "row_index", "column_name"])


def cell_writes(changes: DataFrame, *keep: str) -> DataFrame:
    """``to_mutations`` with its copies, which a fold does not mind, and the columns ``keep``.

    INSERT puts every column, UPDATE only changed columns (none gives no
    row; the key was read before this filter), DELETE one marker with empty
    column name and value.
    """
    def cell(x: Column) -> Column:
        return F.struct(x["name"].alias("column_name"), x["value"].alias("column_value"))

    marker = F.array(F.struct(F.lit("").alias("column_name"), F.lit("").alias("column_value")))
    cells = (F.when(F.col("op") == "DELETE", marker)
             .when(F.col("op") == "INSERT", F.transform("columns", cell))
             .otherwise(F.transform(F.filter("columns", lambda x: x["changed"]), cell)))
    out = changes.select(
        target_table(F.col("db_name"), F.col("table_name")).alias("target_table"), "row_key", "op",
        "log_file_no", "log_offset", "row_index", *keep, F.inline(cells))
    return out.select(*MUTATION_COLUMNS, *keep)


def _position() -> Column:
    return F.struct(F.col("log_file_no").alias("file_no"), F.col("log_offset").alias("offset"),
                    F.col("row_index").alias("row_index"))


def latest_cells(mutations: DataFrame, *within: str) -> DataFrame:
    """Newest mutation per (table, row, column): ``target_table, row_key,
    column_name, deletes, pos, column_value``; one for each value of the columns ``within``. Delete markers are told by their
    operation, since a source column may have an empty name too."""
    newest = F.max(F.struct(_position().alias("pos"), F.col("column_value").alias("value")))
    return (mutations.groupBy(*within, "target_table", "row_key", "column_name", (F.col("op") == "DELETE").alias("deletes"))
            .agg(newest.alias("_m"))
            .select(*within, "target_table", "row_key", "column_name", "deletes", F.col("_m.pos").alias("pos"),
                    F.col("_m.value").alias("column_value")))


def live_cells(cells: DataFrame) -> DataFrame:
    """Cells newer than their row's latest delete (delete markers dropped).

    ``cells`` is the layout of ``latest_cells``. The window runs per row over
    at most one entry per column, so its groups stay small.
    """
    per_row = Window.partitionBy("target_table", "row_key")
    deleted_at = F.max(F.when(F.col("deletes"), F.col("pos"))).over(per_row)
    return (cells.withColumn("_deleted_at", deleted_at)
            .filter(~F.col("deletes")
                    & (F.col("_deleted_at").isNull() | (F.col("pos") > F.col("_deleted_at"))))
            .drop("_deleted_at", "deletes"))


def merge_cells(cells: DataFrame) -> DataFrame:
    """Rows of several ``latest_cells`` tables, one per cell: the later position wins."""
    newest = F.max(F.struct(F.col("pos").alias("pos"), F.col("column_value").alias("value")))
    return (cells.groupBy("target_table", "row_key", "column_name", "deletes").agg(newest.alias("_m"))
            .select("target_table", "row_key", "column_name", "deletes", F.col("_m.pos").alias("pos"),
                    F.col("_m.value").alias("column_value")))


def apply_mutations(mutations: DataFrame) -> DataFrame:
    """Current cells of every mirror table (``CELL_COLUMNS``).

    Per (table, row), D is the position of the latest DELETE. Each column
    holds the value of its newest put after D; a row with no such put is
    absent. Inserting on an existing key overwrites only the named cells,
    and an update after a delete starts a partial row.
    """
    return live_cells(latest_cells(mutations)).select(*CELL_COLUMNS)


def row_versions(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Every state that the rows of one source table had, one row per version.

    ``changes`` are typed changes, each log position once, with their
    ``event_time``. Values carry forward from change to change by the rule of
    ``apply_mutations``. A change that creates the row or alters one of
    ``columns`` starts a version; the next such change, or a delete, ends it.
    Versions are counted from 1 per row and run on after a delete. Changes of a
    row pass through one task, in log order and without being held in memory.
    """
    order = Window.partitionBy("row_key").orderBy("log_file_no", "log_offset", "row_index")
    written = (F.when(F.col("op") == "INSERT", F.col("columns")).when(F.col("op") == "UPDATE", F.filter("columns", lambda x: x["changed"]))
               .otherwise(F.array().cast(changes.schema["columns"].dataType)))
    deletes = F.col("op") == "DELETE"

    def put(name: str) -> Column:
        # A delete writes an end to every column. Of a column named twice, the greater value counts, as in the fold.
        value = F.array_max(F.transform(F.filter("written", lambda x: x["name"] == name), lambda x: F.struct(x["value"].alias("value"))))
        return F.when(deletes, F.struct(F.lit(None).cast("string").alias("value"))).otherwise(value)

    puts = changes.withColumn("written", written).select(
        "row_key", "log_file_no", "log_offset", "row_index", "event_time",
        F.when(deletes, F.lit(False)).when(F.size("written") > 0, F.lit(True)).alias("lives"), *[put(c).alias(c) for c in columns])
    states = puts.select("row_key", "log_file_no", "log_offset", "row_index", "event_time",
                         F.coalesce(F.last("lives", ignorenulls=True).over(order), F.lit(False)).alias("lives"),
                         F.struct(*[F.last(c, ignorenulls=True).over(order)["value"].alias(c) for c in columns]).alias("state"))
    before, lived = F.lag("state").over(order), F.coalesce(F.lag("lives").over(order), F.lit(False))
    edges = (states.withColumn("starts", F.col("lives") & (~lived | ~before.eqNullSafe(F.col("state"))))
             .withColumn("ends", lived & ~F.col("lives")).filter(F.col("starts") | F.col("ends")))
    versions = edges.select("row_key", "starts", F.sum(F.col("starts").cast("int")).over(order).cast("int").alias("version"),
                            F.col("event_time").alias("valid_from"), F.lead("event_time").over(order).alias("valid_to"), "state.*")
    return versions.filter("starts").drop("starts")


def mirror_by_key(entries: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Current rows of one source table under a key of several columns, from its log entries.

    A change first removes the row under the key of its before image, then
    writes its whole after image under that image's key. So a row moves when its
    key changes, and what a key holds depends on its newest change alone. Null
    values become empty text. ``since`` is when the key got a row that no later
    change took away. All steps combine before they shuffle, so a row with most
    of the changes stays cheap.
    """
    rows = distinct_entries(entries).filter((F.col("entry_type") == ROW_DATA) & F.col("op").isin(*CHANGE_OPS)).select(
        log_file_number(F.col("log_file")).alias("file_no"), "log_offset", F.col("event_time").cast("timestamp").alias("time"),
        "op", F.posexplode("rows").alias("row_index", "row"))

    def image(cells: Column) -> Column:
        def value(name: str) -> Column:
            cell = F.get(F.filter(cells, lambda x: x["name"] == name), 0)
            return F.when(cell.isNotNull(), F.coalesce(cell["value"], F.lit("")))
        return F.struct(*[F.coalesce(value(name), F.lit("")).alias(name) if name in keys else value(name).alias(name) for name in [*keys, *columns]])

    both = rows.select(F.struct("file_no", "log_offset", "row_index").alias("at"), "time",
                       F.when(F.col("op") != "INSERT", image(F.col("row.before"))).alias("before"),
                       F.when(F.col("op") != "DELETE", image(F.col("row.after"))).alias("after"))
    same = F.lit(True)
    for name in keys:
        same = same & F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}"))
    left = F.when(F.col("before").isNotNull() & ~same, F.struct(F.lit(False).alias("held"), F.col("before").alias("image")))
    came = F.when(F.col("after").isNotNull(), F.struct(F.lit(True).alias("held"), F.col("after").alias("image")))
    steps = both.select("at", "time", F.explode(F.array_compact(F.array(left, came))).alias("step")).select("at", "time", "step.held", "step.image.*")
    newest = steps.groupBy(*keys).agg(F.max(F.struct("at", "held", F.struct(*columns).alias("image"))).alias("last"),
                                      F.max(F.when(~F.col("held"), F.col("at"))).alias("emptied")).filter("last.held")
    begun = (steps.filter("held").join(newest.select(*keys, "emptied"), keys).filter(F.col("emptied").isNull() | (F.col("at") > F.col("emptied")))
             .groupBy(*keys).agg(F.min(F.struct("at", "time")).alias("first")))
    return newest.join(begun, keys).select(*keys, "last.image.*", F.col("first.time").alias("since"))


def row_view(cells: DataFrame) -> DataFrame:
    """One row per mirrored row with its cells as a map (bounded by the
    table's column count)."""
    grouped = cells.groupBy("target_table", "row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "column_value"))).alias("cells"))
    return grouped.select("target_table", "row_key", "cells", F.size("cells").cast("int").alias("cell_count"))


def pivot_cells(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Mirror cells of one table as typed-later text columns, one row per key.

    Columns never written are null. Grouping is per row key over at most one
    cell per column.
    """
    picks = [F.max(F.when(F.col("column_name") == c, F.col("column_value"))).alias(c) for c in columns]
    return cells.groupBy("row_key").agg(*picks)


def snapshot_mutations(snapshot: DataFrame, key: str, table: str) -> DataFrame:
    """A full table dump as puts of every column, positioned before any log
    change (file number -1). Values become text, nulls stay null."""
    cols = [c for c in snapshot.columns]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("column_value"))
                      for c in cols])
    return snapshot.select(
        F.lit(table).alias("target_table"), F.col(key).cast("string").alias("row_key"),
        F.lit("INSERT").alias("op"), F.lit(-1).cast("bigint").alias("log_file_no"),
        F.lit(-1).cast("bigint").alias("log_offset"), F.lit(-1).alias("row_index"), F.inline(cells)
    ).select(*MUTATION_COLUMNS)


# ------------------------------------------------------------ monitoring

def change_volume_hourly(changes: DataFrame) -> DataFrame:
    """Changes and distinct rows touched per table, operation and UTC hour."""
    hour = F.date_format(F.timestamp_millis("event_ms"), "yyyyMMddHH")
    return changes.groupBy("db_name", "table_name", "op", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("row_key").alias("rows_touched"))


def row_change_counts(changes: DataFrame) -> DataFrame:
    """Per mirrored row: changes, first and last change time, last operation."""
    pos = _position()
    grouped = changes.groupBy(
        target_table(F.col("db_name"), F.col("table_name")).alias("target_table"), "row_key").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min(F.struct(pos.alias("p"), F.col("event_ms").alias("ms"))).alias("_first"),
        F.max(F.struct(pos.alias("p"), F.col("event_ms").alias("ms"), F.col("op").alias("op"))).alias("_last"))
    return grouped.select(
        "target_table", "row_key", "changes", F.col("_first.ms").alias("first_ms"),
        F.col("_last.ms").alias("last_ms"), F.col("_last.op").alias("last_op"),
        (F.col("_last.op") == "DELETE").alias("deleted"))


def transaction_summary(entries: DataFrame) -> DataFrame:
    """One row per source transaction: a BEGIN entry and the entries after it
    up to and including the next END.

    Each entry needs the last transaction marker before it in log order.
    That is found per log file with a window (a file is bounded by the
    database's log rotation size), and carried into a file from the last
    marker of the files before it, taken from a one-row-per-file summary.
    """
    # Row images stay behind; only their number goes through the shuffles.
    brief = entries.select("log_file", "log_offset", "fetch_no", "entry_type", "table_name", "event_time",
                           F.size("rows").alias("row_count"))
    distinct = distinct_entries(brief).withColumn("_file_no", log_file_number(F.col("log_file")))
    is_marker = F.col("entry_type").isin(BEGIN, END)
    marker = F.when(is_marker, F.struct(F.col("log_offset").alias("offset"),
                                        (F.col("entry_type") == BEGIN).alias("is_begin"),
                                        F.col("log_file").alias("file")))
    in_file = Window.partitionBy("_file_no").orderBy("log_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    with_prev = distinct.withColumn("_prev", F.last(marker, ignorenulls=True).over(in_file))
    # Last marker of each file, then the last one among all earlier files.
    file_last = (distinct.filter(is_marker)
                 .groupBy("_file_no").agg(F.max(F.struct(
                     F.col("log_offset").alias("offset"), (F.col("entry_type") == BEGIN).alias("is_begin"),
                     F.col("log_file").alias("file"))).alias("_last")))
    # The table has one row per log file (bounded by log size over rotation
    # size, a few thousand rows per terabyte), so a global window over
    # it is cheap.
    earlier = Window.orderBy("_file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = (distinct.select("_file_no").distinct().join(file_last, "_file_no", "left")
             .select("_file_no", F.last("_last", ignorenulls=True).over(earlier).alias("_carry")))
    resolved = with_prev.join(files, "_file_no", "left").withColumn(
        "_m", F.coalesce(F.col("_prev"), F.col("_carry")))
    begin = (F.when(F.col("entry_type") == BEGIN, F.struct(F.col("log_file").alias("file"),
                                                           F.col("log_offset").alias("offset")))
             .when(F.col("_m.is_begin"), F.struct(F.col("_m.file").alias("file"),
                                                  F.col("_m.offset").alias("offset"))))
    members = resolved.withColumn("_begin", begin).filter(F.col("_begin").isNotNull())
    is_data = F.col("entry_type") == ROW_DATA
    summary = members.groupBy("_begin").agg(
        F.sum(is_data.cast("long")).alias("entries"),
        F.sum(F.when(is_data, F.col("row_count")).otherwise(0)).cast("long").alias("row_changes"),
        F.array_sort(F.collect_set(F.when(F.col("table_name") != "", F.col("table_name")))).alias("tables"),
        F.min(F.col("event_time").cast("timestamp")).alias("started"),
        F.max(F.col("event_time").cast("timestamp")).alias("ended"))
    return summary.select(F.col("_begin.file").alias("begin_file"), F.col("_begin.offset").alias("begin_offset"),
                          "entries", "row_changes", "tables", "started", "ended")
