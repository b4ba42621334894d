"""DuckDB SQL stating what the change queries return, used to test them.

Statements run over views named like the input tables. The mirror fold is
written with ``row_number`` windows over positions compared as lists, a
different route from the Spark aggregation.
"""

from flowtally.plans.clicks_sql import PARSED_CLICKS_SQL

# Valid changes: one row per topic record, typed as the parser types them.
PARSED_CHANGES = r"""
WITH msgs AS (
  SELECT msg_partition, msg_offset, broker_time, value FROM change_messages
  QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY broker_time) = 1
), env AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM msgs
), decoded AS (
  SELECT msg_partition, msg_offset, broker_time, value,
    CASE WHEN j IS NULL THEN 'bad_json'
         WHEN coalesce(j->>'eventType', '') NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_event'
         WHEN coalesce(json_type(j->'columnValueList'), '') <> 'ARRAY'
              OR json_array_length(j->'columnValueList') = 0 THEN 'empty_columns'
         WHEN j->>'dbName' IS NULL OR j->>'tableName' IS NULL OR j->>'logFileName' IS NULL
              OR TRY_CAST(j->>'logFileOffset' AS BIGINT) IS NULL
              OR NOT regexp_matches(j->>'logFileName', '\.[0-9]+$') THEN 'missing_field' END AS reason,
    j->>'dbName' AS db_name, j->>'tableName' AS table_name, j->>'eventType' AS op,
    TRY_CAST(regexp_extract(j->>'logFileName', '\.([0-9]+)$', 1) AS BIGINT) AS log_file_no,
    TRY_CAST(j->>'logFileOffset' AS BIGINT) AS log_offset,
    coalesce(TRY_CAST(j->>'rowIndex' AS INTEGER), 0) AS row_index,
    TRY_CAST(j->>'timestamp' AS BIGINT) AS event_ms,
    TRY_CAST(j->>'emptyCount' AS BIGINT) AS fetch_no,
    j->'columnValueList'->0->>'columnValue' AS row_key,
    CASE WHEN json_type(j->'columnValueList') = 'ARRAY' THEN
      list_transform(
        from_json(j->'columnValueList', '[{"columnName":"VARCHAR","columnValue":"VARCHAR","isValid":"JSON"}]'),
        lambda x: {'name': x.columnName, 'value': x.columnValue,
              'changed': coalesce(CAST(x.isValid AS VARCHAR) IN ('true', '"true"'), false)})
    END AS columns
  FROM env
), changes AS (
  SELECT * FROM decoded WHERE reason IS NULL
), positioned AS (
  SELECT DISTINCT ON (log_file_no, log_offset, row_index) * FROM changes
), mutations AS (
  SELECT DISTINCT 'mysql.' || db_name || '.' || table_name AS target_table, row_key, op,
         m.column_name, m.column_value, log_file_no, log_offset, row_index
  FROM (
    SELECT *, unnest(CASE WHEN op = 'DELETE' THEN [{'column_name': '', 'column_value': ''}]
                          WHEN op = 'INSERT' THEN list_transform(columns, lambda x: {'column_name': x.name, 'column_value': x.value})
                          ELSE list_transform(list_filter(columns, lambda x: x.changed),
                                              lambda x: {'column_name': x.name, 'column_value': x.value}) END) AS m
    FROM changes)
)
"""


def _mirror(mutations: str) -> str:
    """Cells of a mutation relation under the latest-put-after-latest-delete rule."""
    return f"""
, folded AS (
  SELECT *, [log_file_no, log_offset, row_index] AS pos,
         max(CASE WHEN column_name = '' THEN [log_file_no, log_offset, row_index] END)
           OVER (PARTITION BY target_table, row_key) AS deleted_at
  FROM {mutations}
), cells AS (
  SELECT target_table, row_key, column_name, column_value FROM folded
  WHERE column_name <> '' AND (deleted_at IS NULL OR pos > deleted_at)
  QUALIFY row_number() OVER (PARTITION BY target_table, row_key, column_name
                             ORDER BY log_file_no DESC, log_offset DESC, row_index DESC) = 1
)
"""


PARSED_CHANGES_SQL = PARSED_CHANGES + """
SELECT msg_partition, msg_offset, db_name, table_name, op, log_file_no, log_offset, row_index, event_ms,
       fetch_no, row_key, columns
FROM changes
"""

CHANGE_REJECTS_SQL = PARSED_CHANGES + """
SELECT msg_partition, msg_offset, reason, value FROM decoded WHERE reason IS NOT NULL
"""

MUTATIONS_SQL = PARSED_CHANGES + """
SELECT target_table, row_key, op, column_name, column_value, log_file_no, log_offset, row_index
FROM mutations
"""

MIRROR_CELLS_SQL = PARSED_CHANGES + _mirror("mutations") + """
SELECT target_table, row_key, column_name, column_value FROM cells
"""

MIRROR_ROWS_SQL = PARSED_CHANGES + _mirror("mutations") + """
SELECT target_table, row_key, map_from_entries(list({'k': column_name, 'v': column_value})) AS cells,
       CAST(count(*) AS INTEGER) AS cell_count
FROM cells GROUP BY target_table, row_key
"""

MIRROR_AS_OF_SQL = PARSED_CHANGES + """
, early AS (
  SELECT m.* FROM mutations m
  JOIN (SELECT DISTINCT log_file_no, log_offset, row_index, event_ms FROM changes) c
  USING (log_file_no, log_offset, row_index)
  WHERE c.event_ms <= 1736899200000
)
""" + _mirror("early") + """
SELECT target_table, row_key, column_name, column_value FROM cells
"""

DISTINCT_CHANGES_SQL = PARSED_CHANGES + """
SELECT log_file_no, log_offset, row_index, db_name, table_name, op, event_ms, row_key, columns
FROM positioned
"""

CHANGE_VOLUME_SQL = PARSED_CHANGES + """
SELECT db_name, table_name, op, strftime(epoch_ms(event_ms), '%Y%m%d%H') AS hour,
       CAST(count(*) AS BIGINT) AS changes, CAST(count(DISTINCT row_key) AS BIGINT) AS rows_touched
FROM positioned GROUP BY ALL
"""

ROW_CHANGE_COUNTS_SQL = PARSED_CHANGES + """
, ordered AS (
  SELECT 'mysql.' || db_name || '.' || table_name AS target_table, row_key, event_ms, op,
         row_number() OVER (PARTITION BY db_name, table_name, row_key
                            ORDER BY log_file_no, log_offset, row_index) AS first_rank,
         row_number() OVER (PARTITION BY db_name, table_name, row_key
                            ORDER BY log_file_no DESC, log_offset DESC, row_index DESC) AS last_rank
  FROM positioned
)
SELECT target_table, row_key, CAST(count(*) AS BIGINT) AS changes,
       max(CASE WHEN first_rank = 1 THEN event_ms END) AS first_ms,
       max(CASE WHEN last_rank = 1 THEN event_ms END) AS last_ms,
       max(CASE WHEN last_rank = 1 THEN op END) AS last_op,
       max(CASE WHEN last_rank = 1 THEN op END) = 'DELETE' AS deleted
FROM ordered GROUP BY target_table, row_key
"""

REPLICATION_LAG_SQL = PARSED_CHANGES + """
SELECT strftime(broker_time AT TIME ZONE 'UTC', '%Y%m%d%H') AS hour, CAST(count(*) AS BIGINT) AS messages,
       max(epoch_ms(broker_time) - event_ms) AS max_lag_ms,
       CAST(avg(epoch_ms(broker_time) - event_ms) AS DOUBLE) AS mean_lag_ms
FROM changes GROUP BY 1
"""

GOODS_CURRENT_SQL = PARSED_CHANGES + """
, seeded AS (
  SELECT 'mysql.shop.goods' AS target_table, CAST(goods_id AS VARCHAR) AS row_key, 'INSERT' AS op,
         c.column_name, c.column_value, -1 AS log_file_no, -1 AS log_offset, -1 AS row_index
  FROM goods_snapshot,
  LATERAL (VALUES ('goods_id', CAST(goods_id AS VARCHAR)), ('goods_name', goods_name),
                  ('type_id', CAST(type_id AS VARCHAR)), ('list_price', CAST(list_price AS VARCHAR)),
                  ('promo_price', CAST(promo_price AS VARCHAR)), ('stock', CAST(stock AS VARCHAR)),
                  ('detail', detail)) AS c(column_name, column_value)
  UNION ALL
  SELECT * FROM mutations WHERE target_table = 'mysql.shop.goods'
)
""" + _mirror("seeded") + """
, wide AS (
  SELECT row_key,
    max(CASE WHEN column_name = 'goods_name' THEN column_value END) AS goods_name,
    max(CASE WHEN column_name = 'type_id' THEN column_value END) AS type_id,
    max(CASE WHEN column_name = 'list_price' THEN column_value END) AS list_price,
    max(CASE WHEN column_name = 'promo_price' THEN column_value END) AS promo_price,
    max(CASE WHEN column_name = 'stock' THEN column_value END) AS stock,
    max(CASE WHEN column_name = 'detail' THEN column_value END) AS detail
  FROM cells GROUP BY row_key
)
SELECT TRY_CAST(row_key AS BIGINT) AS goods_id, goods_name, TRY_CAST(type_id AS INTEGER) AS type_id,
       TRY_CAST(list_price AS DECIMAL(12,2)) AS list_price, TRY_CAST(promo_price AS DECIMAL(12,2)) AS promo_price,
       TRY_CAST(stock AS INTEGER) AS stock, detail
FROM wide
"""

GOODS_TYPE_CURRENT_SQL = PARSED_CHANGES + _mirror("mutations") + """
SELECT row_key, TRY_CAST(row_key AS INTEGER) AS type_id,
       max(CASE WHEN column_name = 'type_name' THEN column_value END) AS type_name
FROM cells WHERE target_table = 'mysql.shop.goods_type' GROUP BY row_key
"""

# Decoded log entries: one per (log_file, log_offset) with the least fetch number.
ENTRIES = r"""
WITH entries AS (
  SELECT * EXCLUDE (fetch_no), min(fetch_no) OVER (PARTITION BY log_file, log_offset) AS fetch_no
  FROM binlog_entries
  QUALIFY row_number() OVER (PARTITION BY log_file, log_offset ORDER BY fetch_no) = 1
), captured AS (
  SELECT log_file, log_offset, CAST(i - 1 AS INTEGER) AS row_index, db_name, table_name, op,
         epoch_ms(event_time) AS event_ms, fetch_no,
         list_transform(CASE WHEN op = 'DELETE' THEN rows[i].before ELSE rows[i].after END,
                        lambda c: {'columnName': c.name, 'columnValue': coalesce(c.value, ''), 'isValid': c.updated})
           AS columns
  FROM (SELECT *, generate_subscripts(rows, 1) AS i FROM entries
        WHERE entry_type = 'ROWDATA' AND op IN ('INSERT', 'UPDATE', 'DELETE'))
)
"""

CAPTURED_CHANGES_SQL = ENTRIES + """
SELECT log_file, log_offset, row_index, db_name, table_name, op, event_ms, fetch_no,
       columns[1].columnValue AS row_key,
       db_name || '.' || table_name || ':' || columns[1].columnValue AS msg_key, columns
FROM captured
"""

MEMBER_CURRENT_SQL = ENTRIES + r"""
, member_mutations AS (
  SELECT 'member' AS target_table, columns[1].columnValue AS row_key, m.column_name, m.column_value,
         CAST(regexp_extract(log_file, '\.([0-9]+)$', 1) AS BIGINT) AS log_file_no, log_offset, row_index
  FROM (
    SELECT *, unnest(CASE WHEN op = 'DELETE' THEN [{'column_name': '', 'column_value': ''}]
                          WHEN op = 'INSERT' THEN list_transform(columns, lambda x: {'column_name': x.columnName, 'column_value': x.columnValue})
                          ELSE list_transform(list_filter(columns, lambda x: coalesce(x.isValid, false)),
                                              lambda x: {'column_name': x.columnName, 'column_value': x.columnValue}) END) AS m
    FROM captured WHERE table_name = 'member')
)
""" + _mirror("member_mutations") + """
SELECT row_key AS member_id,
  max(CASE WHEN column_name = 'nick' THEN column_value END) AS nick,
  max(CASE WHEN column_name = 'level' THEN column_value END) AS level,
  max(CASE WHEN column_name = 'city' THEN column_value END) AS city,
  max(CASE WHEN column_name = 'points' THEN column_value END) AS points,
  max(CASE WHEN column_name = 'remark' THEN column_value END) AS remark
FROM cells GROUP BY row_key
"""

TRANSACTIONS_SQL = r"""
WITH entries AS (
  SELECT *, CAST(regexp_extract(log_file, '\.([0-9]+)$', 1) AS BIGINT) AS file_no
  FROM binlog_entries
  QUALIFY row_number() OVER (PARTITION BY log_file, log_offset ORDER BY fetch_no) = 1
), marked AS (
  SELECT *,
    last_value(CASE WHEN entry_type IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')
                    THEN {'begin': entry_type = 'TRANSACTIONBEGIN', 'file': log_file, 'offset': log_offset} END
               IGNORE NULLS) OVER (ORDER BY file_no, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS prev
  FROM entries
), members AS (
  SELECT *,
    CASE WHEN entry_type = 'TRANSACTIONBEGIN' THEN log_file WHEN prev.begin THEN prev.file END AS begin_file,
    CASE WHEN entry_type = 'TRANSACTIONBEGIN' THEN log_offset WHEN prev.begin THEN prev.offset END AS begin_offset
  FROM marked
)
SELECT begin_file, begin_offset,
       CAST(sum(CASE WHEN entry_type = 'ROWDATA' THEN 1 ELSE 0 END) AS BIGINT) AS entries,
       CAST(sum(CASE WHEN entry_type = 'ROWDATA' THEN len(rows) ELSE 0 END) AS BIGINT) AS row_changes,
       coalesce(list_sort(list_distinct(list(CASE WHEN table_name <> '' THEN table_name END))), []) AS tables,
       min(event_time) AS started, max(event_time) AS ended
FROM members WHERE begin_file IS NOT NULL GROUP BY begin_file, begin_offset
"""

GOODS_DIFF_SQL = GOODS_CURRENT_SQL.replace("""SELECT TRY_CAST(row_key AS BIGINT) AS goods_id, goods_name,""", """, current AS (
SELECT TRY_CAST(row_key AS BIGINT) AS goods_id, goods_name,""").rstrip() + """
), compared AS (
  SELECT coalesce(b.goods_id, a.goods_id) AS goods_id, b.goods_id IS NULL AS added, a.goods_id IS NULL AS removed,
         list_filter(['goods_name', 'type_id', 'list_price', 'promo_price', 'stock', 'detail'],
           lambda c: CASE c WHEN 'goods_name' THEN b.goods_name IS DISTINCT FROM a.goods_name
                            WHEN 'type_id' THEN b.type_id IS DISTINCT FROM a.type_id
                            WHEN 'list_price' THEN b.list_price IS DISTINCT FROM a.list_price
                            WHEN 'promo_price' THEN b.promo_price IS DISTINCT FROM a.promo_price
                            WHEN 'stock' THEN b.stock IS DISTINCT FROM a.stock
                            ELSE b.detail IS DISTINCT FROM a.detail END) AS differing
  FROM goods_snapshot b FULL OUTER JOIN current a ON b.goods_id = a.goods_id
)
SELECT goods_id,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS status,
       CASE WHEN added OR removed THEN CAST([] AS VARCHAR[]) ELSE differing END AS changed_columns
FROM compared WHERE added OR removed OR len(differing) > 0
"""

GOODS_TRAFFIC_SQL = f"""
WITH goods AS ({GOODS_CURRENT_SQL}),
types AS ({GOODS_TYPE_CURRENT_SQL}),
viewed AS (
  SELECT product_id, CAST(sum(hits) AS BIGINT) AS views, count(DISTINCT user_id) AS visitors
  FROM ({PARSED_CLICKS_SQL}) GROUP BY ALL
)
SELECT coalesce(CAST(goods_id AS VARCHAR), product_id) AS product_id, goods_id IS NOT NULL AS listed, goods_name, goods.type_id,
       type_name, list_price, coalesce(views, 0) AS views, coalesce(visitors, 0) AS visitors
FROM goods LEFT JOIN types ON CAST(goods.type_id AS VARCHAR) = types.row_key
  FULL JOIN viewed ON CAST(goods_id AS VARCHAR) = product_id
"""
