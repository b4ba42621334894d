"""DuckDB SQL stating what the click jobs return, used to test them."""

from flowtally.plans.clicks_sql import VALID_CLICKS

# All six reports in long form, visitor counts as distinct counts where the
# definition allows it.
ALL_REPORTS = VALID_CLICKS + """
, reports AS (
  SELECT 'channel' AS report, channel_id, CAST(NULL AS VARCHAR) AS dim, CAST(NULL AS VARCHAR) AS grain,
         CAST(NULL AS VARCHAR) AS period, CAST(sum(hits) AS BIGINT) AS pv, CAST(NULL AS BIGINT) AS uv,
         CAST(NULL AS BIGINT) AS new_count, CAST(NULL AS BIGINT) AS old_count
  FROM clicks GROUP BY channel_id
  UNION ALL
  SELECT 'channel_pvuv', channel_id, NULL, grain, period, CAST(sum(hits) AS BIGINT),
         CAST(count(DISTINCT user_id) AS BIGINT), NULL, NULL
  FROM grains GROUP BY channel_id, grain, period
  UNION ALL
  SELECT 'channel_freshness', channel_id, NULL, grain, period, NULL, NULL,
         CAST(sum(is_new) AS BIGINT), CAST(sum(is_old) AS BIGINT)
  FROM grains GROUP BY channel_id, grain, period
  UNION ALL
  SELECT 'channel_area', channel_id, address, grain, period, CAST(sum(hits) AS BIGINT), CAST(sum(f) AS BIGINT),
         CAST(sum(is_new) AS BIGINT), CAST(sum(is_old) AS BIGINT)
  FROM grains GROUP BY channel_id, address, grain, period
  UNION ALL
  SELECT 'channel_network', channel_id, network, grain, period, CAST(sum(hits) AS BIGINT), CAST(sum(f) AS BIGINT),
         CAST(sum(is_new) AS BIGINT), CAST(sum(is_old) AS BIGINT)
  FROM grains GROUP BY channel_id, network, grain, period
  UNION ALL
  SELECT 'channel_browser', channel_id, browser, grain, period, CAST(sum(hits) AS BIGINT), CAST(sum(f) AS BIGINT),
         CAST(sum(is_new) AS BIGINT), CAST(sum(is_old) AS BIGINT)
  FROM grains GROUP BY channel_id, browser, grain, period
)
"""

CLICK_REPORTS_SQL = ALL_REPORTS + """
SELECT report, channel_id, dim, grain, period, pv, uv, new_count, old_count FROM reports
"""

ARCHIVED_CLICKS_SQL = VALID_CLICKS + """
SELECT msg_partition, msg_offset, day_key AS event_day, channel_id, user_id, hits, event_time FROM clicks
"""

DISTINCT_RECORDS_SQL = """
SELECT DISTINCT ON (msg_partition, msg_offset) msg_offset, msg_partition, broker_time, value
FROM click_messages
"""

INGEST_QUALITY_SQL = VALID_CLICKS + """
, per_day AS (
  SELECT strftime(broker_time AT TIME ZONE 'UTC', '%Y%m%d') AS day, count(*) AS records
  FROM click_messages GROUP BY 1
), kept AS (
  SELECT strftime(broker_time AT TIME ZONE 'UTC', '%Y%m%d') AS day, count(*) AS kept,
         count(*) FILTER (WHERE reason IS NULL) AS valid,
         count(*) FILTER (WHERE reason = 'bad_envelope') AS bad_envelope,
         count(*) FILTER (WHERE reason = 'bad_message') AS bad_message,
         count(*) FILTER (WHERE reason = 'missing_field') AS missing_field
  FROM decoded GROUP BY 1
)
SELECT day, CAST(records AS BIGINT) AS records, CAST(records - kept AS BIGINT) AS replays,
       CAST(valid AS BIGINT) AS valid, CAST(bad_envelope AS BIGINT) AS bad_envelope,
       CAST(bad_message AS BIGINT) AS bad_message, CAST(missing_field AS BIGINT) AS missing_field
FROM per_day JOIN kept USING (day)
"""

LATE_CLICKS_SQL = VALID_CLICKS + """
, fronts AS (
  SELECT broker_time, epoch_ms(event_time) AS t,
         max(epoch_ms(event_time)) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
  FROM clicks
)
SELECT strftime(broker_time AT TIME ZONE 'UTC', '%Y%m%d%H') AS hour, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE t < front - 2000) AS BIGINT) AS late_clicks,
       max(front - t) FILTER (WHERE t < front - 2000) AS max_lateness_ms
FROM fronts GROUP BY 1
"""

COLLECTED_CLICKS_SQL = """
SELECT request_id, CAST(1 AS BIGINT) AS hits, epoch_ms(received_at) AS event_ms, body AS message
FROM click_requests
"""

LAST_VISIT_LOOKUP_SQL = VALID_CLICKS + """
SELECT c.msg_partition, c.msg_offset, c.user_id, c.channel_id, h.row_key IS NOT NULL AS found,
       h.last_visited_ms AS stored_last_ms
FROM clicks c LEFT JOIN visitor_history h ON h.row_key = c.user_id || ':' || c.channel_id
"""

MERGED_HISTORY_SQL = VALID_CLICKS + """
, fresh AS (
  SELECT user_id || ':' || channel_id AS row_key, user_id, channel_id,
         CAST(max(epoch_ms(event_time)) AS BIGINT) AS last_visited_ms
  FROM clicks GROUP BY user_id, channel_id
)
SELECT coalesce(s.row_key, n.row_key) AS row_key,
       CASE WHEN n.row_key IS NULL THEN s.user_id ELSE coalesce(s.user_id, n.user_id) END AS user_id,
       CASE WHEN n.row_key IS NULL THEN s.channel_id ELSE coalesce(s.channel_id, n.channel_id) END AS channel_id,
       greatest(s.last_visited_ms, n.last_visited_ms) AS last_visited_ms
FROM visitor_history s FULL OUTER JOIN fresh n ON s.row_key = n.row_key
"""

ACCUMULATED_VISITS_SQL = VALID_CLICKS + """
, stored AS (
  SELECT channel_id, sum(coalesce(pv, 0)) AS visited FROM report_counters
  WHERE table_name = 'channel' GROUP BY channel_id
), fresh AS (
  SELECT channel_id, sum(hits) AS visited FROM clicks GROUP BY channel_id
)
SELECT coalesce(s.channel_id, n.channel_id) AS channel_id,
       CAST(coalesce(s.visited, 0) + coalesce(n.visited, 0) AS BIGINT) AS visited
FROM stored s FULL OUTER JOIN fresh n ON s.channel_id = n.channel_id
"""

TYPED_COUNTERS_SQL = """
SELECT table_name, row_key, channel_id, dim,
       CASE length(period) WHEN 6 THEN 'month' WHEN 8 THEN 'day' WHEN 10 THEN 'hour' END AS grain, period,
       CASE WHEN table_name IN ('channel', 'channel_pvuv', 'channel_area', 'channel_network', 'channel_browser')
            THEN coalesce(pv, 0) END AS pv,
       CASE WHEN table_name IN ('channel_pvuv', 'channel_area', 'channel_network', 'channel_browser')
            THEN coalesce(uv, 0) END AS uv,
       CASE WHEN table_name IN ('channel_freshness', 'channel_area', 'channel_network', 'channel_browser')
            THEN coalesce(new_count, 0) END AS new_count,
       CASE WHEN table_name IN ('channel_freshness', 'channel_area', 'channel_network', 'channel_browser')
            THEN coalesce(old_count, 0) END AS old_count
FROM report_counters
"""

# Incremental totals: flags seeded by stored history, deltas added to
# stored counters by key.
INCREMENTAL_COUNTERS_SQL = VALID_CLICKS.replace("""), flagged AS (""", """), stored_visits AS (
  SELECT coalesce(user_id, split_part(row_key, ':', 1)) AS h_user,
         coalesce(channel_id, substr(row_key, strpos(row_key, ':') + 1)) AS h_channel,
         max(last_visited_ms) AS last_ms
  FROM visitor_history GROUP BY ALL
), seeded AS (
  SELECT o.* REPLACE (CASE WHEN h.last_ms IS NULL THEN o.prev_time
                           WHEN o.prev_time IS NULL OR epoch_ms(h.last_ms) > o.prev_time THEN epoch_ms(h.last_ms)
                           ELSE o.prev_time END AS prev_time)
  FROM ordered o LEFT JOIN stored_visits h ON h.h_user = o.user_id AND h.h_channel = o.channel_id
), flagged AS (""").replace(
    "  FROM ordered\n), grains AS", "  FROM seeded\n), grains AS") + """
, reports AS (
  SELECT 'channel' AS report, channel_id, CAST(NULL AS VARCHAR) AS dim, CAST(NULL AS VARCHAR) AS period,
         CAST(sum(hits) AS BIGINT) AS pv, CAST(NULL AS BIGINT) AS uv,
         CAST(NULL AS BIGINT) AS new_count, CAST(NULL AS BIGINT) AS old_count
  FROM clicks GROUP BY channel_id
  UNION ALL
  SELECT 'channel_pvuv', channel_id, NULL, period, CAST(sum(hits) AS BIGINT), CAST(sum(f) AS BIGINT), NULL, NULL
  FROM grains GROUP BY channel_id, period
  UNION ALL
  SELECT 'channel_freshness', channel_id, NULL, period, NULL, NULL, CAST(sum(is_new) AS BIGINT),
         CAST(sum(is_old) AS BIGINT)
  FROM grains GROUP BY channel_id, period
  UNION ALL
  SELECT 'channel_area', channel_id, address, period, CAST(sum(hits) AS BIGINT), CAST(sum(f) AS BIGINT),
         CAST(sum(is_new) AS BIGINT), CAST(sum(is_old) AS BIGINT)
  FROM grains GROUP BY channel_id, address, period
  UNION ALL
  SELECT 'channel_network', channel_id, network, period, CAST(sum(hits) AS BIGINT), CAST(sum(f) AS BIGINT),
         CAST(sum(is_new) AS BIGINT), CAST(sum(is_old) AS BIGINT)
  FROM grains GROUP BY channel_id, network, period
  UNION ALL
  SELECT 'channel_browser', channel_id, browser, period, CAST(sum(hits) AS BIGINT), CAST(sum(f) AS BIGINT),
         CAST(sum(is_new) AS BIGINT), CAST(sum(is_old) AS BIGINT)
  FROM grains GROUP BY channel_id, browser, period
), delta AS (
  SELECT report AS table_name,
         CASE WHEN report = 'channel' THEN channel_id
              WHEN report IN ('channel_pvuv', 'channel_freshness') THEN channel_id || ':' || period
              WHEN report = 'channel_area' THEN channel_id || ':' || coalesce(dim, 'null') || ':' || period
              ELSE channel_id || ':' || period || ':' || coalesce(dim, 'null') END AS row_key,
         channel_id, dim, period, pv, uv, new_count, old_count
  FROM reports
), merged AS (
  SELECT coalesce(s.table_name, d.table_name) AS table_name, coalesce(s.row_key, d.row_key) AS row_key,
         coalesce(s.channel_id, d.channel_id) AS channel_id, coalesce(s.dim, d.dim) AS dim,
         coalesce(s.period, d.period) AS period,
         coalesce(s.pv, 0) + coalesce(d.pv, 0) AS pv, coalesce(s.uv, 0) + coalesce(d.uv, 0) AS uv,
         coalesce(s.new_count, 0) + coalesce(d.new_count, 0) AS new_count,
         coalesce(s.old_count, 0) + coalesce(d.old_count, 0) AS old_count
  FROM report_counters s FULL OUTER JOIN delta d ON s.table_name = d.table_name AND s.row_key = d.row_key
)
SELECT table_name, row_key, channel_id, dim, period,
       CASE WHEN table_name <> 'channel_freshness' THEN CAST(pv AS BIGINT) END AS pv,
       CASE WHEN table_name NOT IN ('channel', 'channel_freshness') THEN CAST(uv AS BIGINT) END AS uv,
       CASE WHEN table_name NOT IN ('channel', 'channel_pvuv') THEN CAST(new_count AS BIGINT) END AS new_count,
       CASE WHEN table_name NOT IN ('channel', 'channel_pvuv') THEN CAST(old_count AS BIGINT) END AS old_count
FROM merged
"""

# Posted clicks, wrapped as the topic's records are.
POSTED_TRAFFIC_SQL = VALID_CLICKS.replace("""  SELECT msg_partition, msg_offset, broker_time, value
  FROM click_messages
  QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY broker_time) = 1
""", """  SELECT 0 AS msg_partition, request_id AS msg_offset, received_at AS broker_time,
         CAST(json_object('count', 1, 'message', body, 'timestamp', epoch_ms(received_at)) AS VARCHAR) AS value
  FROM click_requests
""") + """
SELECT channel_id, grain, period, CAST(sum(hits) AS BIGINT) AS pv, count(DISTINCT user_id) AS uv,
       CAST(sum(is_new) AS BIGINT) AS new_count, count(DISTINCT user_id) - CAST(sum(is_new) AS BIGINT) AS old_count
FROM grains GROUP BY ALL
"""

TOPIC_GAPS_SQL = """
WITH seen AS (
  SELECT 'clicks' AS topic, msg_partition, msg_offset, broker_time FROM click_messages
  UNION SELECT 'changes', msg_partition, msg_offset, broker_time FROM change_messages
), following AS (
  SELECT *, lead(msg_offset) OVER next AS next_offset, lead(broker_time) OVER next AS next_time
  FROM seen WINDOW next AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, msg_offset + 1 AS first_missing, next_offset - 1 AS last_missing, next_offset - msg_offset - 1 AS missing,
       broker_time AS before_time, next_time AS after_time
FROM following WHERE next_offset > msg_offset + 1
"""

VISITS = VALID_CLICKS + """
, stays AS (
  SELECT *, CASE WHEN entry_time <= leave_time THEN entry_time ELSE epoch_ms(event_time) END AS start_ms,
         CASE WHEN entry_time <= leave_time THEN leave_time ELSE epoch_ms(event_time) END AS end_ms
  FROM clicks
), opened AS (
  SELECT *, start_ms > coalesce(max(end_ms) OVER (PARTITION BY user_id ORDER BY start_ms, msg_partition, msg_offset
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), start_ms - 1) AS opens
  FROM stays
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY start_ms, msg_partition, msg_offset) AS number FROM opened
), visits AS (
  SELECT user_id, min(start_ms) AS started_ms, max(end_ms) AS ended_ms, CAST(sum(hits) AS BIGINT) AS clicks,
         count(DISTINCT channel_id) AS channels,
         first(channel_id ORDER BY start_ms, msg_partition, msg_offset) AS entry_channel,
         first(channel_id ORDER BY end_ms DESC, msg_partition, msg_offset) AS exit_channel,
         first(source ORDER BY start_ms, msg_partition, msg_offset) AS source
  FROM numbered GROUP BY user_id, number
)
"""

SITE_VISITS_SQL = VISITS + """
SELECT * FROM visits
"""

# Visitors present over time, with an extra point at the start of every hour.
PEAK_VISITORS_SQL = VISITS + """
, hours AS (
  SELECT user_id, unnest(range(started_ms // 3600000, ended_ms // 3600000 + 1)) AS hour FROM visits
), changes AS (
  SELECT started_ms AS ms, 1 AS step FROM visits
  UNION ALL SELECT ended_ms + 1, -1 FROM visits
  UNION ALL SELECT DISTINCT hour * 3600000, 0 FROM hours
), present AS (
  SELECT DISTINCT ms, ms // 3600000 AS hour, sum(step) OVER (ORDER BY ms) AS there FROM changes
), peaks AS (
  SELECT hour, max(there) AS there, arg_min(ms, (-there, ms)) AS ms FROM present GROUP BY hour
)
SELECT strftime(epoch_ms(hour * 3600000), '%Y%m%d%H') AS hour, CAST(there AS BIGINT) AS peak_visitors, ms AS peak_ms,
       (SELECT count(DISTINCT user_id) FROM hours h WHERE h.hour = p.hour) AS visitors
FROM peaks p WHERE there > 0
"""
