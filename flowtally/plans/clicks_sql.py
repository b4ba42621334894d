"""DuckDB SQL stating what the click queries return, used to test them.

Each constant is a complete statement over views named like the input tables
(``click_messages``...). They compute the same results by a different route
(per-visitor ``lag`` windows and ``count(DISTINCT ...)``), so agreement
checks the Spark plans rather than repeating them.
"""

# Valid clicks: one row per topic record, typed as the parser types them.
VALID_CLICKS = """
WITH msgs AS (
  SELECT msg_partition, msg_offset, broker_time, value
  FROM click_messages
  QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY broker_time) = 1
), env AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM msgs
), classified AS (
  SELECT *,
    CASE WHEN j IS NOT NULL AND json_type(j->'message') = 'VARCHAR' THEN j->>'message' END AS inner_text,
    CASE WHEN j IS NOT NULL AND json_type(j->'timestamp') IN ('UBIGINT', 'BIGINT')
         THEN CAST(j->>'timestamp' AS BIGINT) END AS ts_ms
  FROM env
), parsed AS (
  SELECT *,
    CASE WHEN inner_text IS NOT NULL AND json_valid(inner_text) AND json_type(inner_text::JSON) = 'OBJECT'
         THEN inner_text::JSON END AS c
  FROM classified
), decoded AS (
  SELECT msg_partition, msg_offset, broker_time, value,
    CASE WHEN ts_ms IS NULL THEN 'bad_envelope'
         WHEN c IS NULL THEN 'bad_message'
         WHEN c->>'userID' IS NULL OR c->>'channelID' IS NULL THEN 'missing_field' END AS reason,
    c->>'channelID' AS channel_id, c->>'categoryID' AS category_id, c->>'produceID' AS product_id,
    c->>'userID' AS user_id, c->>'country' AS country, c->>'province' AS province, c->>'city' AS city,
    c->>'network' AS network, c->>'source' AS source, c->>'browserType' AS browser,
    TRY_CAST(c->>'entryTime' AS BIGINT) AS entry_time, TRY_CAST(c->>'leaveTime' AS BIGINT) AS leave_time,
    CAST(coalesce(TRY_CAST(j->>'count' AS BIGINT), 1) AS BIGINT) AS hits,
    epoch_ms(ts_ms) AS event_time
  FROM parsed
), clicks AS (
  SELECT *,
    CASE WHEN country IS NULL AND province IS NULL AND city IS NULL THEN NULL
         ELSE concat_ws('', country, province, city) END AS address,
    strftime(event_time, '%Y%m') AS month_key, strftime(event_time, '%Y%m%d') AS day_key,
    strftime(event_time, '%Y%m%d%H') AS hour_key
  FROM decoded WHERE reason IS NULL
), ordered AS (
  SELECT *, lag(event_time) OVER (PARTITION BY user_id, channel_id
                                  ORDER BY event_time, msg_partition, msg_offset) AS prev_time
  FROM clicks
), flagged AS (
  SELECT *,
    CAST(prev_time IS NULL AS INTEGER) AS is_new,
    CAST(prev_time IS NULL OR hour_key > strftime(prev_time, '%Y%m%d%H') AS INTEGER) AS is_hour_new,
    CAST(prev_time IS NULL OR day_key > strftime(prev_time, '%Y%m%d') AS INTEGER) AS is_day_new,
    CAST(prev_time IS NULL OR month_key > strftime(prev_time, '%Y%m') AS INTEGER) AS is_month_new
  FROM ordered
), grains AS (
  SELECT msg_partition, msg_offset, g.grain, g.period, channel_id, user_id, address, network, browser,
         source, hits, g.f, is_new, CAST(is_new = 0 AND g.f = 1 AS INTEGER) AS is_old
  FROM flagged,
  LATERAL (VALUES ('hour', hour_key, is_hour_new), ('day', day_key, is_day_new),
                  ('month', month_key, is_month_new)) AS g(grain, period, f)
)
"""

PARSED_CLICKS_SQL = VALID_CLICKS + """
SELECT msg_partition, msg_offset, channel_id, category_id, product_id, user_id, country, province, city,
       network, source, browser, entry_time, leave_time, hits, event_time
FROM clicks
"""

CLICK_REJECTS_SQL = VALID_CLICKS + """
SELECT msg_partition, msg_offset, reason, value FROM decoded WHERE reason IS NOT NULL
"""

WIDENED_CLICKS_SQL = VALID_CLICKS + """
SELECT msg_partition, msg_offset, user_id, channel_id, address, month_key, day_key, hour_key, hits, event_time
FROM clicks
"""

VISIT_FLAGS_SQL = VALID_CLICKS + """
SELECT msg_partition, msg_offset, user_id, channel_id, event_time, is_new, is_hour_new, is_day_new, is_month_new
FROM flagged
"""

GRAIN_ROWS_SQL = VALID_CLICKS + """
SELECT msg_partition, msg_offset, grain, period, channel_id, user_id, address, network, browser, hits,
       f, is_new, is_old
FROM grains
"""

CHANNEL_VISITS_SQL = VALID_CLICKS + """
SELECT channel_id, CAST(sum(hits) AS BIGINT) AS visited FROM clicks GROUP BY channel_id
"""

HOURLY_PVUV_SQL = VALID_CLICKS + """
SELECT channel_id, hour_key AS period, CAST(sum(hits) AS BIGINT) AS pv,
       CAST(count(DISTINCT user_id) AS BIGINT) AS uv
FROM clicks GROUP BY channel_id, hour_key
"""

PVUV_SQL = VALID_CLICKS + """
SELECT channel_id, grain, period, CAST(sum(hits) AS BIGINT) AS pv,
       CAST(count(DISTINCT user_id) AS BIGINT) AS uv
FROM grains GROUP BY channel_id, grain, period
"""

PERIOD_PV_SQL = VALID_CLICKS + """
SELECT channel_id, grain, period, CAST(sum(hits) AS BIGINT) AS pv FROM grains GROUP BY channel_id, grain, period
"""

FRESHNESS_SQL = VALID_CLICKS + """
SELECT channel_id, grain, period, CAST(sum(is_new) AS BIGINT) AS new_count,
       CAST(sum(is_old) AS BIGINT) AS old_count
FROM grains GROUP BY channel_id, grain, period
"""


def _breakdown_sql(column: str, name: str) -> str:
    return VALID_CLICKS + f"""
SELECT channel_id, {column} AS {name}, grain, period, CAST(sum(hits) AS BIGINT) AS pv,
       CAST(sum(f) AS BIGINT) AS uv, CAST(sum(is_new) AS BIGINT) AS new_count,
       CAST(sum(is_old) AS BIGINT) AS old_count
FROM grains GROUP BY channel_id, {column}, grain, period
"""


AREA_BREAKDOWN_SQL = _breakdown_sql("address", "area")
NETWORK_BREAKDOWN_SQL = _breakdown_sql("network", "network")
BROWSER_BREAKDOWN_SQL = _breakdown_sql("browser", "browser")
SOURCE_BREAKDOWN_SQL = _breakdown_sql("source", "source")

TOP_CHANNELS_DAILY_SQL = VALID_CLICKS + """
, daily AS (
  SELECT period, channel_id, CAST(sum(hits) AS BIGINT) AS pv, CAST(count(DISTINCT user_id) AS BIGINT) AS uv
  FROM grains WHERE grain = 'day' GROUP BY period, channel_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY pv DESC, channel_id ASC) AS INTEGER) AS rank
  FROM daily
)
SELECT period, rank, channel_id, pv, uv FROM ranked WHERE rank <= 5
"""

BROWSER_SHARE_SQL = VALID_CLICKS + """
, monthly AS (
  SELECT channel_id, browser, period, CAST(sum(hits) AS BIGINT) AS pv
  FROM grains WHERE grain = 'month' GROUP BY channel_id, browser, period
)
SELECT channel_id, browser, period, pv,
       CAST(pv AS DOUBLE) / sum(pv) OVER (PARTITION BY channel_id, period) AS share
FROM monthly
"""

FIRST_TOUCH_SQL = VALID_CLICKS + """
, firsts AS (
  SELECT user_id, channel_id, month_key AS month, event_time AS first_time, address AS area, network, browser
  FROM flagged WHERE is_month_new = 1
), monthly AS (
  SELECT user_id, channel_id, month_key AS month, CAST(sum(hits) AS BIGINT) AS clicks
  FROM clicks GROUP BY user_id, channel_id, month_key
)
SELECT f.user_id, f.channel_id, f.month, f.first_time, f.area, f.network, f.browser, m.clicks
FROM firsts f JOIN monthly m USING (user_id, channel_id, month)
"""

VISITOR_ACTIVITY_SQL = VALID_CLICKS + """
SELECT user_id, channel_id, min(event_time) AS first_visit, max(event_time) AS last_visit,
       CAST(sum(hits) AS BIGINT) AS clicks, CAST(count(DISTINCT day_key) AS BIGINT) AS active_days
FROM clicks GROUP BY user_id, channel_id
"""

VISITOR_HISTORY_SQL = VALID_CLICKS + """
SELECT user_id || ':' || channel_id AS row_key, user_id, channel_id,
       CAST(max(epoch_ms(event_time)) AS BIGINT) AS last_visited_ms
FROM clicks GROUP BY user_id, channel_id
"""

WINDOW_COUNTS_SQL = VALID_CLICKS + """
SELECT channel_id,
       epoch_ms(CAST(floor(epoch_ms(event_time) / 3000) AS BIGINT) * 3000) AS window_start,
       epoch_ms(CAST(floor(epoch_ms(event_time) / 3000) AS BIGINT) * 3000 + 3000) AS window_end,
       CAST(sum(hits) AS BIGINT) AS clicks
FROM clicks GROUP BY ALL
"""

ARRIVAL_FLAGS_SQL = VALID_CLICKS + """
, arrivals AS (
  SELECT *, max(event_time) OVER (PARTITION BY user_id, channel_id ORDER BY broker_time, msg_partition, msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM clicks
)
SELECT msg_partition, msg_offset, user_id, channel_id, event_time,
       CAST(seen IS NULL AS INTEGER) AS is_new,
       CAST(seen IS NULL OR hour_key > strftime(seen, '%Y%m%d%H') AS INTEGER) AS is_hour_new,
       CAST(seen IS NULL OR day_key > strftime(seen, '%Y%m%d') AS INTEGER) AS is_day_new,
       CAST(seen IS NULL OR month_key > strftime(seen, '%Y%m') AS INTEGER) AS is_month_new
FROM arrivals
"""

DAILY_WINDOW_COUNTS_SQL = VALID_CLICKS + """
, timed AS (
  SELECT channel_id, hits, CAST(broker_time AS DATE) AS day, epoch_ms(event_time) AS ms,
         epoch_ms(event_time) // 3000 * 3000 AS start_ms
  FROM clicks
), days AS (
  SELECT day, max(max(ms)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark
  FROM timed GROUP BY day
)
SELECT channel_id, epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 3000) AS window_end,
       CAST(sum(hits) AS BIGINT) AS clicks
FROM timed JOIN days USING (day)
WHERE (watermark IS NULL OR start_ms + 3000 > watermark) AND start_ms + 3000 <= (SELECT max(ms) - 2000 FROM timed)
GROUP BY channel_id, start_ms
"""

RETENTION_SQL = VALID_CLICKS + """
, active AS (
  SELECT DISTINCT channel_id, user_id, CAST(event_time AS DATE) AS day FROM clicks
), cohorts AS (
  SELECT channel_id, user_id, min(day) AS cohort FROM active GROUP BY ALL
)
SELECT channel_id, strftime(cohort, '%Y%m%d') AS cohort_day, CAST(day - cohort AS INTEGER) AS day_no,
       count(*) AS visitors, sizes.n AS cohort_size, count(*) / sizes.n AS retention
FROM active JOIN cohorts USING (channel_id, user_id)
  JOIN (SELECT channel_id, cohort, count(*) AS n FROM cohorts GROUP BY ALL) AS sizes USING (channel_id, cohort)
GROUP BY channel_id, cohort, day, sizes.n
"""
