"""DuckDB SQL stating what some queries return, over the raw tables as views.

Each statement is written from the query's definition, independently of the
Spark plans, and tests compare the two at small scale.  Tables are registered
under their own names (users_raw, content_raw, views_raw, ...).
"""

from __future__ import annotations

# Cleaning of users, titles and views, shared by the statements below.
_CLEAN_VIEWS = r"""
WITH u0 AS (
  SELECT *, regexp_replace(user_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s FROM users_raw),
u1 AS (
  SELECT *, CASE WHEN s IS NULL OR s = '' OR s IN ('NA','N/A','n/a','null','NULL','None','NaN','nan')
                 THEN NULL ELSE user_id END AS k FROM u0),
u2 AS (SELECT * FROM u1 QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no) = 1),
clean_users AS (
  SELECT user_id,
         coalesce(CASE upper(trim(regexp_replace(device, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')))
                    WHEN 'MOBILE' THEN 'Mobile' WHEN 'TV' THEN 'TV' WHEN 'SMART TV' THEN 'Smart TV'
                    WHEN 'TABLET' THEN 'Tablet' WHEN 'WEB' THEN 'Web'
                    ELSE nullif(CASE WHEN regexp_replace(device, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
                                   IN ('NA','N/A','n/a','null','NULL','None','NaN','nan') THEN ''
                                   ELSE regexp_replace(device, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END, '')
                  END, 'Unknown') AS device
  FROM u2 WHERE k IS NOT NULL),
c0 AS (
  SELECT *, regexp_replace(content_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s FROM content_raw),
c1 AS (
  SELECT *, CASE WHEN s IS NULL OR s = '' OR s IN ('NA','N/A','n/a','null','NULL','None','NaN','nan')
                 THEN NULL ELSE content_id END AS k FROM c0),
c2 AS (SELECT * FROM c1 QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no) = 1),
clean_content AS (
  SELECT content_id,
         coalesce(nullif(CASE WHEN regexp_replace(genre, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
                              IN ('NA','N/A','n/a','null','NULL','None','NaN','nan') THEN ''
                              ELSE regexp_replace(genre, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END, ''),
                  'Unknown') AS genre
  FROM c2 WHERE k IS NOT NULL),
v0 AS (
  SELECT *, regexp_replace(event_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s,
         regexp_replace(timestamp, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS ts_s,
         regexp_replace(watch_seconds, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS ws_s
  FROM views_raw),
v1 AS (
  SELECT *, CASE WHEN s IS NULL OR s = '' OR s IN ('NA','N/A','n/a','null','NULL','None','NaN','nan')
                 THEN NULL ELSE event_id END AS k FROM v0),
v2 AS (SELECT * FROM v1 QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no) = 1),
v3 AS (
  SELECT v2.*,
         CASE WHEN regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(ts_s, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(ts_s, '%Y-%m-%dT%H:%M:%SZ') END AS ts,
         CASE WHEN regexp_full_match(ws_s, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(ws_s AS DOUBLE) END AS ws_d
  FROM v2 WHERE k IS NOT NULL
    AND user_id IN (SELECT user_id FROM clean_users) AND content_id IN (SELECT content_id FROM clean_content)),
fact_view AS (
  SELECT v3.event_id, v3.user_id, v3.content_id, cu.device AS device_name, cc.genre,
         CAST(v3.ts AS DATE) AS full_date,
         CASE WHEN ws_d BETWEEN 0 AND 21600 THEN round(CAST(ws_s AS DECIMAL(38,10)), 2) END AS watch_seconds
  FROM v3 JOIN clean_users cu USING (user_id) JOIN clean_content cc USING (content_id)
  WHERE v3.ts IS NOT NULL)
"""

# Cleaning of ad opportunities, appended to the shared statement.
_CLEAN_ADS = r"""
, a0 AS (
  SELECT *, regexp_replace(ad_event_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s,
         regexp_replace(timestamp, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS ts_s,
         lower(regexp_replace(impression, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS imp_s,
         lower(regexp_replace(click, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS clk_s,
         regexp_replace(campaign_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS cmp_s
  FROM ads_raw),
a1 AS (
  SELECT *, CASE WHEN s IS NULL OR s = '' OR s IN ('NA','N/A','n/a','null','NULL','None','NaN','nan')
                 THEN NULL ELSE ad_event_id END AS k FROM a0),
a2 AS (SELECT * FROM a1 QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no) = 1),
a3 AS (
  SELECT a2.*,
         CASE WHEN regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(ts_s, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(ts_s, '%Y-%m-%dT%H:%M:%SZ') END AS ts,
         CASE WHEN imp_s IN ('1', 'yes') THEN 1 WHEN imp_s IN ('0', 'no') THEN 0 END AS imp0,
         CASE WHEN clk_s IN ('1', 'yes', 'clicked') THEN 1 WHEN clk_s IN ('0', 'no') THEN 0 END AS clk
  FROM a2 WHERE k IS NOT NULL
    AND user_id IN (SELECT user_id FROM clean_users) AND content_id IN (SELECT content_id FROM clean_content)),
fact_ad AS (
  SELECT CAST(ts AS DATE) AS full_date,
         CASE WHEN cmp_s IS NULL OR cmp_s = '' OR cmp_s IN ('NA','N/A','n/a','null','NULL','None','NaN','nan')
              THEN 'UNKNOWN' ELSE campaign_id END AS campaign_id,
         CASE WHEN clk = 1 THEN 1 ELSE imp0 END AS impression, clk AS click
  FROM a3 WHERE ts IS NOT NULL)
"""

ORACLES: dict[str, str] = {
    "mart_ad_performance": _CLEAN_VIEWS + _CLEAN_ADS + r"""
, daily AS (
  SELECT full_date, campaign_id, count(*) AS n, sum(impression) AS imp, sum(click) AS clk
  FROM fact_ad GROUP BY ALL)
SELECT full_date, campaign_id, n AS ad_opportunities, imp AS impressions, clk AS clicks,
       ((2 * imp * 10000 + n) // (2 * n)) / 10000.0 AS ad_fill_rate,
       CASE WHEN imp > 0 THEN ((2 * clk * 10000 + imp) // (2 * imp)) / 10000.0 END AS ctr,
       round(CAST(imp AS DECIMAL(20,0)) * 0.002, 2) AS estimated_revenue_usd,
       2.00 AS assumed_cpm_usd
FROM daily
""",
    "mart_retention": _CLEAN_VIEWS + r"""
, ud AS (SELECT DISTINCT user_id, full_date FROM fact_view),
daily AS (
  SELECT a.full_date, count(*) AS active_users,
         count(b.user_id) AS retained_from_prev_day
  FROM ud a LEFT JOIN ud b ON a.user_id = b.user_id AND b.full_date = a.full_date - INTERVAL 1 DAY
  GROUP BY a.full_date)
SELECT full_date, active_users, retained_from_prev_day,
       round(CAST(retained_from_prev_day AS DECIMAL(20,0))
             / lag(active_users) OVER (ORDER BY full_date), 4) AS day_over_day_retention_rate
FROM daily
""",
    "mart_watch_time": _CLEAN_VIEWS + r"""
, daily AS (
  SELECT full_date, genre, device_name, sum(watch_seconds) AS total_watch_seconds, count(*) AS view_count
  FROM fact_view WHERE watch_seconds IS NOT NULL GROUP BY ALL)
SELECT full_date, genre, device_name, CAST(total_watch_seconds AS DECIMAL(20,2)) AS total_watch_seconds,
       view_count, CAST(total_watch_seconds AS DOUBLE) / view_count AS avg_watch_seconds,
       CAST(total_watch_seconds - lag(total_watch_seconds) OVER (PARTITION BY genre, device_name
                                                               ORDER BY full_date) AS DECIMAL(20,2))
         AS change_vs_prev_day
FROM daily
""",
}
