"""Reference SQL (DuckDB dialect) stating what the device-activity queries return.

Written the direct way — per-day scans and self-joins — so that it checks
the interval and bitmask formulations the Spark plans use.
"""

from __future__ import annotations

from martlake.operators.activity import SUMMARY_COLUMNS
from martlake.plans.log_sql import START_CTES

PARAMS = """
params AS (
  SELECT max(dt) AS d,
         CAST(date_trunc('week', max(dt)) AS DATE) AS mon,
         CAST(date_trunc('month', max(dt)) AS DATE) AS m1
  FROM app_log_lines
)"""

BASE = f"WITH {START_CTES},{PARAMS}"

_SETS = ",\n  ".join(
    f"coalesce(array_to_string(list_sort(list_distinct(list({c}))), '|'), '') AS {c}" for c in SUMMARY_COLUMNS
)

DEVICE_DAY = f"""{BASE}
SELECT mid_id, {_SETS}, dt
FROM start_rows, params WHERE dt = d GROUP BY mid_id, dt"""

DEVICE_WEEK = f"""{BASE}
SELECT mid_id, {_SETS}, mon AS monday_date, CAST(mon + 6 AS DATE) AS sunday_date,
       strftime(mon, '%Y-%m-%d') || '_' || strftime(CAST(mon + 6 AS DATE), '%Y-%m-%d') AS wk_dt
FROM start_rows, params WHERE dt BETWEEN mon AND d GROUP BY mid_id, mon"""

DEVICE_MONTH = f"""{BASE}
SELECT mid_id, {_SETS}, strftime(d, '%Y-%m') AS mn
FROM start_rows, params WHERE dt BETWEEN m1 AND d GROUP BY mid_id, d"""

DEVICE_DAY_HISTORY = f"""WITH {START_CTES}
SELECT mid_id, {_SETS}, dt FROM start_rows GROUP BY mid_id, dt"""

DEVICE_WEEK_HISTORY = f"""WITH {START_CTES},
weeks AS (SELECT *, CAST(date_trunc('week', dt) AS DATE) AS mon FROM start_rows)
SELECT mid_id, {_SETS}, mon AS monday_date, CAST(mon + 6 AS DATE) AS sunday_date,
       strftime(mon, '%Y-%m-%d') || '_' || strftime(CAST(mon + 6 AS DATE), '%Y-%m-%d') AS wk_dt
FROM weeks GROUP BY mid_id, mon"""

NEW_DEVICES = f"""{BASE}
SELECT mid_id, min(dt) AS create_date FROM start_rows, params WHERE dt <= d GROUP BY mid_id"""

_DEVICES_IN = "(SELECT count(*) FROM (SELECT DISTINCT mid_id FROM start_rows WHERE {cond}))::BIGINT"

ACTIVE_DEVICES = f"""{BASE}
SELECT d AS dt,
  {_DEVICES_IN.format(cond="dt = (SELECT d FROM params)")} AS day_count,
  {_DEVICES_IN.format(cond="dt BETWEEN (SELECT mon FROM params) AND (SELECT d FROM params)")} AS wk_count,
  {_DEVICES_IN.format(cond="dt BETWEEN (SELECT m1 FROM params) AND (SELECT d FROM params)")} AS mn_count,
  CASE WHEN isodow(d) = 7 THEN 'Y' ELSE 'N' END AS is_weekend,
  CASE WHEN last_day(d) = d THEN 'Y' ELSE 'N' END AS is_monthend
FROM params"""

SILENT_DEVICES = f"""{BASE},
per AS (SELECT mid_id, count(DISTINCT dt) AS n, max(dt) AS last FROM start_rows, params WHERE dt <= d GROUP BY mid_id)
SELECT d AS dt, (SELECT count(*) FROM per WHERE n = 1 AND last <= (SELECT d FROM params) - 7)::BIGINT AS silent_count
FROM params"""

CHURNED_DEVICES = f"""{BASE},
per AS (SELECT mid_id, max(dt) AS last FROM start_rows, params WHERE dt <= d GROUP BY mid_id)
SELECT d AS dt, (SELECT count(*) FROM per WHERE last <= (SELECT d FROM params) - 7)::BIGINT AS churn_count
FROM params"""

RETURNING_DEVICES = f"""{BASE},
per AS (
  SELECT mid_id, min(dt) AS first,
         bool_or(dt >= mon) AS this_week,
         bool_or(dt BETWEEN mon - 7 AND mon - 1) AS last_week
  FROM start_rows, params WHERE dt <= d GROUP BY mid_id
)
SELECT d AS dt, strftime(mon, '%Y-%m-%d') || '_' || strftime(CAST(mon + 6 AS DATE), '%Y-%m-%d') AS wk_dt,
  (SELECT count(*) FROM per WHERE this_week AND first < (SELECT mon FROM params) AND NOT last_week)::BIGINT AS back_count
FROM params"""

THREE_WEEK_DEVICES = f"""{BASE},
per AS (
  SELECT mid_id,
         bool_or(dt BETWEEN mon - 14 AND mon - 8) AS w2,
         bool_or(dt BETWEEN mon - 7 AND mon - 1) AS w1,
         bool_or(dt BETWEEN mon AND d) AS w0
  FROM start_rows, params WHERE dt <= d GROUP BY mid_id
)
SELECT d AS dt, strftime(CAST(mon - 14 AS DATE), '%Y-%m-%d') || '_' || strftime(CAST(mon + 6 AS DATE), '%Y-%m-%d') AS wk_dt,
  (SELECT count(*) FROM per WHERE w0 AND w1 AND w2)::BIGINT AS continuity_count
FROM params"""

_DAYS = "days AS (SELECT DISTINCT mid_id, dt FROM start_rows)"
_TRIPLES = """triples AS (
  SELECT a.mid_id, a.dt AS t FROM days a
  JOIN days b ON b.mid_id IS NOT DISTINCT FROM a.mid_id AND b.dt = a.dt - 1
  JOIN days c ON c.mid_id IS NOT DISTINCT FROM a.mid_id AND c.dt = a.dt - 2
)"""

STREAK_DEVICES = f"""{BASE}, {_DAYS}, {_TRIPLES}
SELECT d AS dt, strftime(CAST(d - 6 AS DATE), '%Y-%m-%d') || '_' || strftime(d, '%Y-%m-%d') AS wk_dt,
  (SELECT count(*) FROM (SELECT DISTINCT mid_id FROM triples WHERE t BETWEEN (SELECT d FROM params) - 4
                                                              AND (SELECT d FROM params)))::BIGINT AS continuity_count
FROM params"""

_CAL = "cal AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS d FROM app_log_lines)"
_KEY = "coalesce(a.mid_id, chr(1) || 'no-device')"

ACTIVE_DEVICES_HISTORY = f"""WITH {START_CTES}, {_DAYS}, {_CAL}
SELECT c.d AS dt,
  count(DISTINCT CASE WHEN a.dt = c.d THEN {_KEY} END)::BIGINT AS day_count,
  count(DISTINCT CASE WHEN a.dt >= CAST(date_trunc('week', c.d) AS DATE) THEN {_KEY} END)::BIGINT AS wk_count,
  count(DISTINCT CASE WHEN a.dt >= CAST(date_trunc('month', c.d) AS DATE) THEN {_KEY} END)::BIGINT AS mn_count,
  CASE WHEN isodow(c.d) = 7 THEN 'Y' ELSE 'N' END AS is_weekend,
  CASE WHEN last_day(c.d) = c.d THEN 'Y' ELSE 'N' END AS is_monthend
FROM cal c LEFT JOIN days a ON a.dt <= c.d AND a.dt >= c.d - 31
GROUP BY c.d"""

RETENTION_HISTORY = f"""WITH {START_CTES}, {_DAYS}, {_CAL}, {_TRIPLES},
per AS (
  SELECT c.d, a.mid_id, count(*) AS n, max(a.dt) AS last, min(a.dt) AS first,
         bool_or(a.dt >= CAST(date_trunc('week', c.d) AS DATE)) AS w0,
         bool_or(a.dt BETWEEN CAST(date_trunc('week', c.d) AS DATE) - 7 AND CAST(date_trunc('week', c.d) AS DATE) - 1) AS w1,
         bool_or(a.dt BETWEEN CAST(date_trunc('week', c.d) AS DATE) - 14 AND CAST(date_trunc('week', c.d) AS DATE) - 8) AS w2
  FROM cal c JOIN days a ON a.dt <= c.d
  GROUP BY c.d, a.mid_id
),
counts AS (
  SELECT d,
    count(*) FILTER (WHERE n = 1 AND last <= d - 7) AS silent_count,
    count(*) FILTER (WHERE last <= d - 7) AS churn_count,
    count(*) FILTER (WHERE w0 AND first < CAST(date_trunc('week', d) AS DATE) AND NOT w1) AS back_count,
    count(*) FILTER (WHERE w0 AND w1 AND w2) AS three_week_count
  FROM per GROUP BY d
),
streaks AS (
  SELECT c.d, count(DISTINCT coalesce(t.mid_id, chr(1) || 'no-device')) AS streak_count
  FROM cal c JOIN triples t ON t.t BETWEEN c.d - 4 AND c.d GROUP BY c.d
)
SELECT c.d AS dt,
  coalesce(silent_count, 0)::BIGINT AS silent_count, coalesce(churn_count, 0)::BIGINT AS churn_count,
  coalesce(back_count, 0)::BIGINT AS back_count, coalesce(three_week_count, 0)::BIGINT AS three_week_count,
  coalesce(streak_count, 0)::BIGINT AS streak_count
FROM cal c LEFT JOIN counts USING (d) LEFT JOIN streaks USING (d)"""

DEVICE_COHORT_RETENTION = f"""WITH {START_CTES},
weeks AS (SELECT DISTINCT mid_id, CAST(date_trunc('week', dt) AS DATE) AS week FROM start_rows),
firsts AS (SELECT mid_id, min(week) AS cohort_week FROM weeks GROUP BY mid_id),
counts AS (
  SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS weeks_since, count(*)::BIGINT AS active
  FROM weeks w JOIN firsts f ON w.mid_id IS NOT DISTINCT FROM f.mid_id GROUP BY ALL
)
SELECT c.cohort_week, c.weeks_since, s.active AS cohort_size, c.active, c.active / s.active AS retention
FROM counts c JOIN counts s ON s.cohort_week = c.cohort_week AND s.weeks_since = 0"""

VERSION_ADOPTION = f"""WITH {START_CTES},
per_version AS (SELECT dt, version_name, count(*)::BIGINT AS devices
                FROM (SELECT DISTINCT dt, version_name, mid_id FROM start_rows) GROUP BY ALL),
per_day AS (SELECT dt, count(*) AS n FROM (SELECT DISTINCT dt, mid_id FROM start_rows) GROUP BY dt)
SELECT v.dt, v.version_name, v.devices, v.devices / d.n AS share FROM per_version v JOIN per_day d USING (dt)"""

NEW_DEVICES_STREAM = f"WITH {START_CTES} SELECT mid_id, min(dt) AS create_date FROM start_rows GROUP BY mid_id"

DEVICE_ACTIVITY_DAILY = f"""
WITH a AS ({ACTIVE_DEVICES}), s AS ({SILENT_DEVICES}), c AS ({CHURNED_DEVICES}), r AS ({RETURNING_DEVICES}),
     t AS ({THREE_WEEK_DEVICES}), k AS ({STREAK_DEVICES})
SELECT a.dt, a.day_count, a.wk_count, a.mn_count, a.is_weekend, a.is_monthend, s.silent_count, c.churn_count,
       r.back_count, t.continuity_count AS three_week_count, k.continuity_count AS streak_count
FROM a, s, c, r, t, k"""
