"""Reference SQL (DuckDB dialect) stating what the customer reports return."""

from __future__ import annotations

from martlake.plans.click_sql import BLACKLIST
from martlake.plans.log_sql import RUN_DAY, START_CTES, envelopes

_DAY = "CAST(timezone('UTC', {x}) AS DATE)"
_CREATED, _PAID = _DAY.format(x="create_time"), _DAY.format(x="payment_time")

USER_PROFILE = f"""
WITH starts AS (
  WITH {START_CTES.strip()}
  SELECT user_id, count(DISTINCT dt) AS n, max(dt) AS latest FROM start_rows WHERE dt <= {RUN_DAY} GROUP BY user_id
),
comments AS (
  WITH {envelopes(f"dt <= {RUN_DAY}").strip()}
  SELECT user_id, count(*) AS n FROM events WHERE event_name = 'comment' GROUP BY user_id
),
bought AS (
  SELECT user_id, min({_CREATED}) AS first_order, max({_CREATED}) AS last_order, count(*) AS n, sum(total_amount) AS amount,
         count(*) FILTER (WHERE {_CREATED} > {RUN_DAY} - 30) AS recent_n,
         sum(total_amount) FILTER (WHERE {_CREATED} > {RUN_DAY} - 30) AS recent_amount
  FROM order_info WHERE {_CREATED} <= {RUN_DAY} GROUP BY user_id
),
paid AS (SELECT user_id, count(*) AS n, sum(total_amount) AS amount FROM payment_info WHERE {_PAID} <= {RUN_DAY} GROUP BY user_id)
SELECT u.id AS user_id, b.first_order, b.last_order, coalesce(b.n, 0)::BIGINT AS orders, coalesce(b.amount, 0) AS order_amount,
       coalesce(b.recent_n, 0)::BIGINT AS recent_orders, coalesce(b.recent_amount, 0) AS recent_amount,
       coalesce(p.n, 0)::BIGINT AS payments, coalesce(p.amount, 0) AS payment_amount,
       coalesce(s.n, 0)::BIGINT AS active_days, s.latest AS last_active, coalesce(c.n, 0)::BIGINT AS comments, {RUN_DAY} AS dt
FROM user_info u LEFT JOIN bought b ON b.user_id = u.id LEFT JOIN paid p ON p.user_id = u.id
LEFT JOIN starts s ON s.user_id = CAST(u.id AS VARCHAR) LEFT JOIN comments c ON c.user_id = CAST(u.id AS VARCHAR)"""

APP_SESSIONS = f"""
WITH starts AS (
  WITH {START_CTES.strip()}
  SELECT mid_id, app_time, 1 AS starts, 0 AS events, 0 AS pages FROM start_rows
),
views AS (
  WITH {envelopes("TRUE").strip()}
  SELECT mid_id, app_time, 0, 0, 0 FROM envelopes
  UNION ALL
  SELECT mid_id, app_time, 0, 1, coalesce(event_name = 'newsdetail' AND json_extract_string(el, '$.kv.action') = '2', FALSE)::INT FROM events
),
seen AS (
  SELECT mid_id, CAST(app_time AS BIGINT) AS ms, sum(starts) AS starts, sum(events) AS events, sum(pages) AS pages
  FROM (SELECT * FROM starts UNION ALL SELECT * FROM views)
  WHERE mid_id <> '' AND regexp_full_match(app_time, '[0-9]{{13}}') GROUP BY ALL
),
gaps AS (SELECT *, ms - lag(ms) OVER (PARTITION BY mid_id ORDER BY ms) AS gap FROM seen),
visits AS (
  SELECT *, sum((coalesce(gap, 0) > 1800000)::INT) OVER (PARTITION BY mid_id ORDER BY ms ROWS UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT mid_id, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end,
       sum(starts)::BIGINT AS starts, sum(events)::BIGINT AS events, sum(pages)::BIGINT AS pages,
       CAST(make_timestamp(min(ms) * 1000) AS DATE) AS dt
FROM visits GROUP BY mid_id, visit"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE starts AS (
  WITH {START_CTES.strip()}
  SELECT DISTINCT user_id, mid_id FROM start_rows
),
views AS (
  WITH {envelopes("TRUE").strip()}
  SELECT DISTINCT user_id, mid_id FROM envelopes
),
banned AS (WITH {BLACKLIST} SELECT CAST(user_id AS VARCHAR) AS user_id FROM bans),
used AS (SELECT user_id, mid_id FROM (SELECT * FROM starts UNION SELECT * FROM views) WHERE user_id <> ''),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b ON a.mid_id = b.mid_id AND a.mid_id <> ''),
reached AS (
  SELECT DISTINCT user_id AS a, user_id AS b FROM used
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
),
groups AS (SELECT a AS user_id, min(b) AS group_id FROM reached GROUP BY a),
members AS (SELECT user_id, group_id, user_id IN (SELECT user_id FROM banned) AS banned FROM groups)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS accounts, banned,
       count(*) FILTER (WHERE banned) OVER (PARTITION BY group_id)::BIGINT AS banned_accounts
FROM members"""
