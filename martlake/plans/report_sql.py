"""Reference SQL (DuckDB dialect) stating what the reports across logs, clicks and orders return."""

from __future__ import annotations

from martlake.plans.click_sql import BLACKLIST
from martlake.plans.log_sql import START_CTES, envelopes

_ORDER_DAY = "CAST(timezone('UTC', {x}) AS DATE)"
ORDER_DAY = _ORDER_DAY.format(x="o.create_time")
PAYMENT_DAY = _ORDER_DAY.format(x="payment_time")


def _kv(key: str) -> str:
    return f"json_extract_string(el, '$.kv.{key}')"


AD_ORDER_ATTRIBUTION = f"""WITH {BLACKLIST},
matches AS (
  SELECT o.id, k.ad_id, row_number() OVER (PARTITION BY o.id ORDER BY k.ts DESC NULLS LAST, k.msg_id DESC) AS n
  FROM order_info o LEFT JOIN kept k ON k.user_id = o.user_id AND k.ts <= CAST(timezone('UTC', o.create_time) AS TIMESTAMP)
)
SELECT {ORDER_DAY} AS dt, m.ad_id, count(*)::BIGINT AS orders, count(DISTINCT o.user_id)::BIGINT AS buyers,
       CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS order_amount
FROM order_info o JOIN matches m ON m.id = o.id AND m.n = 1 GROUP BY 1, 2"""

PAYMENT_RECONCILIATION = """
WITH paid AS (SELECT order_id, count(*) AS n, sum(total_amount) AS amount FROM payment_info GROUP BY order_id)
SELECT coalesce(o.id, p.order_id) AS order_id, o.order_status, o.total_amount AS order_amount,
       coalesce(p.n, 0)::BIGINT AS payments, CAST(coalesce(p.amount, 0) AS DECIMAL(38,2)) AS paid_amount,
       CAST(coalesce(p.amount, 0) - coalesce(o.total_amount, 0) AS DECIMAL(38,2)) AS difference
FROM order_info o FULL JOIN paid p ON p.order_id = o.id
WHERE o.id IS NULL OR coalesce(p.amount, 0) <> o.total_amount"""

APP_LOAD_PERFORMANCE = f"""
WITH starts AS (
  WITH {START_CTES.strip()}
  SELECT dt, 'start' AS kind, version_code, action = '1' AS ok, loading_time FROM start_rows WHERE action IN ('1', '2')
),
views AS (
  WITH {envelopes("TRUE").strip()}
  SELECT dt, CASE event_name WHEN 'loading' THEN 'list' ELSE 'page' END AS kind, version_code, {_kv('action')} = '2' AS ok,
         {_kv('loading_time')} AS loading_time
  FROM events WHERE event_name IN ('loading', 'newsdetail') AND {_kv('action')} IN ('2', '3')
),
loads AS (SELECT * FROM starts UNION ALL SELECT * FROM views),
timed AS (
  SELECT *, CASE WHEN ok AND regexp_full_match(loading_time, '[0-9]+') THEN TRY_CAST(loading_time AS BIGINT) END AS t FROM loads
)
SELECT dt, kind, version_code, count(*) FILTER (WHERE ok)::BIGINT AS succeeded, count(*) FILTER (WHERE NOT ok)::BIGINT AS failed,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failure_rate, quantile_disc(t, 0.95)::BIGINT AS p95_loading_time
FROM timed GROUP BY dt, kind, version_code"""

PRODUCT_FUNNEL = f"""
WITH {envelopes("TRUE").strip()},
steps AS (
  SELECT dt, {_kv('goodsid')} AS goodsid, (event_name = 'display' AND {_kv('action')} = '1')::INT AS shown,
         (event_name = 'display' AND {_kv('action')} = '2')::INT AS clicked,
         (event_name = 'newsdetail' AND {_kv('action')} = '2')::INT AS viewed, 0 AS order_lines, 0 AS sku_num
  FROM events
  UNION ALL
  SELECT {ORDER_DAY}, CAST(l.sku_id AS VARCHAR), 0, 0, 0, 1, l.sku_num FROM order_detail l JOIN order_info o ON o.id = l.order_id
)
SELECT dt, goodsid, sum(shown)::BIGINT AS shown, sum(clicked)::BIGINT AS clicked, sum(viewed)::BIGINT AS viewed,
       sum(order_lines)::BIGINT AS order_lines, sum(sku_num)::BIGINT AS sku_num,
       CASE WHEN sum(shown) > 0 THEN sum(clicked) / sum(shown) END AS click_rate
FROM steps WHERE shown + clicked + viewed + order_lines > 0 GROUP BY dt, goodsid"""

IN_APP_AD_FUNNEL = f"""
WITH {envelopes("TRUE").strip()},
ads AS (SELECT dt, {_kv('source')} AS ad_source, {_kv('action')} AS action FROM events WHERE event_name = 'ad'),
counts AS (
  SELECT dt, ad_source, count(*) FILTER (WHERE action = '1')::BIGINT AS requested, count(*) FILTER (WHERE action = '2')::BIGINT AS from_cache,
         count(*) FILTER (WHERE action = '3')::BIGINT AS slot_shown, count(*) FILTER (WHERE action = '4')::BIGINT AS ad_shown,
         count(*) FILTER (WHERE action = '5')::BIGINT AS clicked
  FROM ads GROUP BY dt, ad_source
)
SELECT *, CASE WHEN slot_shown > 0 THEN clicked / slot_shown END AS slot_click_rate,
       CASE WHEN ad_shown > 0 THEN clicked / ad_shown END AS ad_click_rate FROM counts"""

CONVERSION_HISTORY = f"""
WITH {START_CTES.strip()},
seen AS (
  SELECT DISTINCT dt, 'v' AS kind, coalesce('d' || mid_id, '') AS who FROM start_rows
  UNION ALL SELECT DISTINCT {ORDER_DAY}, 'o', CAST(user_id AS VARCHAR) FROM order_info o
  UNION ALL SELECT DISTINCT {PAYMENT_DAY}, 'p', CAST(user_id AS VARCHAR) FROM payment_info
),
counts AS (
  SELECT dt, count(*) FILTER (WHERE kind = 'v')::BIGINT AS visitors, count(*) FILTER (WHERE kind = 'o')::BIGINT AS orderers,
         count(*) FILTER (WHERE kind = 'p')::BIGINT AS payers
  FROM seen GROUP BY dt
)
SELECT dt, visitors, orderers, CASE WHEN visitors > 0 THEN orderers / visitors END AS order_ratio, payers,
       CASE WHEN visitors > 0 THEN payers / visitors END AS pay_ratio FROM counts"""
