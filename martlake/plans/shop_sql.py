"""Reference SQL (DuckDB dialect) stating what the shop queries return.

Days of timestamps are their UTC dates; the run day is the newest
collection day of the app logs, as in the queries' default.
"""

from __future__ import annotations

from martlake.plans.activity_sql import ACTIVE_DEVICES
from martlake.plans.log_sql import RUN_DAY, envelopes


def _day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


D = RUN_DAY

EXTRACT_SKU_SNAPSHOT = f"SELECT *, {D} AS dt FROM sku_info"
EXTRACT_USER_SNAPSHOT = f"SELECT *, {D} AS dt FROM user_info"
EXTRACT_CATEGORY_SNAPSHOTS = f"""
SELECT 1 AS level, id, name, CAST(NULL AS BIGINT) AS parent_id, {D} AS dt FROM base_category1
UNION ALL SELECT 2, id, name, category1_id, {D} FROM base_category2
UNION ALL SELECT 3, id, name, category2_id, {D} FROM base_category3"""
EXTRACT_CHANGED_ORDERS = f"""
SELECT *, {D} AS dt FROM order_info
WHERE {_day('create_time')} = {D} OR {_day('operate_time')} = {D}"""
EXTRACT_ORDER_LINES = f"""
SELECT l.id, l.order_id, o.user_id, l.sku_id, l.sku_name, l.order_price, l.sku_num, o.create_time, {D} AS dt
FROM order_detail l JOIN order_info o ON l.order_id = o.id
WHERE {_day('o.create_time')} = {D}"""
EXTRACT_PAYMENTS = f"SELECT *, {D} AS dt FROM payment_info WHERE {_day('payment_time')} = {D}"

CLEAN_ORDERS = f"SELECT * FROM ({EXTRACT_CHANGED_ORDERS}) WHERE id IS NOT NULL"
CLEAN_ORDER_LINES = f"SELECT * FROM ({EXTRACT_ORDER_LINES}) WHERE id IS NOT NULL"
CLEAN_USERS = f"SELECT * FROM ({EXTRACT_USER_SNAPSHOT}) WHERE id IS NOT NULL"
CLEAN_PAYMENTS = f"SELECT * FROM ({EXTRACT_PAYMENTS}) WHERE id IS NOT NULL"

_SKU_DIM = """
SELECT s.id, s.spu_id, s.price, s.sku_name, s.sku_desc, s.weight, s.tm_id, s.category3_id,
       c3.category2_id, c2.category1_id, c3.name AS category3_name, c2.name AS category2_name,
       c1.name AS category1_name, s.create_time
FROM sku_info s
JOIN base_category3 c3 ON s.category3_id = c3.id
JOIN base_category2 c2 ON c3.category2_id = c2.id
JOIN base_category1 c1 ON c2.category1_id = c1.id
WHERE s.id IS NOT NULL"""

SKU_DIMENSION = f"SELECT *, {D} AS dt FROM ({_SKU_DIM})"

_MONEY = "DECIMAL(38,2)"


def _actions(order_filter: str, payment_filter: str, comment_day_filter: str) -> str:
    return f"""WITH {envelopes(comment_day_filter).strip()},
acts AS (
  SELECT CAST(user_id AS VARCHAR) AS user_id, {_day('create_time')} AS dt, 1 AS oc, total_amount AS oa,
         0 AS pc, 0 AS pa, 0 AS cc FROM order_info WHERE {order_filter}
  UNION ALL
  SELECT CAST(user_id AS VARCHAR), {_day('payment_time')}, 0, 0, 1, total_amount, 0
  FROM payment_info WHERE {payment_filter}
  UNION ALL
  SELECT user_id, dt, 0, 0, 0, 0, 1 FROM events WHERE event_name = 'comment'
),
user_action AS (
  SELECT user_id, sum(oc)::BIGINT AS order_count, CAST(sum(oa) AS {_MONEY}) AS order_amount,
         sum(pc)::BIGINT AS payment_count, CAST(sum(pa) AS {_MONEY}) AS payment_amount,
         sum(cc)::BIGINT AS comment_count, dt
  FROM acts GROUP BY user_id, dt
)"""


_DAY_ACTIONS = _actions(f"{_day('create_time')} = {D}", f"{_day('payment_time')} = {D}", f"dt = {D}")
_ALL_ACTIONS = _actions("TRUE", "TRUE", "TRUE")

USER_ACTION = f"{_DAY_ACTIONS} SELECT * FROM user_action"
USER_ACTION_HISTORY = f"{_ALL_ACTIONS} SELECT * FROM user_action"

_GMV = f"""SELECT dt, sum(order_count)::BIGINT AS gmv_count, CAST(sum(order_amount) AS {_MONEY}) AS gmv_amount,
       CAST(sum(payment_amount) AS {_MONEY}) AS payment_amount FROM user_action GROUP BY dt"""
DAILY_GMV = f"{_DAY_ACTIONS} {_GMV}"
GMV_HISTORY = f"{_ALL_ACTIONS} {_GMV}"

DAILY_CONVERSION = f"""{_DAY_ACTIONS},
v AS (SELECT count(*) AS visitors FROM (
  SELECT DISTINCT json_extract_string(line, '$.mid') FROM app_log_lines
  WHERE dt = {D} AND contains(line, 'start')
    AND starts_with(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '{{')
    AND ends_with(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '}}')))
SELECT {D} AS dt, visitors::BIGINT AS visitors,
  (SELECT count(*) FROM user_action WHERE order_count > 0)::BIGINT AS orderers,
  CASE WHEN visitors > 0 THEN (SELECT count(*) FROM user_action WHERE order_count > 0) / visitors END AS order_ratio,
  (SELECT count(*) FROM user_action WHERE payment_count > 0)::BIGINT AS payers,
  CASE WHEN visitors > 0 THEN (SELECT count(*) FROM user_action WHERE payment_count > 0) / visitors END AS pay_ratio
FROM v"""

_AGE = f"""(
  (year({D}) - year(u.birthday)) * 12 + (month({D}) - month(u.birthday))
  + CASE WHEN day({D}) = day(u.birthday) OR ({D} = last_day({D}) AND u.birthday = last_day(u.birthday))
         THEN 0 ELSE (day({D}) - day(u.birthday)) / 31.0 END
) / 12.0"""

SALE_DETAIL = f"""
WITH lines AS ({EXTRACT_ORDER_LINES}),
agg AS (
  SELECT user_id, sku_id, sum(sku_num)::BIGINT AS sku_num, count(*)::BIGINT AS order_count,
         CAST(sum(order_price * sku_num) AS {_MONEY}) AS order_amount
  FROM lines GROUP BY user_id, sku_id
)
SELECT a.user_id, a.sku_id, u.gender, CAST({_AGE} AS DOUBLE) AS age, u.user_level, s.price, s.sku_name, s.tm_id,
       s.category3_id, s.category2_id, s.category1_id, s.category3_name, s.category2_name, s.category1_name,
       s.spu_id, a.sku_num, a.order_count, a.order_amount, {D} AS dt
FROM agg a LEFT JOIN user_info u ON u.id = a.user_id LEFT JOIN ({_SKU_DIM}) s ON s.id = a.sku_id"""


def _repurchase(period_filter: str, period: str, stat_date: str) -> str:
    return f"""
WITH lines AS (
  SELECT l.sku_id, o.user_id, {period} AS p, {stat_date} AS stat_date
  FROM order_detail l JOIN order_info o ON l.order_id = o.id WHERE {period_filter}
),
per_user AS (
  SELECT p, stat_date, l.user_id, s.tm_id, s.category1_id, s.category1_name, count(*) AS n
  FROM lines l LEFT JOIN ({_SKU_DIM}) s ON s.id = l.sku_id
  GROUP BY ALL
)
SELECT tm_id, category1_id, category1_name,
  count(*) FILTER (WHERE n >= 1)::BIGINT AS buyers,
  count(*) FILTER (WHERE n >= 2)::BIGINT AS buyers_2,
  (count(*) FILTER (WHERE n >= 2)) / count(*) FILTER (WHERE n >= 1) AS ratio_2,
  count(*) FILTER (WHERE n >= 3)::BIGINT AS buyers_3,
  (count(*) FILTER (WHERE n >= 3)) / count(*) FILTER (WHERE n >= 1) AS ratio_3,
  p AS stat_mn, stat_date
FROM per_user GROUP BY tm_id, category1_id, category1_name, p, stat_date"""


REPURCHASE_RATE = _repurchase(
    f"{_day('o.create_time')} BETWEEN CAST(date_trunc('month', {D}) AS DATE) AND {D}",
    f"strftime({D}, '%Y-%m')",
    D,
)
REPURCHASE_HISTORY = _repurchase(
    "TRUE", f"strftime({_day('o.create_time')}, '%Y-%m')", f"last_day({_day('o.create_time')})"
)

# Jobs over the same definitions.
LOAD_RAW_TABLES = EXTRACT_SKU_SNAPSHOT

SHOP_DAILY_EXTRACT = f"""
SELECT 'base_category1' AS table_name, {D} AS dt, (SELECT count(*) FROM base_category1)::BIGINT AS rows
UNION ALL SELECT 'base_category2', {D}, (SELECT count(*) FROM base_category2)::BIGINT
UNION ALL SELECT 'base_category3', {D}, (SELECT count(*) FROM base_category3)::BIGINT
UNION ALL SELECT 'sku_info', {D}, (SELECT count(*) FROM sku_info)::BIGINT
UNION ALL SELECT 'user_info', {D}, (SELECT count(*) FROM user_info)::BIGINT
UNION ALL SELECT 'order_info', {D}, (SELECT count(*) FROM ({EXTRACT_CHANGED_ORDERS}))::BIGINT
UNION ALL SELECT 'order_detail', {D}, (SELECT count(*) FROM ({EXTRACT_ORDER_LINES}))::BIGINT
UNION ALL SELECT 'payment_info', {D}, (SELECT count(*) FROM ({EXTRACT_PAYMENTS}))::BIGINT"""

SHOP_DAILY_REPORTS = DAILY_GMV



def _recent_gmv(days_back: int) -> str:
    return f"{_ALL_ACTIONS} SELECT * FROM ({_GMV}) WHERE dt BETWEEN {D} - {days_back} AND {D}"


APPEND_REPORT = _recent_gmv(1)
EXPORT_REPORTS_UPSERT = _recent_gmv(6)

NIGHTLY_WAREHOUSE = f"""
WITH a AS ({ACTIVE_DEVICES}), c AS ({DAILY_CONVERSION}), g AS ({DAILY_GMV})
SELECT a.dt, day_count, wk_count, mn_count, is_weekend, is_monthend, orderers, order_ratio, payers, pay_ratio,
       gmv_count, gmv_amount, payment_amount
FROM a JOIN c ON c.dt = a.dt LEFT JOIN g ON g.dt = a.dt"""
