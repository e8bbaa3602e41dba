"""Reference SQL (DuckDB dialect) stating what the reports on products and categories return."""

from __future__ import annotations

from martlake.operators.catalogue import REFERENCES

BOUGHT_TOGETHER = """
WITH baskets AS (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE sku_id IN (SELECT id FROM sku_info)),
pairs AS (
  SELECT a.sku_id, b.sku_id AS companion_id, count(*) AS n
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY n DESC, companion_id) AS rank FROM pairs)
SELECT sku_id, companion_id, rank::INT AS rank, n::BIGINT AS orders_together,
       n / (SELECT count(*) FROM baskets b WHERE b.sku_id = ranked.sku_id) AS share
FROM ranked WHERE rank <= 10"""

CATEGORY_SALES = """
WITH dims AS (
  SELECT s.id, c1.id AS category1_id, c2.id AS category2_id, c3.id AS category3_id
  FROM sku_info s JOIN base_category3 c3 ON s.category3_id = c3.id JOIN base_category2 c2 ON c3.category2_id = c2.id
  JOIN base_category1 c1 ON c2.category1_id = c1.id
),
lines AS (
  SELECT CAST(timezone('UTC', o.create_time) AS DATE) AS dt, l.order_id, o.user_id, l.sku_num, l.order_price * l.sku_num AS amount, d.*
  FROM order_detail l JOIN order_info o ON o.id = l.order_id LEFT JOIN dims d ON d.id = l.sku_id
),
levels AS (
  SELECT dt, level, CASE WHEN level >= 1 THEN category1_id END AS category1_id, CASE WHEN level >= 2 THEN category2_id END AS category2_id,
         CASE WHEN level >= 3 THEN category3_id END AS category3_id, order_id, user_id, sku_num, amount
  FROM lines CROSS JOIN range(4) AS r(level)
)
SELECT dt, level::INT AS level, category1_id, category2_id, category3_id,
       CASE level WHEN 1 THEN (SELECT name FROM base_category1 WHERE id = category1_id)
                  WHEN 2 THEN (SELECT name FROM base_category2 WHERE id = category2_id)
                  WHEN 3 THEN (SELECT name FROM base_category3 WHERE id = category3_id) END AS category_name,
       count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT user_id)::BIGINT AS buyers, sum(sku_num)::BIGINT AS sku_num,
       CAST(sum(amount) AS DECIMAL(38,2)) AS sales_amount
FROM levels GROUP BY ALL"""

BROKEN_REFERENCES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, t.id AS row_id, t.{column} AS value "
    f"FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM {target} r WHERE r.id = t.{column})"
    for table, column, target in REFERENCES)
