"""Reports on the shop's products and categories, and the check of its references."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.dates import utc_date
from martlake.schemas import MONEY_SUM


def bought_together(order_lines: DataFrame, skus: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products that share the most orders with each product; ties go to the smaller id.

    Each pair of an order's products is formed once, counted, and only then
    turned round for the other product.
    """
    baskets = order_lines.select("order_id", "sku_id").where(F.col("order_id").isNotNull()).distinct().join(
        skus.select(F.col("id").alias("sku_id")), "sku_id", "left_semi")
    pairs = baskets.alias("a").join(baskets.alias("b"), "order_id").where(F.col("a.sku_id") < F.col("b.sku_id")).groupBy(
        F.col("a.sku_id").alias("sku_id"), F.col("b.sku_id").alias("companion_id")).agg(F.count(F.lit(1)).alias("orders_together"))
    ways = F.array(F.struct("sku_id", "companion_id"), F.struct(F.col("companion_id").alias("sku_id"), F.col("sku_id").alias("companion_id")))
    both = pairs.select(F.explode(ways).alias("way"), "orders_together").select("way.*", "orders_together")
    best = Window.partitionBy("sku_id").orderBy(F.desc("orders_together"), "companion_id")
    orders = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(orders, "sku_id").select(
        "sku_id", "companion_id", "rank", "orders_together", (F.col("orders_together") / F.col("orders")).cast("double").alias("share"))


def category_sales(order_lines: DataFrame, orders: DataFrame, sku_categories: DataFrame) -> DataFrame:
    """Orders, buyers, items and sales per day for the whole shop (level 0) and each category of levels 1 to 3.

    ``sku_categories`` is the SKU dimension; products without one count under
    null ids.  Distinct orders and buyers are counted in steps, by order, then by
    buyer, then by category, so no step gathers a category's orders in one task.
    """
    dated = orders.select(F.col("id").alias("order_id"), "user_id", utc_date(F.col("create_time")).alias("dt"))
    ids = [f"category{i}_id" for i in (1, 2, 3)]
    names = [f"category{i}_name" for i in (1, 2, 3)]
    amount = (F.col("order_price") * F.col("sku_num")).cast(MONEY_SUM)
    sold = order_lines.groupBy("order_id", "sku_id").agg(F.sum("sku_num").alias("sku_num"), F.sum(amount).alias("sales_amount"))
    lines = sold.join(dated, "order_id").join(
        sku_categories.select(F.col("id").alias("sku_id"), *ids, *names), "sku_id", "left")
    levels = F.array(*[
        F.struct(F.lit(level).alias("level"),
                 *[(F.col(c) if i < level else F.lit(None).cast("bigint")).alias(c) for i, c in enumerate(ids)],
                 (F.col(names[level - 1]) if level else F.lit(None).cast("string")).alias("category_name"))
        for level in range(4)])
    key = ["dt", "level", *ids, "category_name"]
    sums = [F.sum("sku_num").alias("sku_num"), F.sum("sales_amount").alias("sales_amount")]
    per_order = lines.withColumn("at", F.explode(levels)).select("dt", "at.*", "order_id", "user_id", "sku_num", "sales_amount").groupBy(
        *key, "user_id", "order_id").agg(*sums)
    per_buyer = per_order.groupBy(*key, "user_id").agg(F.count(F.lit(1)).alias("orders"), *sums)
    return per_buyer.groupBy(*key).agg(F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"), *sums).select(
        *key, "orders", "buyers", F.col("sku_num").cast("bigint").alias("sku_num"), F.col("sales_amount").cast(MONEY_SUM).alias("sales_amount"))


# Each reference of the shop tables: table, column, and the table whose ``id`` it names.
REFERENCES = [
    ("order_info", "user_id", "user_info"),
    ("order_detail", "order_id", "order_info"),
    ("order_detail", "sku_id", "sku_info"),
    ("payment_info", "order_id", "order_info"),
    ("payment_info", "user_id", "user_info"),
    ("sku_info", "category3_id", "base_category3"),
    ("base_category3", "category2_id", "base_category2"),
    ("base_category2", "category1_id", "base_category1"),
]


def broken_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the shop tables whose reference is null or names a row that does not exist."""
    found = None
    for table, column, target in REFERENCES:
        rows = tables[table].select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col("id").alias("row_id"),
            F.col(column).cast("bigint").alias("value"))
        broken = rows.join(tables[target].select(F.col("id").alias("value")), "value", "left_anti").select(rows.columns)
        found = broken if found is None else found.unionByName(broken)
    return found
