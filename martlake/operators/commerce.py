"""Shop detail tables, summaries and reports.

Orders fall on the UTC day of their creation, payments on that of their
payment, comments on their log partition.  Money is summed as decimals.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions import dates as D
from martlake.schemas import MONEY_SUM



def _zero():
    return F.lit(0).cast(MONEY_SUM)


def _keep_with_id(df: DataFrame) -> DataFrame:
    return df.where(F.col("id").isNotNull())


def clean_orders(extract: DataFrame) -> DataFrame:
    """Extracted orders with an id; no deduplication or status rules."""
    return _keep_with_id(extract)


def clean_order_lines(extract: DataFrame) -> DataFrame:
    return _keep_with_id(extract)


def clean_users(extract: DataFrame) -> DataFrame:
    return _keep_with_id(extract)


def clean_payments(extract: DataFrame) -> DataFrame:
    return _keep_with_id(extract)


def sku_dimension(sku: DataFrame, c3: DataFrame, c2: DataFrame, c1: DataFrame, day: _dt.date | None) -> DataFrame:
    """SKUs with ids and names of their three category levels; broken chains drop out.

    ``day`` labels the snapshot as ``dt``; with None the column is left out.

    The category tables are the catalogue's fixed hierarchy; Spark's planner
    broadcasts them when their measured size is under the broadcast limit.
    """
    l3 = c3.select(F.col("id").alias("category3_id"), F.col("name").alias("category3_name"), "category2_id")
    l2 = c2.select(F.col("id").alias("category2_id"), F.col("name").alias("category2_name"), "category1_id")
    l1 = c1.select(F.col("id").alias("category1_id"), F.col("name").alias("category1_name"))
    return (
        sku.where(F.col("id").isNotNull())
        .join(l3, "category3_id")
        .join(l2, "category2_id")
        .join(l1, "category1_id")
        .select(
            "id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id",
            "category3_id", "category2_id", "category1_id",
            "category3_name", "category2_name", "category1_name", "create_time",
            *([F.lit(day).alias("dt")] if day is not None else []),
        )
    )


def _action_rows(orders: DataFrame | None, payments: DataFrame | None, comments: DataFrame | None) -> DataFrame:
    """Zero-padded action rows with a ``dt``; one shuffle groups them afterwards."""
    parts = []
    if orders is not None:
        parts.append(orders.select(
            F.col("user_id").cast("string").alias("user_id"), "dt",
            F.lit(1).cast("bigint").alias("order_count"), F.col("total_amount").cast(MONEY_SUM).alias("order_amount"),
            F.lit(0).cast("bigint").alias("payment_count"), _zero().alias("payment_amount"),
            F.lit(0).cast("bigint").alias("comment_count"),
        ))
    if payments is not None:
        parts.append(payments.select(
            F.col("user_id").cast("string").alias("user_id"), "dt",
            F.lit(0).cast("bigint").alias("order_count"), _zero().alias("order_amount"),
            F.lit(1).cast("bigint").alias("payment_count"), F.col("total_amount").cast(MONEY_SUM).alias("payment_amount"),
            F.lit(0).cast("bigint").alias("comment_count"),
        ))
    if comments is not None:
        parts.append(comments.select(
            "user_id", "dt",
            F.lit(0).cast("bigint").alias("order_count"), _zero().alias("order_amount"),
            F.lit(0).cast("bigint").alias("payment_count"), _zero().alias("payment_amount"),
            F.lit(1).cast("bigint").alias("comment_count"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def user_action(orders: DataFrame | None, payments: DataFrame | None, comments: DataFrame | None) -> DataFrame:
    """Per user and day: orders placed, amount ordered, payments, amount paid, comments.

    Inputs carry their own ``dt`` (order creation day, payment day, log
    partition); a single day or the whole history works the same way.
    """
    rows = _action_rows(orders, payments, comments)
    return rows.groupBy("user_id", "dt").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("order_amount").cast(MONEY_SUM).alias("order_amount"),
        F.sum("payment_count").alias("payment_count"),
        F.sum("payment_amount").cast(MONEY_SUM).alias("payment_amount"),
        F.sum("comment_count").alias("comment_count"),
    ).select("user_id", "order_count", "order_amount", "payment_count", "payment_amount", "comment_count", "dt")


def orders_by_creation_day(orders: DataFrame) -> DataFrame:
    return orders.withColumn("dt", D.utc_date(F.col("create_time")))


def payments_by_day(payments: DataFrame) -> DataFrame:
    return payments.withColumn("dt", D.utc_date(F.col("payment_time")))


def daily_gmv(actions: DataFrame) -> DataFrame:
    """Orders, ordered amount and paid amount per day; a day without actions has no row."""
    return actions.groupBy("dt").agg(
        F.sum("order_count").alias("gmv_count"),
        F.sum("order_amount").cast(MONEY_SUM).alias("gmv_amount"),
        F.sum("payment_amount").cast(MONEY_SUM).alias("payment_amount"),
    ).select("dt", "gmv_count", "gmv_amount", "payment_amount")


def daily_conversion(start_rows_of_day: DataFrame, actions: DataFrame, day: _dt.date) -> DataFrame:
    """Active devices, users who ordered and users who paid on ``day``; always one row.

    Both inputs fold into one global aggregate over a union, so no join of
    single-row frames is needed.
    """
    visitors = start_rows_of_day.groupBy("mid_id").agg(F.lit(1).alias("one")).select(
        F.lit("v").alias("kind"), F.lit(False).alias("ordered"), F.lit(False).alias("paid")
    )
    users = actions.select(
        F.lit("u").alias("kind"), (F.col("order_count") > 0).alias("ordered"), (F.col("payment_count") > 0).alias("paid")
    )
    counts = visitors.unionByName(users).agg(
        F.count_if(F.col("kind") == "v").alias("visitors"),
        F.count_if(F.col("ordered")).alias("orderers"),
        F.count_if(F.col("paid")).alias("payers"),
    )
    return counts.select(
        F.lit(day).alias("dt"), "visitors", "orderers", _share("orderers", "visitors").alias("order_ratio"),
        "payers", _share("payers", "visitors").alias("pay_ratio"),
    )


def _share(part: str, whole: str):
    """part / whole as a double, null when whole is 0."""
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).cast("double")


def sale_detail(lines: DataFrame, users: DataFrame, skus: DataFrame, day: _dt.date) -> DataFrame:
    """Per user and SKU: quantity, line count and amount, with buyer and SKU attributes.

    Lines are aggregated before the joins, so the dimension joins see one row
    per (user, SKU).  Unmatched users or SKUs keep the row with nulls.
    """
    agg = lines.groupBy("user_id", "sku_id").agg(
        F.sum("sku_num").alias("sku_num"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.col("order_price") * F.col("sku_num")).cast(MONEY_SUM).alias("order_amount"),
    )
    u = users.select(
        F.col("id").alias("user_id"), "gender", "user_level",
        (F.months_between(F.lit(day), F.col("birthday"), False) / 12).alias("age"),
    )
    s = skus.select(
        F.col("id").alias("sku_id"), "price", "sku_name", "tm_id", "category3_id", "category2_id", "category1_id",
        "category3_name", "category2_name", "category1_name", "spu_id",
    )
    return (
        agg.join(u, "user_id", "left")
        .join(s, "sku_id", "left")
        .select(
            "user_id", "sku_id", "gender", "age", "user_level", "price", "sku_name", "tm_id",
            "category3_id", "category2_id", "category1_id", "category3_name", "category2_name", "category1_name",
            "spu_id", "sku_num", "order_count", "order_amount", F.lit(day).alias("dt"),
        )
    )


def repurchase_counts(lines: DataFrame, skus: DataFrame, *period: str) -> DataFrame:
    """Buyers with one, two and three or more order lines per brand and top category.

    ``lines`` are order lines with the order's ``user_id``; ``period`` names
    extra grouping columns (the month, for a backfill).  Nulls group together.
    """
    s = skus.select(F.col("id").alias("sku_id"), "tm_id", "category1_id", "category1_name")
    # Lines are counted per (user, SKU) before the dimension join, so a very
    # popular SKU reaches the join as one row per buyer, not one per line.
    per_sku = lines.groupBy(*period, "user_id", "sku_id").agg(F.count(F.lit(1)).alias("n"))
    per_user = (
        per_sku.join(s, "sku_id", "left")
        .groupBy(*period, "user_id", "tm_id", "category1_id", "category1_name")
        .agg(F.sum("n").alias("n"))
    )
    grouped = per_user.groupBy(*period, "tm_id", "category1_id", "category1_name").agg(
        F.count_if(F.col("n") >= 1).alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("buyers_2"),
        F.count_if(F.col("n") >= 3).alias("buyers_3"),
    )
    return grouped.withColumns({
        "ratio_2": F.try_divide(F.col("buyers_2"), F.col("buyers")).cast("double"),
        "ratio_3": F.try_divide(F.col("buyers_3"), F.col("buyers")).cast("double"),
    })


REPURCHASE_COLUMNS = [
    "tm_id", "category1_id", "category1_name", "buyers", "buyers_2", "ratio_2", "buyers_3", "ratio_3",
    "stat_mn", "stat_date",
]


def repurchase_rate(month_lines: DataFrame, skus: DataFrame, day: _dt.date) -> DataFrame:
    """Month-to-date repurchase report for ``day`` from the month's order lines up to ``day``."""
    return repurchase_counts(month_lines, skus).select(
        *REPURCHASE_COLUMNS[:-2], F.lit(D.month_label(day)).alias("stat_mn"), F.lit(day).alias("stat_date")
    )
