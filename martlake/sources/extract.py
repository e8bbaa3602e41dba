"""The nightly shop-database extract: which source rows land in day D's raw partition.

Each extract is a filter on the source table; timestamp bounds are half-open
UTC ranges, so the predicate reaches the scan (Parquet row groups here, the
database through a JDBC source in production).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.dates import on_utc_day


def _with_day(df: DataFrame, day: _dt.date) -> DataFrame:
    return df.withColumn("dt", F.lit(day))


def extract_sku_snapshot(sku: DataFrame, day: _dt.date) -> DataFrame:
    """The whole SKU catalogue, unchanged, as day ``day``'s snapshot."""
    return _with_day(
        sku.select("id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id", "category3_id", "create_time"),
        day,
    )


def extract_user_snapshot(users: DataFrame, day: _dt.date) -> DataFrame:
    return _with_day(users.select("id", "name", "birthday", "gender", "email", "user_level", "create_time"), day)


def extract_category_snapshots(c1: DataFrame, c2: DataFrame, c3: DataFrame, day: _dt.date) -> DataFrame:
    """All three category levels in one frame: level, id, name and parent id."""
    return _with_day(
        c1.select(F.lit(1).alias("level"), "id", "name", F.lit(None).cast("bigint").alias("parent_id"))
        .unionByName(c2.select(F.lit(2).alias("level"), "id", "name", F.col("category1_id").alias("parent_id")))
        .unionByName(c3.select(F.lit(3).alias("level"), "id", "name", F.col("category2_id").alias("parent_id"))),
        day,
    )


def extract_changed_orders(orders: DataFrame, day: _dt.date) -> DataFrame:
    """Orders created or last changed on ``day``."""
    cond = on_utc_day(F.col("create_time"), day) | on_utc_day(F.col("operate_time"), day)
    return _with_day(orders.where(cond), day)


def orders_created_on(orders: DataFrame, day: _dt.date) -> DataFrame:
    return orders.where(on_utc_day(F.col("create_time"), day))


def extract_order_lines(lines: DataFrame, orders: DataFrame, day: _dt.date) -> DataFrame:
    """Lines of orders created on ``day``, with the order's user and creation time.

    The day's orders are the small side; the join keys on ``order_id`` and
    adaptive execution broadcasts the orders when their measured size allows.
    """
    o = orders_created_on(orders, day).select(
        F.col("id").alias("order_id"), "user_id", F.col("create_time").alias("order_time")
    )
    return _with_day(
        lines.join(o, "order_id").select(
            "id", "order_id", "user_id", "sku_id", "sku_name", "order_price", "sku_num",
            F.col("order_time").alias("create_time"),
        ),
        day,
    )


def extract_payments(payments: DataFrame, day: _dt.date) -> DataFrame:
    return _with_day(payments.where(on_utc_day(F.col("payment_time"), day)), day)
