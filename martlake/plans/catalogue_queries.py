"""Runnable reports on products, categories and broken references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import catalogue as P
from martlake.operators.commerce import sku_dimension
from martlake.sources.tables import read_table


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten products to suggest on each product's page."""
    return P.bought_together(read_table(spark, tables_dir, "order_detail"), read_table(spark, tables_dir, "sku_info"))


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of every day, in all and by category."""
    skus, c3, c2, c1 = (read_table(spark, tables_dir, n) for n in ("sku_info", "base_category3", "base_category2", "base_category1"))
    return P.category_sales(read_table(spark, tables_dir, "order_detail"), read_table(spark, tables_dir, "order_info"),
                            sku_dimension(skus, c3, c2, c1, None))


def broken_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the reports drop or leave blank because a row names something that does not exist."""
    names = {name for table, _, target in P.REFERENCES for name in (table, target)}
    return P.broken_references({name: read_table(spark, tables_dir, name) for name in names})
