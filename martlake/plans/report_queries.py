"""Runnable reports across app logs, ad clicks and orders, over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.dates import utc_date
from martlake.operators import ads as K
from martlake.operators import logs as L
from martlake.operators import reports as R
from martlake.plans.common import lines, start_rows
from martlake.session import fresh_dir
from martlake.sources import warehouse as W
from martlake.sources.tables import read_table


def ad_order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each ad brings in: orders and sales by the ad the buyer last clicked."""
    clicks = K.read_clicks(read_table(spark, tables_dir, "ad_click_lines"))
    return R.ad_order_attribution(clicks, read_table(spark, tables_dir, "order_info"))


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.payment_reconciliation(read_table(spark, tables_dir, "order_info"), read_table(spark, tables_dir, "payment_info"))


def app_load_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = L.event_payloads(lines(spark, tables_dir), ["loading", "newsdetail"], ["action", "loading_time"])
    return R.app_load_performance(start_rows(spark, tables_dir), events)


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = L.event_payloads(lines(spark, tables_dir), ["display", "newsdetail"], ["action", "goodsid"])
    orders = read_table(spark, tables_dir, "order_info").select(
        F.col("id").alias("order_id"), utc_date(F.col("create_time")).alias("dt"))
    sold = read_table(spark, tables_dir, "order_detail").select("order_id", "sku_id", "sku_num").join(orders, "order_id")
    return R.product_funnel(events, sold)


def in_app_ad_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    ads = L.event_payloads(lines(spark, tables_dir), ["ad"], ["action", "source"])
    return R.in_app_ad_funnel(ads.withColumnRenamed("source", "ad_source"))


def conversion_history(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the conversion report of every day, each day once, and return it as stored."""
    table = f"{warehouse or fresh_dir(spark, 'warehouse')}/ads_conversion"
    report = R.conversion_by_day(
        start_rows(spark, tables_dir).select("mid_id", "dt"), read_table(spark, tables_dir, "order_info"),
        read_table(spark, tables_dir, "payment_info"))
    # One row a day: a single task writes them all.
    report.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("dt").parquet(table)
    return W.read_table(spark, table, report.schema).select(report.columns)
