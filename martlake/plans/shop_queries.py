"""Runnable shop queries: nightly extracts, clean tables, summaries, reports and backfills."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import dates as D
from martlake.operators import activity as A
from martlake.operators import commerce as B
from martlake.operators import logs as L
from martlake.plans.common import day_lines, lines, run_day, start_rows
from martlake.sources import extract as X
from martlake.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# -- extracts --------------------------------------------------------------------


def extract_sku_snapshot(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    return X.extract_sku_snapshot(_t(spark, tables_dir, "sku_info"), run_day(spark, tables_dir, day))


def extract_user_snapshot(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    return X.extract_user_snapshot(_t(spark, tables_dir, "user_info"), run_day(spark, tables_dir, day))


def extract_category_snapshots(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    c1, c2, c3 = (_t(spark, tables_dir, f"base_category{i}") for i in (1, 2, 3))
    return X.extract_category_snapshots(c1, c2, c3, run_day(spark, tables_dir, day))


def extract_changed_orders(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    return X.extract_changed_orders(_t(spark, tables_dir, "order_info"), run_day(spark, tables_dir, day))


def extract_order_lines(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return X.extract_order_lines(_t(spark, tables_dir, "order_detail"), _t(spark, tables_dir, "order_info"), d)


def extract_payments(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    return X.extract_payments(_t(spark, tables_dir, "payment_info"), run_day(spark, tables_dir, day))


# -- clean detail tables ------------------------------------------------------------


def clean_orders(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    return B.clean_orders(extract_changed_orders(spark, tables_dir, day))


def clean_order_lines(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    return B.clean_order_lines(extract_order_lines(spark, tables_dir, day))


def clean_users(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    return B.clean_users(extract_user_snapshot(spark, tables_dir, day))


def clean_payments(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    return B.clean_payments(extract_payments(spark, tables_dir, day))


def _sku_dim(spark: SparkSession, tables_dir: str, d: _dt.date | None) -> DataFrame:
    c1, c2, c3 = (_t(spark, tables_dir, f"base_category{i}") for i in (1, 2, 3))
    return B.sku_dimension(_t(spark, tables_dir, "sku_info"), c3, c2, c1, d)


def sku_dimension(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    return _sku_dim(spark, tables_dir, run_day(spark, tables_dir, day))


# -- summaries and reports -------------------------------------------------------------


def _actions_of_day(spark: SparkSession, tables_dir: str, d: _dt.date, with_comments: bool = True) -> DataFrame:
    orders = X.orders_created_on(_t(spark, tables_dir, "order_info"), d).withColumn("dt", F.lit(d))
    payments = X.extract_payments(_t(spark, tables_dir, "payment_info"), d)
    comments = L.event_log(day_lines(spark, tables_dir, d), "comment") if with_comments else None
    return B.user_action(orders, payments, comments)


def user_action(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    return _actions_of_day(spark, tables_dir, run_day(spark, tables_dir, day))


def daily_gmv(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    return B.daily_gmv(_actions_of_day(spark, tables_dir, run_day(spark, tables_dir, day)))


def daily_conversion(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    # Comments never make a user an orderer or a payer, so the conversion skips them.
    actions = _actions_of_day(spark, tables_dir, d, with_comments=False)
    return B.daily_conversion(start_rows(spark, tables_dir, d, d), actions, d)


def sale_detail(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    lines_of_day = X.extract_order_lines(_t(spark, tables_dir, "order_detail"), _t(spark, tables_dir, "order_info"), d)
    return B.sale_detail(lines_of_day, _t(spark, tables_dir, "user_info"), _sku_dim(spark, tables_dir, d), d)


def order_lines_created_between(
    spark: SparkSession, tables_dir: str, first: _dt.date | None, last: _dt.date | None
) -> DataFrame:
    """Order lines with the order's user and UTC creation day, for orders created in ``[first, last]``."""
    orders = _t(spark, tables_dir, "order_info")
    if first is not None and last is not None:
        orders = orders.where(D.in_utc_days(F.col("create_time"), first, last))
    o = orders.select(F.col("id").alias("order_id"), "user_id", D.utc_date(F.col("create_time")).alias("order_day"))
    return _t(spark, tables_dir, "order_detail").select("order_id", "sku_id").join(o, "order_id")


def repurchase_rate(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    month_lines = order_lines_created_between(spark, tables_dir, D.month_start(d), d)
    return B.repurchase_rate(month_lines, _sku_dim(spark, tables_dir, d), d)


def _all_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = B.orders_by_creation_day(_t(spark, tables_dir, "order_info"))
    payments = B.payments_by_day(_t(spark, tables_dir, "payment_info"))
    comments = L.event_log(lines(spark, tables_dir), "comment")
    return B.user_action(orders, payments, comments)


def user_action_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _all_actions(spark, tables_dir)


def gmv_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.daily_gmv(_all_actions(spark, tables_dir))


def repurchase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repurchase report at the last day of every month with orders."""
    month_lines = order_lines_created_between(spark, tables_dir, None, None).withColumn(
        "month", F.trunc("order_day", "month")
    )
    skus = _sku_dim(spark, tables_dir, None)
    counts = B.repurchase_counts(month_lines, skus, "month")
    return counts.select(
        *B.REPURCHASE_COLUMNS[:-2],
        F.date_format("month", "yyyy-MM").alias("stat_mn"),
        F.last_day("month").alias("stat_date"),
    )
