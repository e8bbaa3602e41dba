"""Runnable device-activity queries: summaries, retention reports and backfills."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from martlake.functions import dates as D
from martlake.operators import activity as A
from martlake.plans.common import lines, run_day, start_rows


def device_day(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return A.device_day(start_rows(spark, tables_dir, d, d), d)


def device_week(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return A.device_week(start_rows(spark, tables_dir, d, D.monday(d)), d)


def device_month(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return A.device_month(start_rows(spark, tables_dir, d, D.month_start(d)), d)


def new_devices(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return A.new_devices(start_rows(spark, tables_dir, d), d)


def active_devices(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return A.active_devices(start_rows(spark, tables_dir, d, min(D.monday(d), D.month_start(d))), d)


def silent_devices(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return A.silent_devices(start_rows(spark, tables_dir, d), d)


def churned_devices(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return A.churned_devices(start_rows(spark, tables_dir, d), d)


def returning_devices(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return A.returning_devices(start_rows(spark, tables_dir, d), d)


def three_week_devices(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return A.three_week_devices(start_rows(spark, tables_dir, d, D.monday(d) - _dt.timedelta(days=14)), d)


def streak_devices(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return A.streak_devices(start_rows(spark, tables_dir, d, d - _dt.timedelta(days=6)), d)


def device_day_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.device_day_history(start_rows(spark, tables_dir))


def active_devices_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.active_devices_history(start_rows(spark, tables_dir), A.calendar(lines(spark, tables_dir)))


def retention_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.retention_history(start_rows(spark, tables_dir), A.calendar(lines(spark, tables_dir)))


def approx_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_active_devices(start_rows(spark, tables_dir), A.calendar(lines(spark, tables_dir)))


def device_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts by first-seen week, with the share of each cohort active in every later week."""
    return A.cohort_retention(start_rows(spark, tables_dir))


def version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collected day and app version, the devices that started it and their share of the day."""
    return A.version_adoption(start_rows(spark, tables_dir))
