"""Runnable app-log queries: validation, routing and the flattened detail tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import logs as L
from martlake.plans.common import day_lines, lines, run_day
from martlake.sources import tables as S


def route_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every collected line tagged with its topic, start or event."""
    return L.route_logs(lines(spark, tables_dir))


def valid_start_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.valid_start_logs(lines(spark, tables_dir))


def valid_event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.valid_event_logs(lines(spark, tables_dir))


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.rejected_log_lines(lines(spark, tables_dir))


def log_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.log_validation_summary(lines(spark, tables_dir))


def scan_partitions(
    spark: SparkSession, tables_dir: str, date_from: _dt.date | str | None = None, date_to: _dt.date | str | None = None
) -> DataFrame:
    """Collected lines of one day, a date range or (by default) all history."""
    return S.scan_partitions(lines(spark, tables_dir), date_from, date_to)


def start_log(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return L.start_log(day_lines(spark, tables_dir, d))


def event_envelopes(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return L.event_envelopes(day_lines(spark, tables_dir, d))


def explode_events(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return L.explode_events(day_lines(spark, tables_dir, d))


def base_event_log(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
    d = run_day(spark, tables_dir, day)
    return L.base_event_log(day_lines(spark, tables_dir, d))


def _event_query(name: str):
    def query(spark: SparkSession, tables_dir: str, day: _dt.date | str | None = None) -> DataFrame:
        d = run_day(spark, tables_dir, day)
        return L.event_log(day_lines(spark, tables_dir, d), name)

    query.__name__ = f"{name}_log"
    query.__doc__ = f"Day ``day``'s '{name}' events with their envelope fields."
    return query


display_log = _event_query("display")
newsdetail_log = _event_query("newsdetail")
loading_log = _event_query("loading")
ad_log = _event_query("ad")
notification_log = _event_query("notification")
active_foreground_log = _event_query("active_foreground")
active_background_log = _event_query("active_background")
comment_log = _event_query("comment")
favorites_log = _event_query("favorites")
praise_log = _event_query("praise")
error_log = _event_query("error")


def daily_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App errors of every collected day by brief: events, devices and versions reporting it."""
    return L.error_summary(L.event_log(lines(spark, tables_dir), "error"))
