"""Shared plumbing for the runnable queries: input tables and the run day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from martlake.functions.dates import as_date
from martlake.operators import logs as L
from martlake.sources.tables import latest_day, read_table, scan_partitions, table_path
from martlake.sources.warehouse import partition_values, table_exists


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_log_lines")


def run_day(spark: SparkSession, tables_dir: str, day: _dt.date | str | None) -> _dt.date:
    """The day to run for: the given one, else the newest collection day.

    A table partitioned by ``dt`` tells it by its folder names, without a scan.
    Where no app logs are collected, as beside a shop database alone, it is
    yesterday (UTC).
    """
    if day is not None:
        return as_date(day)
    logs = table_path(tables_dir, "app_log_lines")
    if not table_exists(spark, logs):
        return _dt.datetime.now(_dt.timezone.utc).date() - _dt.timedelta(days=1)
    folders = partition_values(spark, logs, "dt") - {"__HIVE_DEFAULT_PARTITION__"}
    if folders:
        return as_date(max(folders))
    found = latest_day(lines(spark, tables_dir).select("dt"))
    if found is None:
        raise ValueError("app_log_lines is empty; pass the day to run for explicitly")
    return found


def day_lines(spark: SparkSession, tables_dir: str, day: _dt.date) -> DataFrame:
    return scan_partitions(lines(spark, tables_dir), day, day)


def start_rows(spark: SparkSession, tables_dir: str, upto: _dt.date | None = None, since: _dt.date | None = None) -> DataFrame:
    """Start-log rows of the collected days in ``[since, upto]`` (either bound open)."""
    return L.start_log(scan_partitions(lines(spark, tables_dir), since, upto))
