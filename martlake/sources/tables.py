"""Reading the platform's input tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_partitions(
    lines: DataFrame, date_from: _dt.date | str | None = None, date_to: _dt.date | str | None = None
) -> DataFrame:
    """Rows whose collection day ``dt`` lies in ``[date_from, date_to]``; a null bound is open.

    The bounds are literals on the partition column, so a table partitioned by
    ``dt`` is pruned to the named days and a flat file gets row-group pushdown.
    """
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col("dt") >= F.lit(_as_date(date_from)))
    if date_to is not None:
        cond = cond & (F.col("dt") <= F.lit(_as_date(date_to)))
    return lines.where(cond)


def latest_day(df: DataFrame, column: str = "dt") -> _dt.date | None:
    """The newest value of a date column: the default run day of the daily jobs."""
    return df.agg(F.max(column)).first()[0]


def _as_date(d: _dt.date | str) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))
