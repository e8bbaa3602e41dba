"""Layered warehouse tables on files: partition replacement, keyed reports and upserts.

Tables are Parquet folders partitioned by a key column (``dt`` for daily
layers).  Replacing a partition is idempotent, so a rerun of a day leaves a
table as after one run, and an empty result still replaces the partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partition_path(table: str, **keys) -> str:
    return "/".join([table.rstrip("/")] + [f"{k}={_fmt(v)}" for k, v in keys.items()])


def _fmt(v) -> str:
    return v.isoformat() if isinstance(v, (_dt.date, _dt.datetime)) else str(v)


def replace_partition(df: DataFrame, table: str, *within: str, **keys) -> str:
    """Write ``df`` as the partition ``keys`` of ``table``, replacing what was there (also with no rows).

    ``within`` names columns to partition by further, inside that partition.
    """
    path = partition_path(table, **keys)
    df.drop(*[k for k in keys if k in df.columns]).write.mode("overwrite").partitionBy(*within).parquet(path)
    return path


def replace_partitions(df: DataFrame, table: str, *keys: str) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite); others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(table)
    )


def _store(spark: SparkSession, path: str):
    """The path and the file system it lies in, whichever that is."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, table: str) -> bool:
    path, store = _store(spark, table)
    return store.exists(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    found, store = _store(spark, path)
    return store.exists(found) and store.getFileStatus(found).isDirectory()


def read_table(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """A partitioned table with its partition columns; an absent table reads as empty with ``schema``."""
    if not table_exists(spark, table):
        if schema is None:
            raise FileNotFoundError(table)
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table)


def read_partitions(spark: SparkSession, table: str, schema: str, key: str, values: list) -> DataFrame:
    """Only the partitions ``values`` of ``key``, opened by their paths; without any, no rows."""
    if not values:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", table).schema(schema).parquet(*[partition_path(table, **{key: v}) for v in values])


def replace_versions(df: DataFrame, table: str, key: str, version: int) -> None:
    """Write each value of ``key`` in ``df`` as its partition's version ``version``; other versions and values stay.

    Rows are first brought together by ``key``, so that a partition gets few files.
    """
    replace_partitions(df.withColumn("version", F.lit(version)).hint("rebalance", key), table, key, "version")


def newest_versions(spark: SparkSession, table: str, key: str, before: int, values: list | None = None) -> dict[str, int]:
    """The newest version below ``before`` of each value of ``key``, of all or only of the given values."""
    wanted = "*" if values is None else "{" + ",".join(map(_fmt, values)) + "}"
    pattern, store = _store(spark, f"{table}/{key}={wanted}/version=*")
    found: dict[str, int] = {}
    for folder in store.globStatus(pattern) or []:
        value, version = str(folder.getPath()).split("/")[-2:]
        value, number = value[len(key) + 1:], int(version[len("version="):])
        if number < before:
            found[value] = max(number, found.get(value, number))
    return found


def read_versions(spark: SparkSession, table: str, schema: str, key: str, before: int, values: list | None = None) -> DataFrame:
    """The rows of the newest versions below ``before``, opened by their paths: no other folder is read."""
    paths = [partition_path(table, **{key: v, "version": n})
             for v, n in newest_versions(spark, table, key, before, values).items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", table).schema(schema + ", version int").parquet(*paths).drop("version")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder; callers pass only what they wrote themselves in the same run."""
    found, store = _store(spark, path)
    store.delete(found, True)


def partition_values(spark: SparkSession, table: str, key: str) -> set[str]:
    """Values of ``key`` for which ``table`` has a partition folder (a file-system listing, no scan)."""
    if not table_exists(spark, table):
        return set()
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = key + "="
    return {
        st.getPath().getName()[len(prefix):]
        for st in fs.listStatus(path)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    }
