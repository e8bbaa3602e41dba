"""The shop database as a JDBC source and the report database as a JDBC target.

Needs the database's JDBC driver on the cluster's class path.  Extract
predicates are plain column ranges, which Spark pushes into the database's
WHERE clause; partitioned reads split the table on a numeric column so the
extract runs in parallel instead of through a single connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.session import materialize


def read_source_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str],
    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A source table read in ``num_partitions`` parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def upsert_report(df: DataFrame, url: str, table: str, key: str, properties: dict[str, str]) -> None:
    """Update or insert rows of a small keyed report table (one row per report date).

    Rows of other keys are kept: the merged table is materialised before the
    target is truncated and rewritten, so the read never races the write.
    """
    spark = df.sparkSession
    current = read_source_table(spark, url, table, properties)
    merged = materialize(current.join(df.select(key), key, "left_anti").unionByName(df))
    writer = merged.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
