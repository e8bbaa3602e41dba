"""File-based stream sources and how to run a query to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martlake.sources.tables import table_path
from martlake.sources.warehouse import is_folder


def file_stream(
    spark: SparkSession, path: str, schema: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """A stream over the Parquet files arriving in folder ``path`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A stream over one input table: a folder of Parquet files or a single ``<name>.parquet`` file."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return file_stream(spark, path, schema, max_files=max_files)
    return file_stream(spark, tables_dir, schema, glob=f"{name}.parquet", max_files=max_files)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
