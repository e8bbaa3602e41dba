"""Streaming loaders for collected app logs.

Every loader reads the collected lines as a stream of files and writes with
Spark's file sink or an idempotent ``foreachBatch``, each with its own
checkpoint: after a stop and restart, files already loaded are skipped and
no line is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import logtext as T
from martlake.operators import activity as A
from martlake.operators import logs as L
from martlake.sources import warehouse as W
from martlake.streaming.files import run_to_end


def _file_sink(df: DataFrame, table: str, checkpoint: str, trigger: dict, *partition: str):
    w = df.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    if partition:
        w = w.partitionBy(*partition)
    return w.trigger(**trigger).start()


def load_raw_logs(stream: DataFrame, warehouse: str, trigger: dict | None = None, wait: bool = True):
    """Load every collected line once into ``collected_lines``, partitioned by ``outcome`` and ``dt``.

    One query reads each file once and its file sink commits each micro-batch
    exactly once: ``outcome=start`` and ``outcome=event`` are the raw start and
    event tables (accepted lines, unchanged), ``outcome=rejected`` the
    quarantine with each line's reason.
    """
    judged = L.judge_lines(stream).select(
        "line_id", "file_name", "line", "reason",
        F.when(F.col("accepted"), F.col("topic")).otherwise(F.lit("rejected")).alias("outcome"),
        "dt",
    )
    q = _file_sink(judged, f"{warehouse}/collected_lines", f"{warehouse}/_checkpoints/collected_lines",
                   trigger or {"availableNow": True}, "outcome", "dt")
    if wait:
        run_to_end(q)
    return q


def collected_lines(spark: SparkSession, warehouse: str, outcome: str) -> DataFrame:
    """One outcome of the loaded lines, read through the sink's commit log."""
    return spark.read.parquet(f"{warehouse}/collected_lines").where(F.col("outcome") == F.lit(outcome))


def raw_logs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Both raw tables together: line_id, dt, topic and line."""
    return (
        spark.read.parquet(f"{warehouse}/collected_lines")
        .where(F.col("outcome").isin("start", "event"))
        .select("line_id", "dt", F.col("outcome").alias("topic"), "line")
    )


def quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """The rejected lines: line_id, dt, line, topic and reason."""
    return collected_lines(spark, warehouse, "rejected").select("line_id", "dt", "line", T.topic(F.col("line")).alias("topic"), "reason")


def start_log_stream(stream: DataFrame, warehouse: str, trigger: dict | None = None, wait: bool = True):
    """Append start-log detail rows to ``start_log`` partitioned by ``dt`` as files arrive."""
    q = _file_sink(L.start_log(stream), f"{warehouse}/start_log", f"{warehouse}/_checkpoints/start_log",
                   trigger or {"availableNow": True}, "dt")
    if wait:
        run_to_end(q)
    return q


def base_event_log_stream(stream: DataFrame, warehouse: str, trigger: dict | None = None, wait: bool = True):
    """Append per-event rows to ``base_event_log`` partitioned by ``dt`` as files arrive."""
    q = _file_sink(L.base_event_log(stream), f"{warehouse}/base_event_log", f"{warehouse}/_checkpoints/base_event_log",
                   trigger or {"availableNow": True}, "dt")
    if wait:
        run_to_end(q)
    return q


def new_devices_stream(stream: DataFrame, warehouse: str, trigger: dict | None = None, wait: bool = True):
    """Keep the first-seen table: each device with the earliest day any of its start lines names.

    A streaming aggregate holds one minimum per device in the state store;
    each micro-batch's changed devices are written as that epoch's partition
    of ``first_seen_updates`` (overwritten on retry), and the table is the
    latest minimum per device.
    """
    table = f"{warehouse}/first_seen_updates"
    firsts = A.new_devices(L.start_log(stream).select("mid_id", "dt"))

    def upsert(batch: DataFrame, epoch: int) -> None:
        W.replace_partition(batch, table, epoch=epoch)

    q = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{warehouse}/_checkpoints/first_seen")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if wait:
        run_to_end(q)
    return q


def first_seen(spark: SparkSession, warehouse: str) -> DataFrame:
    updates = W.read_table(spark, f"{warehouse}/first_seen_updates", "mid_id string, create_date date, epoch int")
    return updates.groupBy("mid_id").agg(F.min("create_date").alias("create_date"))
