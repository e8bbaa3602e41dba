"""The click topic read from Kafka, shaped like the ``ad_click_lines`` table.

Requires the ``spark-sql-kafka`` package on the cluster.  Each record becomes
one message: ``msg_id`` packs the record's partition and offset (offset
times 4096 plus partition, unique for up to 4096 partitions),
``topic_partition`` is the partition, ``arrival_time`` the broker timestamp
and ``value`` the record value as UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_SLOTS = 4096


def click_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        (F.col("offset") * PARTITION_SLOTS + F.col("partition")).cast("bigint").alias("msg_id"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"),
    )
