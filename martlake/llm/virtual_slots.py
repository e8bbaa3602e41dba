"""Sharding through fixed virtual slots.

Every row hashes into one of a few thousand slots, and a table says which
shard holds each slot.  Rebalancing edits only that table: shards above the
mean give up slots, which go to the lightest shards, and all other rows stay
where they are.  Each edit is a new version, so readers of an older one still
find their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.session import materialize
from martlake.sources import warehouse as W

SLOTS = 4096
MAP_SCHEMA = "slot int, shard int, version int"
ROWS_PER_CELL = 1_000_000


def slot_of(row_id: Column, content: Column, slots: int = SLOTS) -> Column:
    """The slot of a row: by its id, so an edited row stays; rows without an id go by their content."""
    return F.pmod(F.xxhash64(F.coalesce(row_id.cast("string"), content.cast("string"))), F.lit(slots)).cast("int")


def even_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """The first map: slots dealt to the shards in turn."""
    return spark.range(slots).select(F.col("id").cast("int").alias("slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalanced(current: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The map edited so that shards 0 to ``shards - 1`` hold nearly the same number of bytes.

    Each shard keeps its largest slots up to the mean and gives up the rest;
    shards beyond ``shards`` give up all.  From the largest on, each free slot
    goes to the shard that is lightest by then.  The work is on one row per
    slot, whatever the size of the data.
    """
    sized = current.join(slot_bytes, "slot", "left").select("slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot").rowsBetween(Window.unboundedPreceding, 0)
    judged = sized.select(
        "*", ((F.col("shard") < shards) & (
            (F.sum("bytes").over(largest_first) <= F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards)
            | (F.col("bytes") == 0))).alias("stays"))
    load = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        F.filter("kept", lambda k: k["shard"] == s), F.lit(0).cast("bigint"), lambda total, k: total + k["bytes"]))

    def place(state: Column, free: Column) -> Column:
        lightest = F.array_position(state["load"], F.array_min(state["load"])).cast("int") - 1
        return F.struct(
            F.transform(state["load"], lambda b, i: F.when(i == lightest, b + free["bytes"]).otherwise(b)).alias("load"),
            F.concat(state["placed"], F.array(F.struct(free["slot"].alias("slot"), lightest.alias("shard")))).alias("placed"))

    none_placed = F.array().cast("array<struct<slot:int,shard:int>>")
    return (
        judged.agg(
            F.collect_list(F.when(F.col("stays"), F.struct("slot", "shard", "bytes"))).alias("kept"),
            F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "slot"))), asc=False).alias("free"))
        .select("kept", "free", load.alias("load"))
        .select(F.concat(
            F.transform("kept", lambda k: F.struct(k["slot"].alias("slot"), k["shard"].alias("shard"))),
            F.aggregate("free", F.struct(F.col("load").alias("load"), none_placed.alias("placed")), place)["placed"],
        ).alias("map"))
        .select(F.inline("map"))
    )


def save_map(slot_map: DataFrame, table: str) -> int:
    """Stores the map as the next version of ``table`` and returns that version."""
    there = W.partition_values(slot_map.sparkSession, table, "version")
    version = max(map(int, there), default=-1) + 1
    W.replace_partition(slot_map.select("slot", "shard").coalesce(1), table, version=version)
    return version


def read_map(spark: SparkSession, table: str, version: int) -> DataFrame:
    return W.read_partitions(spark, table, MAP_SCHEMA, "version", [version]).select("slot", "shard")


def place_rows(rows: DataFrame, size: Column, shards: int, maps: str, id_column: str = "doc_id",
               content: Column | None = None, slots: int = SLOTS) -> DataFrame:
    """The rows with their ``bytes``, ``slot``, ``shard``, and ``place`` in the shard, counted from 0 without gaps.

    Starts from the newest map of the table ``maps``, or an even one, and
    stores the rebalanced map there.  ``size`` gives a row's bytes; ``content``
    spreads rows without an id.  An empty input gives no rows and an even map.
    """
    spark = rows.sparkSession
    content = F.lit("") if content is None else content
    sized = materialize(rows.withColumns({
        "bytes": size.cast("bigint"), "slot": slot_of(F.col(id_column), content, slots), "__tie": F.xxhash64(content)}), "slots")
    counted = materialize(sized.groupBy("slot").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")), "slot-bytes")
    versions = sorted(map(int, W.partition_values(spark, maps, "version")))
    if not versions:
        versions = [save_map(even_map(spark, shards, slots), maps)]
    newest = save_map(rebalanced(read_map(spark, maps, versions[-1]), counted.select("slot", "bytes"), shards), maps)
    slot_map = read_map(spark, maps, newest)

    # Rows are numbered within cells that split slots too large for a task; the cells of a shard follow each other.
    split = -(-(counted.agg(F.max("rows")).first()[0] or 1) // ROWS_PER_CELL)
    celled = sized.withColumn("__cell", F.pmod(F.xxhash64(id_column, "__tie", F.lit(1)), F.lit(split)))
    in_shard = Window.partitionBy("shard").orderBy("slot", "__cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = celled.groupBy("slot", "__cell").agg(F.count(F.lit(1)).alias("rows")).join(F.broadcast(slot_map), "slot").select(
        "slot", "__cell", "shard", F.coalesce(F.sum("rows").over(in_shard), F.lit(0)).alias("__before"))
    in_cell = Window.partitionBy("slot", "__cell").orderBy(id_column, "__tie")
    return (
        celled.withColumn("__number", F.row_number().over(in_cell) - 1)
        .join(cells, ["slot", "__cell"])
        .withColumn("place", F.col("__before") + F.col("__number"))
        .drop("__cell", "__tie", "__before", "__number")
    )
