"""Line deduplication against levelled, sorted runs of line hashes.

Every distinct line has one owner: the first document that holds it.  Owners
are kept in runs, tables bucketed and sorted by line hash.  A batch of
documents finds its new lines with one merge anti-join per run (the run's side
needs no shuffle) and adds them as a run of its own; when a level holds
``fanout`` runs they are merged into one run of the next level, so the number
of runs stays logarithmic in the number of batches.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.rows import ROW_KEYS, SPACES, with_row_keys
from martlake.session import fresh_dir, materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """The runs of (line hash, owning document), by level."""

    def __init__(self, spark: SparkSession, fanout: int = 4, buckets: int | None = None):
        self.spark = spark
        self.fanout = fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def tables(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> None:
        """Adds the owners of the lines no run holds yet; ``lines`` has ``__key`` and ``__row_id``."""
        self._compact()
        new = lines.groupBy("__key").agg(F.min("__row_id").alias("__row_id"))
        for name in self.tables():
            new = new.join(self.spark.table(name), "__key", "left_anti")
        self.levels[0].append(self._write(new))

    def owners(self) -> DataFrame:
        """(``__key``, ``__row_id``) of every line ever added."""
        return reduce(DataFrame.unionByName, [self.spark.table(name) for name in self.tables()])

    def forget(self) -> None:
        """Takes the runs out of the catalogue; their files stay in the shared folder."""
        for name in self.tables():
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.levels = [[]]

    def _compact(self) -> None:
        for level, names in enumerate(self.levels):
            if len(names) >= self.fanout:
                merged = self._write(reduce(DataFrame.unionByName, [self.spark.table(n) for n in names]))
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(merged)
                self.levels[level] = []
                for name in names:
                    self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, owners: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (owners.repartition(self.buckets, "__key").write.option("path", fresh_dir(self.spark, "line-run"))
         .bucketBy(self.buckets, "__key").sortBy("__key").saveAsTable(name))
        return name


def line_key(line: Column) -> Column:
    """The line without surrounding white space, with A-Z in lower case."""
    bare = F.trim(line, F.lit(SPACES))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def keyed_lines(docs: DataFrame, text_column: str, min_chars: int) -> DataFrame:
    """Row keys, position and 128-bit hash of every line whose key has at least ``min_chars`` characters."""
    return (
        docs.select(*ROW_KEYS, F.posexplode(F.split(F.col(text_column), "\n")).alias("__pos", "__line"))
        .select(*ROW_KEYS, "__pos", line_key(F.col("__line")).alias("__line"))
        .where(F.char_length("__line") >= min_chars)
        .select(*ROW_KEYS, "__pos", F.unhex(F.md5(F.col("__line").cast("binary"))).alias("__key"))
    )


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 10,
    batches: int = 4,
    fanout: int = 2,
) -> DataFrame:
    """Every document with only the lines it owns, plus ``n_lines`` and ``n_dropped``.

    A line whose key (trimmed of white space, A-Z lower-cased) has at least
    ``min_chars`` characters stays only in the smallest id that holds it; that
    document keeps all its copies.  Shorter lines stay everywhere.  Documents
    are added in ``batches`` ranges of ascending ids.  A null text reads as
    empty, which is one empty line; rows with the same id are one document;
    rows without an id are one document after all others.  The text column is
    replaced, other columns stay; ``n_lines`` and ``n_dropped`` of the input
    are replaced.
    """
    spark = docs.sparkSession
    keyed = with_row_keys(docs.withColumn(text_column, F.coalesce(F.col(text_column), F.lit(""))), id_column, text_column)
    lines = materialize(keyed_lines(keyed, text_column, min_chars), "lines")
    steps = [k / batches for k in range(1, batches)]
    cuts = keyed.agg(F.percentile_approx("__row_id", steps)).first()[0] if steps else []
    bounds = [None, *sorted(set(cuts or [])), None]
    runs = LineRuns(spark, fanout)
    for low, high in zip(bounds, bounds[1:]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("__row_id") > low)
        if high is not None:
            batch = batch.where(F.col("__row_id") <= high)
        runs.add(batch)
    # The document is part of the join key, so a line held by many documents is spread over them.
    dropped = (
        lines.join(runs.owners(), ["__row_id", "__key"], "left_anti")
        .groupBy(*ROW_KEYS).agg(F.collect_set("__pos").alias("__dropped"))
    )
    dropped = materialize(dropped, "dropped-lines")
    runs.forget()
    split = F.split(F.col(text_column), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__dropped"))
    return (
        keyed.drop("n_lines", "n_dropped").join(dropped, ROW_KEYS, "left")
        .withColumn("__lines", split)
        .withColumns({
            "n_lines": F.size("__lines").cast("bigint"),
            "n_dropped": F.when(F.col("__dropped").isNull(), 0).otherwise(F.size("__dropped")).cast("bigint"),
            text_column: F.when(F.col("__dropped").isNull(), F.col(text_column)).otherwise(
                F.array_join(F.transform(kept, lambda p: F.get(F.col("__lines"), p)), "\n")),
        })
        .drop("__lines", "__dropped", *ROW_KEYS)
    )
