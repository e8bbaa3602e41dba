"""The bytes of a whole Arrow text column at once, and the bounded sample classifiers are fitted on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.rows import training_row
from martlake.session import materialize


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the column in a row, and where each text starts (one more entry: the end).  Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[starts[0]: starts[-1]], starts - starts[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)) * np.uint8(32)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, folds: int, held_out: int, max_rows: int,
                    max_chars: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """At most ``max_rows`` labelled training documents, picked by the hash of their id: ``text``, ``label``, ``half``.

    A document with several labels counts as 1 if any of them is.  Texts over
    ``max_chars`` are left out of the sample, never cut.
    """
    chosen = (
        labels.where(training_row(id_column, folds, held_out) & label.isNotNull())
        .groupBy(F.col(id_column).alias("__id")).agg(F.max(label.cast("int")).alias("label"))
        .orderBy(F.xxhash64("__id"), "__id").limit(max_rows)
    )
    # The sample's ids are bounded by max_rows, so they may be broadcast.
    rows = docs.select(F.col(id_column).alias("__doc"), F.coalesce(text_column, F.lit("")).alias("text")).join(
        F.broadcast(chosen), F.col("__doc") == F.col("__id"))
    if max_chars is not None:
        rows = rows.where(F.char_length("text") <= max_chars)
    return materialize(rows.select(
        "text", "label",
        (F.pmod(F.xxhash64("__id", F.lit(1)), F.lit(2))).cast("int").alias("half")), "labelled-sample")
