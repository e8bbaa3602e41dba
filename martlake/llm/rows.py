"""Helpers the corpus operators share: row identity, white space and let-bindings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space, as characters and inside a Java or Python character class.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"\x20\x09-\x0D"

# A row without an id sorts after every row that has one.
NO_ID = 2**63 - 1

ROW_KEYS = ["__row_id", "__row_hash"]


def with_row_keys(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Adds the two columns that tell rows apart, also where ids are missing or repeated.

    Rows that agree in both columns hold the same id and text, so every
    per-document decision is the same for them.
    """
    return docs.withColumns({
        ROW_KEYS[0]: F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)),
        ROW_KEYS[1]: F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))),
    })


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def training_row(id_column: str, folds: int, held_out: int) -> Column:
    """True for rows a model may learn from: crc32 of the id as text, modulo ``folds``, is not ``held_out``.

    A row without an id is never learnt from.
    """
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds != held_out, F.lit(False))


def is_held_out(id_column: str, folds: int, held_out: int) -> Column:
    return ~training_row(id_column, folds, held_out)
