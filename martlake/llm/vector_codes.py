"""Compresses vectors to one codebook index for each of their parts.

Components become integers, so every sum and distance is exact and a run on
any number of machines gives the same codes.  The nearest entry of a codebook
is looked for through a coarse grid: for each grid cell a task remembers the
entries that are nearest somewhere in its box, and compares a part only with
those of its cell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import materialize

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
CELL = 1024  # side of a grid cell, in scaled units
LIMIT = 32768  # components beyond it would overflow the exact sums
CACHED_CELLS = 1 << 16  # a task forgets its cells beyond this number


class CellSearch:
    """The nearest entry for parts of vectors at one position, remembering the candidates of each grid cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.rows: dict[bytes, int] = {}
        self.near = np.zeros((0, len(entries)), bool)

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """By cell and entry: whether the entry may be nearest to a point of the cell's box."""
        low = cells[:, None, :] * CELL
        high = low + CELL - 1
        closest = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        farthest = np.maximum(self.entries - low, high - self.entries)
        return (closest**2).sum(2) <= (farthest**2).sum(2).min(1)[:, None]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each part's nearest entry; of equal ones the lowest index."""
        cells, at = np.unique(parts // CELL, axis=0, return_inverse=True)
        if len(self.rows) > CACHED_CELLS:
            self.rows, self.near = {}, self.near[:0]
        keys = [c.tobytes() for c in cells]
        new = [i for i, key in enumerate(keys) if key not in self.rows]
        if new:
            self.rows.update((keys[i], len(self.near) + j) for j, i in enumerate(new))
            self.near = np.concatenate([self.near, self._candidates(cells[new])])
        near = self.near[[self.rows[key] for key in keys]][at.ravel()]
        row, entry = np.nonzero(near)
        distance = np.full(near.shape, np.iinfo(np.int64).max)
        distance[row, entry] = ((parts[row] - self.entries[entry]) ** 2).sum(1)
        index = distance.argmin(1)
        return index, distance[np.arange(len(parts)), index]


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors of an Arrow batch as rows, parts, components."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), parts, flat.size // max(1, len(column) * parts))


def scaled_vectors(vectors: DataFrame, vector: str, parts: int = PARTS) -> DataFrame:
    """The rows whose vector can be coded, with its integer components in ``scaled``.

    Left out are vectors that are missing, empty, or have a component that is
    missing, not finite or beyond 32,768, and those not as long as the vector with the least
    id.  Lengths that are no multiple of ``parts`` are filled up with zeros.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LIMIT, F.lit(False))) & (F.size(vector) > 0)
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = materialize(vectors.where(usable).withColumn("scaled", scaled).drop(vector), "scaled-vectors")
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "scaled").select(F.size("scaled")).first()
    length = first[0] if first else parts
    filled = F.concat("scaled", F.array_repeat(F.lit(0), -length % parts)) if length % parts else F.col("scaled")
    return kept.where(F.size("scaled") == length).withColumn("scaled", filled)


def fit_codebooks(scaled: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """The codebook of every part: ``parts`` x ``entries`` x components.

    Starts from the vectors with the least ids, and moves each entry to the
    mean of the parts nearest to it in every round, over all vectors.
    """
    start = scaled.orderBy(F.asc_nulls_last("vec_id"), "scaled").select("scaled").limit(entries).toArrow()["scaled"]
    books = _matrix(start.combine_chunks(), parts).transpose(1, 0, 2)
    if not len(start):
        return books
    for _ in range(rounds):
        # One row for each entry: as many as the codebooks hold.
        sums = _entry_sums(scaled, books).toArrow().to_pydict()
        books = books.copy()
        for part, entry, count, total in zip(*(sums[c] for c in ("part", "entry", "rows", "total"))):
            books[part, entry] = np.array(total, np.int64) // count
    return books


def _entry_sums(scaled: DataFrame, books: np.ndarray) -> DataFrame:
    """How many parts are nearest to each entry, and the sum of each of their components."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [CellSearch(book) for book in books]
        totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), len(books))
            for part, search in enumerate(searches):
                index, _ = search.nearest(vectors[:, part])
                np.add.at(totals[part], index, vectors[:, part])
                counts[part] += np.bincount(index, minlength=books.shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
             pa.array(list(totals[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "rows", "total"])

    width = books.shape[2]
    return (
        scaled.select("scaled").mapInArrow(summed, "part int, entry int, rows bigint, total array<bigint>")
        .groupBy("part", "entry")
        .agg(F.sum("rows").alias("rows"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total"))
    )


def encode(scaled: DataFrame, books: np.ndarray) -> DataFrame:
    """The rows with ``codes``, one index for each part, and ``error``, their squared distance from the coded vector."""

    @F.arrow_udf("struct<codes:array<int>,error:bigint>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searches = [CellSearch(book) for book in books]
        for batch in batches:
            vectors = _matrix(batch, len(books))
            found = [search.nearest(vectors[:, part]) for part, search in enumerate(searches)]
            codes = np.stack([index for index, _ in found], 1).astype(np.int32)
            ends = np.arange(0, codes.size + 1, len(books), dtype=np.int32)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel())), pa.array(sum(d for _, d in found))],
                ["codes", "error"])

    return scaled.withColumn("__coded", coded("scaled")).select(*scaled.columns, "__coded.codes", "__coded.error")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
