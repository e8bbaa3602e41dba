"""Byte-level BPE encoding and decoding with a public vocabulary of byte sequences and ranks.

Texts are cut into pre-tokens by a pattern.  A pre-token that is itself in the
vocabulary is found through a minimal perfect hash.  Any other is built from
its bytes: they form a linked list, and a heap gives the adjacent pair with the
lowest rank, leftmost first, until no pair is in the vocabulary.  Token ids are
stored as little-endian unsigned 32-bit integers, the layout array libraries
read without conversion.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The pattern published with the vocabulary: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens a worker remembers; the memory is emptied when it is full.
REMEMBERED = 1 << 19


class PerfectHash:
    """A minimal perfect hash over byte strings: n keys in n slots.

    Keys share a bucket by hash.  Buckets with several keys, largest first, get
    a step that moves all their keys to free slots; single keys take the slots
    that are left, noted as a negative step.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.steps = [0] * self.n
        self.keys: list[bytes | None] = [None] * self.n
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % self.n, []).append(key)
        order = sorted(buckets.items(), key=lambda b: -len(b[1]))
        for at, members in order:
            if len(members) == 1:
                break
            step = 1
            while True:
                slots = {self._slot(xxhash.xxh3_64_intdigest(k), step) for k in members}
                if len(slots) == len(members) and all(self.keys[s] is None for s in slots):
                    break
                step += 1
            self.steps[at] = step
            for k in members:
                self.keys[self._slot(xxhash.xxh3_64_intdigest(k), step)] = k
        free = (s for s in range(self.n) if self.keys[s] is None)
        for at, members in order:
            if len(members) == 1:
                slot = next(free)
                self.steps[at] = -slot - 1
                self.keys[slot] = members[0]

    def _slot(self, h: int, step: int) -> int:
        return ((h >> 32) + step * ((h >> 7) | 1)) % self.n

    def find(self, key: bytes) -> int:
        """The key's slot, or -1 where it is none of the keys."""
        h = xxhash.xxh3_64_intdigest(key)
        step = self.steps[h % self.n]
        slot = -step - 1 if step < 0 else self._slot(h, step)
        return slot if self.keys[slot] == key else -1


class Encoder(dict):
    """Maps a pre-token to the bytes of its ids; remembers what it has mapped."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.hash = PerfectHash(list(ranks))
        self.packed = [struct.pack("<I", ranks[k]) for k in self.hash.keys]
        self.first = [ranks[bytes([b])] for b in range(256)]
        # (left id, right id) -> id of both together.
        self.pairs = {
            (ranks[k[:i]], ranks[k[i:]]): r
            for k, r in ranks.items() for i in range(1, len(k)) if k[:i] in ranks and k[i:] in ranks
        }

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        raw = piece.encode("utf-8")
        slot = self.hash.find(raw)
        ids = self.packed[slot] if slot >= 0 else self.merge(raw)
        self[piece] = ids
        return ids

    def merge(self, raw: bytes) -> bytes:
        n, pairs = len(raw), self.pairs
        part = [self.first[b] for b in raw]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, part[i], part[i + 1]) for i in range(n - 1) if (r := pairs.get((part[i], part[i + 1]))) is not None]
        heapify(heap)
        while heap:
            rank, i, left, right = heappop(heap)
            j = after[i]
            if part[i] != left or j >= n or part[j] != right:
                continue  # one of the two has been merged since
            part[i], part[j] = rank, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := pairs.get((rank, part[k]))) is not None:
                    heappush(heap, (r, i, rank, part[k]))
            h = before[i]
            if h >= 0 and (r := pairs.get((part[h], rank))) is not None:
                heappush(heap, (r, h, part[h], rank))
        return struct.pack(f"<{sum(p >= 0 for p in part)}I", *[p for p in part if p >= 0])

    def encode(self, text: str, split: regex.Pattern) -> bytes:
        return b"".join([self[piece] for piece in split.findall(text)])


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The vocabulary file's content, read through Spark, so it may lie in any store the cluster reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> Encoder:
    return Encoder(parse_ranks(content))


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(content).items()}


def encode(ranks: bytes, text: Column, pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of a text column as binary; a null text has no ids."""

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder, split = _encoder(ranks), regex.compile(pattern)
        return pa.array((encoder.encode(t.as_py() or "", split) for t in texts), pa.binary(), size=len(texts))

    return encoded(text)


def decode(ranks: bytes, ids: Column) -> Column:
    """The bytes that ids written by :func:`encode` stand for."""

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        tokens = _tokens(ranks)
        return pa.array((b"".join([tokens[i] for i, in struct.iter_unpack("<I", x.as_py() or b"")]) for x in column),
                        pa.binary(), size=len(column))

    return decoded(ids)


def tokenize(docs: DataFrame, ranks_path: str, text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Adds ``token_ids`` (binary), ``n_tokens`` and ``decoded`` (binary) to every row.

    Null and empty texts have no tokens.  Input columns of these names are
    replaced; all others, and repeated rows, stay.
    """
    ranks = read_ranks(docs.sparkSession, ranks_path)
    return (
        docs.withColumn("token_ids", encode(ranks, F.col(text_column), pattern))
        .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))
        .withColumn("decoded", decode(ranks, F.col("token_ids")))
    )
