"""Web archives: writing pages as WARC records and reading archives one record at a time.

Every record is a gzip member of its own.  The reader inflates a member piece
by piece, takes the record's extent from its Content-Length and hashes the
payload as it passes, so its memory does not depend on the size of a record
or an archive.  Tasks read and write archives through Arrow's file systems, in
the shared folder the cluster names.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import fresh_dir, materialize

PIECE = 1 << 18
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id bigint, record_type string, refers_to bigint, target_uri string, payload_bytes bigint, "
                 "payload_digest string, verified boolean")


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 revisit: bool, date: str) -> bytes:
    """One compressed record; a revisit holds the HTTP header of its payload, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": record_id(refers_to) if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    member = zlib.compressobj(4, zlib.DEFLATED, 31)
    return member.compress(head.encode() + block + END) + member.flush()


class Members:
    """The inflated content of a stream of gzip members, read in bounded pieces."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.raw, self.out = stream, b"", b""
        self.inflater: zlib._Decompress | None = None

    def open_next(self) -> bool:
        """Skips what is left of this member and starts the next; False at the end of the stream."""
        while self.inflater is not None and self.read(PIECE):
            pass
        self.raw = self.raw or self.stream.read(PIECE)
        self.inflater = zlib.decompressobj(31) if self.raw else None
        return bool(self.raw)

    def read(self, most: int) -> bytes:
        """Up to ``most`` bytes of this member; none at its end."""
        while not self.out and not self.inflater.eof:
            self.raw = self.raw or self.stream.read(PIECE)
            if not self.raw:
                raise ValueError("the archive ends inside a record")
            self.out = self.inflater.decompress(self.raw, PIECE)
            self.raw = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
        taken, self.out = self.out[:most], self.out[most:]
        return taken

    def head(self) -> tuple[dict[str, str], int]:
        """The fields up to the next empty line, by lower-case name, and their size."""
        held = b""
        while END not in held:
            piece = self.read(PIECE)
            if not piece:
                raise ValueError("a record has no end of header")
            held += piece
        head, _, rest = held.partition(END)
        self.out = rest + self.out
        lines = [x.partition(":") for x in head.decode("utf-8").split("\r\n")[1:]]
        return {name.strip().lower(): value.strip() for name, _, value in lines}, len(head) + len(END)


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of one archive as :data:`RECORD_SCHEMA` rows.

    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the
    payload it refers to.  ``verified`` says whether a response's payload has
    the length and digest its record states; it is null for revisits, which
    hold none.  An archive cut off inside a record raises an error.
    """
    members = Members(stream)
    while members.open_next():
        fields, _ = members.head()
        left = int(fields["content-length"])
        http, size = members.head()
        left -= size
        stated, digest, length = int(http["content-length"]), hashlib.sha256(), 0
        while left:
            piece = members.read(min(left, PIECE))
            if not piece:
                raise ValueError("a record is shorter than its length")
            digest.update(piece)
            length, left = length + len(piece), left - len(piece)
        named = fields["warc-payload-digest"].removeprefix("sha256:")
        revisit = fields["warc-type"] == "revisit"
        yield (page_of(fields["warc-record-id"]), fields["warc-type"], page_of(fields.get("warc-refers-to")) if revisit else None,
               fields.get("warc-target-uri"), stated if revisit else length, named if revisit else digest.hexdigest(),
               None if revisit else (length == stated and digest.hexdigest() == named))


def write_archives(pages: DataFrame, folder: str | None = None, min_shared: int = 100, archive_bytes: int = 1 << 30,
                   date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Writes one record per row of ``pages`` (page_id, url, html) and returns the archives: path, records.

    Of equal payloads of at least ``min_shared`` bytes the smallest page_id is
    written as response, the others as revisits of it; smaller ones are all
    responses.  A null html is an empty payload; a repeated row is written
    again, as what the first was.  Each task writes archives of about
    ``archive_bytes``.  Only the returned archives count: a task that was lost
    may have left others.
    """
    folder = folder or fresh_dir(pages.sparkSession, "archives")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    shared = F.when(F.octet_length("payload") >= min_shared, F.col("digest"))
    # Copies are counted before the shuffle, so a page with very many copies costs one row per task.
    first = (
        hashed.select("page_id", shared.alias("shared")).where("shared IS NOT NULL")
        .groupBy("shared").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    rows = hashed.withColumn("shared", shared).join(first, "shared", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, records, size, done = None, "", 0, 0, []
        for batch in batches:
            for i in range(batch.num_rows):
                page, url, payload, digest, refers_to = (batch.column(k)[i].as_py() for k in range(5))
                if out is None:
                    name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    path, out, records, size = name, store.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                record = build_record(page, url, payload, digest, refers_to, refers_to is not None, date)
                out.write(record)
                records, size = records + 1, size + len(record)
                if size >= archive_bytes:
                    out.close()
                    done.append((path, records))
                    out = None
        if out is not None:
            out.close()
            done.append((path, records))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{p}" for p, _ in done], pa.string()),
                                          pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    return materialize(rows.mapInArrow(write, "path string, records bigint"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named in column ``path``, as :data:`RECORD_SCHEMA` rows."""
    names = [x.partition(" ")[0] for x in RECORD_SCHEMA.split(", ")]
    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema([(x.partition(" ")[0], kinds[x.partition(" ")[2]]) for x in RECORD_SCHEMA.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                held = []
                with store.open_input_stream(name, compression=None) as stream:
                    for record in read_records(stream):
                        held.append(dict(zip(names, record)))
                        if len(held) == 5000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    # One archive a task, as far as they spread.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORD_SCHEMA)
