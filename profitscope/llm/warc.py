"""WARC archives of web pages, and reading them back as a table of payload chunks.

Writing: equal payloads are stored once; later pages revisit the record of the
first. Records are rendered by DataFrame expressions and written by Spark, so
a lost task leaves no partial archive behind.

Reading: each archive is streamed, and a payload becomes rows of (record, chunk
number) with at most ``chunk`` bytes each and the digest up to that point. No
record is ever held as a whole.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.sources.checkpoints import shared_folder

#: What ends a record; the text writer puts it after each.
RECORD_END = "\r\n\r\n"
CHUNK = 1 << 20
CHUNK_COLUMNS = "record_id string, record_type string, refers_to string, target_uri string, stated_bytes long, stated_digest string, chunk int, last boolean, data binary, bytes_so_far long, digest_so_far string"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32, as archives state it."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, key: str, url: str, payload: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """One WARC record a page, in the column ``value``.

    A null payload is empty, a null URL is left out. Of pages with equal payloads of at least ``least_bytes``
    bytes, that with the smallest key is a response and the others revisit it. Rows that repeat a key are
    records with one identifier; a null key is written as such and is never revisited.
    """
    pages = pages.select(F.col(key).cast("string").alias("key"), F.col(key).alias("order"), F.col(url).alias("url"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", base32_sha1(F.col("payload")))
    first = pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("order").alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").select(F.col("digest").alias("shared"), "first")
    pages = pages.join(first, F.col("digest") == F.col("shared"), "left")
    revisit = F.coalesce(F.col("order") != F.col("first"), F.col("order").isNull() & F.col("first").isNotNull())
    size = F.octet_length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(RECORD_END))
    kind = F.when(revisit, F.concat(
        F.lit("revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))
    ).otherwise("response")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind,
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce("key", F.lit("")), F.lit(f">\r\nWARC-Date: {date}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(revisit, 0).otherwise(size), F.lit(RECORD_END), http)
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    return pages.select(F.concat(head.cast("binary"), body).cast("string").alias("value"))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", **options) -> None:
    """Write the pages' records to new gzip-compressed archives in ``folder``, one or more a partition."""
    records(pages, key, url, payload, **options).write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


class _Stream:
    """Lines and bounded pieces of a gzip-compressed archive of one or more members."""

    def __init__(self, source, chunk: int) -> None:
        self.source, self.chunk, self.buffer, self.inflate = source, chunk, b"", zlib.decompressobj(31)

    def _more(self) -> bool:
        packed = self.inflate.unconsumed_tail
        if self.inflate.eof:
            packed, self.inflate = self.inflate.unused_data, zlib.decompressobj(31)
        packed = packed or self.source.read(self.chunk // 4)
        self.buffer += self.inflate.decompress(packed, self.chunk)
        return bool(packed)

    def line(self) -> bytes | None:
        """The next line without its end; None at the archive's end."""
        while b"\r\n" not in self.buffer:
            if not self._more():
                return None
        found, self.buffer = self.buffer.split(b"\r\n", 1)
        return found

    def header(self) -> dict[str, str]:
        found = {}
        while line := self.line():
            name, _, value = line.decode("utf-8").partition(":")
            found[name.lower()] = value.strip()
        return found

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces of the chunk size; the last is shorter, and empty if ``size`` is 0."""
        while True:
            want = min(size, self.chunk)
            while len(self.buffer) < want:
                if not self._more():
                    raise EOFError("the archive ends within a record")
            piece, self.buffer = self.buffer[:want], self.buffer[want:]
            size -= want
            yield piece
            if not size:
                return


def _archive_chunks(stream: _Stream, with_data: bool) -> Iterator[tuple]:
    while (version := stream.line()) is not None:
        if not version:
            continue
        head, size = stream.header(), 0
        rest = int(head["content-length"])
        status = stream.line()
        http = stream.header()
        size = rest - len(status) - 2 - sum(len(k.encode()) + len(v.encode()) + 4 for k, v in http.items()) - 2
        digest, so_far = hashlib.sha1(), 0
        for number, piece in enumerate(stream.pieces(size)):
            digest.update(piece)
            so_far += len(piece)
            yield (
                head["warc-record-id"][10:-1], head["warc-type"], head["warc-refers-to"][10:-1] if "warc-refers-to" in head else None, head.get("warc-target-uri"),
                int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha1:"), number, so_far == size,
                piece if with_data else None, so_far, base64.b32encode(digest.copy().digest()).decode(),
            )


def read_chunks(spark: SparkSession, folder: str, chunk: int = CHUNK, with_data: bool = True) -> DataFrame:
    """The payloads of all archives in ``folder`` as rows of at most ``chunk`` bytes, with the digest so far.

    An empty payload, as of a revisit, is one chunk without bytes. Without ``with_data`` the rows carry digests only.
    """
    names = [name.strip() for name in CHUNK_COLUMNS.split(",")]
    schema = pa.schema([(n.split()[0], {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}[n.split()[1]]) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            system, name = pyarrow.fs.FileSystem.from_uri(path)
            with system.open_input_stream(name, compression=None) as source:
                rows, held = [], 0
                for row in _archive_chunks(_Stream(source, chunk), with_data):
                    rows.append(row)
                    held += len(row[8] or b"")
                    if len(rows) >= 5000 or held >= 4 * chunk:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    return archives.repartition(spark.sparkContext.defaultParallelism * 4, "path").mapInArrow(read, CHUNK_COLUMNS)


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared checkpoint folder, read them back, and describe each record."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = f"{shared_folder(spark)}/warc-{uuid4().hex}"
    write_archives(pages, archives)
    ends = read_chunks(spark, archives, with_data=False).where("last")
    kind = pages.schema["page_id"].dataType
    stored_payload = F.col("record_type") == "response"
    return ends.select(
        F.when(F.col("record_id") != "", F.col("record_id")).cast(kind).alias("page_id"),
        F.when(stored_payload, F.col("bytes_so_far")).otherwise(F.col("stated_bytes")).alias("payload_bytes"),
        F.when(stored_payload, F.col("digest_so_far")).otherwise(F.col("stated_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
