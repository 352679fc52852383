r"""Web archives (WARC 1.1) written and read in bounded chunks.

A page becomes one record, or several when its payload is longer than ``chunk_chars``: the
standard's continuation segments, numbered from 1. A row of the written table is one segment, so
neither side ever holds a whole oversized payload beyond the page's own text: digests are fed
chunk by chunk. Of records with equal payloads the one with the smallest page_id is a response;
the others are revisits, which name it and carry no payload.

Spark's text writer puts the segments into gzipped archive files, and its text reader cuts them
apart at the bytes that end one record and begin the next. Those bytes may also occur inside a
page; a segment then ends in their middle, so what is read back is always what was written.

A null payload is empty. Rows that repeat a page_id are records of their own, and equal ones all
are what the first is. An empty table gives archives without records. Extra columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize, read_table, shared_path

CRLF = "\r\n"
VERSION = "WARC/1.1"
START = VERSION + CRLF
# What stands between two records; the reader splits there.
BORDER = CRLF * 2 + START
CHUNK_CHARS = 1 << 20


def _chunks(payload: str, chunk_chars: int) -> Iterator[str]:
    """Pieces of at most ``chunk_chars`` characters, at least one, that form no ``BORDER`` once archived."""
    start = 0
    while True:
        chunk = payload[start:start + chunk_chars]
        # A record's own line ends stand before and after the chunk and may complete a border.
        border = (CRLF * 2 + chunk + CRLF * 2).find(BORDER)
        if border >= 0:
            chunk = chunk[:border + len("WARC")]
        yield chunk
        start += len(chunk)
        if start >= len(payload):
            return


def _base32(digest: "hashlib._Hash") -> str:
    return base64.b32encode(digest.digest()).decode()


def _measure(payload: str, chunk_chars: int) -> tuple[str, int]:
    """Digest and size in bytes of a payload, one chunk at a time."""
    digest, size = hashlib.sha1(), 0
    for chunk in _chunks(payload, chunk_chars):
        data = chunk.encode()
        digest.update(data)
        size += len(data)
    return _base32(digest), size


def payload_digests(pages: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """page_id, payload_digest (SHA-1 in base 32) and payload_bytes."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_measure(value.as_py() or "", chunk_chars) for value in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pa.array([d for d, _ in found], pa.string()),
                 pa.array([n for _, n in found], pa.int64())], ["page_id", "payload_digest", "payload_bytes"])

    return pages.select(F.col("page_id").cast("long"), "html").mapInArrow(
        measure, "page_id long, payload_digest string, payload_bytes long")


def _segment(page: dict, number: int, last: bool, chunk: str) -> str:
    """One record up to its border: headers, an empty line and the chunk."""
    data_bytes = len(chunk.encode())
    kind = ("revisit" if page["refers_to"] is not None else "response") if number == 1 else "continuation"
    headers = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page['page_id']}:{number}>",
               f"WARC-Target-URI: {' '.join((page['url'] or '').split())}", f"Content-Length: {data_bytes}"]
    if number == 1:
        headers.append(f"WARC-Payload-Digest: sha1:{page['payload_digest']}")
        if page["refers_to"] is not None:
            headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        f"WARC-Refers-To: <urn:page:{page['refers_to']}:1>",
                        f"X-Payload-Length: {page['payload_bytes']}"]
    else:
        headers.append(f"WARC-Segment-Origin-ID: <urn:page:{page['page_id']}:1>")
    if number > 1 or not last:
        headers.append(f"WARC-Segment-Number: {number}")
    return START + CRLF.join(headers) + CRLF * 2 + chunk


def write_archives(pages: DataFrame, path: str, chunk_chars: int = CHUNK_CHARS, min_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` into gzipped archives below the new folder ``path``.

    Payloads of fewer than ``min_bytes`` bytes are never replaced by a revisit.
    """
    digests = materialize(payload_digests(pages, chunk_chars), "payload-digests")
    groups = digests.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest", "payload_bytes").agg(
        F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    # Only repeated payloads, written first: Spark then knows how few they are and can leave the pages in place.
    repeats = materialize(digests.join(groups, ["payload_digest", "payload_bytes"]).filter(
        F.col("page_id") != F.col("_first")).groupBy(F.col("page_id").alias("_page")).agg(F.map_from_entries(
            F.collect_set(F.struct("payload_digest", "_first"))).alias("_refers")), "repeated-payloads")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small segments leave together, about a chunk's worth at a time.
        ready, length = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                page = {name: batch.column(name)[row].as_py() for name in ("page_id", "url")}
                html = batch.column("html")[row].as_py() or ""
                page["payload_digest"], page["payload_bytes"] = _measure(html, chunk_chars)
                page["refers_to"] = dict(batch.column("_refers")[row].as_py() or ()).get(page["payload_digest"])
                body = _chunks("" if page["refers_to"] is not None else html, chunk_chars)
                chunk, number = next(body), 1
                while chunk is not None:
                    following = next(body, None)
                    ready.append(_segment(page, number, following is None, chunk))
                    length += len(ready[-1])
                    if length >= chunk_chars:
                        yield pa.RecordBatch.from_arrays([pa.array(ready, pa.string())], ["value"])
                        ready, length = [], 0
                    chunk, number = following, number + 1
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(ready, pa.string())], ["value"])

    joined = pages.select(F.col("page_id").cast("long"), "url", "html").join(
        repeats, F.col("page_id") == F.col("_page"), "left").drop("_page")
    joined.mapInArrow(records, "value string").write.option("lineSep", CRLF * 2).option(
        "compression", "gzip").text(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The archives' segments as a table, each file's in their order.

    Columns: page_id, segment, record_type, refers_to, payload_digest, payload_bytes (as the
    headers of a revisit state them) and the segment's own ``payload`` bytes.
    """
    raw = spark.read.option("lineSep", BORDER).text(path).filter(F.length("value") > 0)
    head = F.substring_index(F.col("value"), CRLF * 2, 1)

    def header(name: str, value: str = r"([^\r]*)"):
        return F.nullif(F.regexp_extract(F.col("_head"), f"(?:^|\n){name}: {value}", 1), F.lit(""))

    body = F.expr(f"substring(cast(value AS binary), octet_length(_head) + {len(CRLF * 2) + 1}, _length)")
    return raw.withColumn("_head", head).withColumn("_length", header("Content-Length").cast("int")).select(
        header("WARC-Record-ID", r"<urn:page:(-?\d+):").cast("long").alias("page_id"),
        F.coalesce(header("WARC-Segment-Number").cast("int"), F.lit(1)).alias("segment"),
        header("WARC-Type").alias("record_type"),
        header("WARC-Refers-To", r"<urn:page:(-?\d+):").cast("long").alias("refers_to"),
        header("WARC-Payload-Digest", r"sha1:([A-Z2-7]+)").alias("payload_digest"),
        header("X-Payload-Length").cast("long").alias("payload_bytes"), body.alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Sizes and digests of responses are taken from the payload itself, fed segment by segment.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, digest, size = None, None, 0

        def finished() -> tuple:
            if record["record_type"] == "revisit":
                return tuple(record[c] for c in columns)
            return record["page_id"], size, _base32(digest), record["record_type"], None

        for batch in batches:
            done = []
            for row in range(batch.num_rows):
                if batch.column("segment")[row].as_py() == 1:
                    if record is not None:
                        done.append(finished())
                    record = {c: batch.column(c)[row].as_py() for c in columns}
                    digest, size = hashlib.sha1(), 0
                data = batch.column("payload")[row].as_buffer()
                if data is not None:
                    digest.update(data)
                    size += data.size
            if done:
                yield _record_batch(done, columns)
        if record is not None:
            yield _record_batch([finished()], columns)

    return read_segments(spark, path).mapInArrow(
        fold, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _record_batch(rows: list[tuple], columns: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types)], columns)


def archive_pages(pages: DataFrame, chunk_chars: int = CHUNK_CHARS, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` into new archives in the shared folder and return the records read back."""
    path = shared_path(pages.sparkSession, "warc")
    write_archives(pages, path, chunk_chars, min_bytes)
    return read_records(pages.sparkSession, path)


def warc_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages hold."""
    return archive_pages(read_table(spark, data_dir, "pages"))
