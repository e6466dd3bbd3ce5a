"""Web archives in WARC form: write page records, read them back, and store repeats as revisits.

Archives are written by Spark's text writer, one record per row with ``\\r\\n\\r\\n`` after each,
and are gzip-compressed as whole files.  They are read as binary files, so both ways work on any
file system Spark reaches.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import run_folder

# Records in one archive file: a file is read as a whole, so this bounds a reader's memory.
RECORDS_PER_FILE = 5000
# Payload bytes a reader gathers before it hands records on.
BATCH_BYTES = 4_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Spark's conv() writes base 32 with 0-9A-V; WARC digests use the alphabet of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_SCHEMA = ("record_id string, page_id long, record_type string, url string, "
                 "payload_digest string, payload_bytes long, refers_to_record string, "
                 "refers_to long, payload string")


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32: five hex digits make four base-32 digits."""
    hexed = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), _CONV_DIGITS, _BASE32_DIGITS)


def _header(name: str, value: Column) -> Column:
    """One header line; nothing for a null value.  Line breaks inside a value are escaped."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")),
                     F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archive(records: DataFrame, path: str) -> None:
    """Write rows of the form of ``RECORD_SCHEMA`` as WARC records.

    Revisit records get no payload, but keep the digest and length of the original one.
    """
    revisit = F.col("record_type") == "revisit"
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce("payload", F.lit("")))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _header("WARC-Date", F.lit(now)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _header("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _header("WARC-Refers-To", F.concat(F.lit("<"), "refers_to_record", F.lit(">"))),
        _header("Refers-To-Page", F.col("refers_to")),
        _header("Page-ID", F.col("page_id")),
        _header("Payload-Length", F.col("payload_bytes")),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.octet_length(body)),
        F.lit("\r\n"), body)
    (records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers["content-length"])
        payload = stream.read(length)
        if len(payload) != length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, payload


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of an archive folder; without ``payloads`` that column is null."""
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    whole = {"page_id", "payload_bytes", "refers_to"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(value: str | None) -> int | None:
            return int(value) if value is not None else None

        def flush(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if n in whole else pa.string())
                 for n, c in zip(names, columns)], names=names)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                stream = io.BufferedReader(gzip.GzipFile(
                    fileobj=io.BytesIO(memoryview(content.as_buffer()))), 1 << 16)
                for h, payload in _parse(stream):
                    rows.append((
                        h["warc-record-id"].strip("<>"), number(h.get("page-id")),
                        h["warc-type"], h.get("warc-target-uri"),
                        h["warc-payload-digest"].removeprefix("sha1:"),
                        number(h.get("payload-length")),
                        h["warc-refers-to"].strip("<>") if "warc-refers-to" in h else None,
                        number(h.get("refers-to-page")),
                        payload.decode("utf-8") if payloads else None))
                    size += len(payload) if payloads else 100
                    if size > BATCH_BYTES:
                        yield flush(rows)
                        rows, size = [], 0
                if rows:
                    yield flush(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, RECORD_SCHEMA)


def page_records(pages: DataFrame) -> DataFrame:
    """One response record per row of ``pages`` (page_id, url, html); a null page is empty.

    Record ids are random: the archive written from these rows fixes them.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    return pages.select(
        F.concat(F.lit("urn:uuid:"), F.expr("uuid()")).alias("record_id"),
        F.col("page_id").cast("long").alias("page_id"), F.lit("response").alias("record_type"),
        F.col("url").alias("url"), sha1_base32(payload.cast("binary")).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.lit(None).cast("string").alias("refers_to_record"),
        F.lit(None).cast("long").alias("refers_to"), payload.alias("payload"))


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The records that repeat another one's payload, as revisits of it.

    Only headers are shuffled, by payload digest.  Of the records with equal payloads of at
    least ``min_bytes`` bytes, the one with the largest page id (then record id) is the
    original; a null page id counts as the smallest.  The originals are written out before the
    join, so that Spark can split the records of a very frequent payload over many tasks.
    """
    long_enough = headers.where(F.col("payload_bytes") >= min_bytes)
    originals = (long_enough.groupBy("payload_digest")
                 .agg(F.max(F.struct("page_id", "record_id")).alias("original"),
                      F.count("*").alias("copies"))
                 .where("copies > 1").select("payload_digest", "original").checkpoint())
    return (long_enough.join(originals, "payload_digest")
            .where(F.col("record_id") != F.col("original.record_id"))
            .select("record_id", "page_id", F.lit("revisit").alias("record_type"), "url",
                    "payload_digest", "payload_bytes",
                    F.col("original.record_id").alias("refers_to_record"),
                    F.col("original.page_id").alias("refers_to"),
                    F.lit(None).cast("string").alias("payload")))


def deduplicate_archive(spark: SparkSession, source: str, target: str, min_bytes: int = 0) -> None:
    """Copy an archive of responses, with repeated payloads replaced by revisit records."""
    revisits = resolve_revisits(read_archive(spark, source, payloads=False), min_bytes).checkpoint()
    kept = read_archive(spark, source).join(revisits.select("record_id"), "record_id", "left_anti")
    write_archive(kept.unionByName(revisits), target)


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, store repeated payloads as revisits, and list the final records."""
    full, compact = (f"{run_folder(spark, 'warc')}/{name}" for name in ("full", "compact"))
    write_archive(page_records(spark.read.parquet(f"{folder}/pages.parquet")), full)
    deduplicate_archive(spark, full, compact)
    return read_archive(spark, compact, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
