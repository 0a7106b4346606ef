"""A content-addressed web archive.

Two tables hold it: ``payloads`` has each distinct payload once under its
SHA-256, ``records`` the exact header of every WARC record with the address of its
payload. Joining both gives the original records, which are exchanged as WARC
files.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

LINE = "\r\n"
RECORDS_PER_FILE = 4000
BATCH_BYTES = 1 << 24
_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: ten hex digits are eight of its characters."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _HEX32, _BASE32)


def _field(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def record_headers(pages: DataFrame, date: str) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``sha1``, ``payload_bytes`` and ``response_id``,
    null for the response itself) with ``header``: all of the record up to the payload."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
        _field("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit(LINE),
    )
    revisit = F.col("revisit")
    stored_bytes = F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    header = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("response_id")))),
        _field(
            "WARC-Profile",
            F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", stored_bytes.cast("string")),
        F.lit(LINE),
        http,
    )
    return pages.withColumn("header", header)


def write_archive(pages: DataFrame, folder: str, date: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below
    ``folder``, a new folder.

    Of equal payloads the one with the largest page id is the response, and the
    others revisit it; a null payload is empty. A repeated row revisits its own
    page, a null id is below all others and leaves its field out, and a null url
    likewise. Other columns are not archived.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    bodies = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.unhex(F.sha2("payload", 256)))
    # Each task passes a payload on once, however many of its pages share it.
    payloads = bodies.groupBy("address").agg(F.first("payload").alias("payload"))
    payloads.write.option("compression", "zstd").parquet(f"{folder}/payloads")
    rows = stored(
        bodies.select(
            "page_id",
            "url",
            "address",
            base32_sha1(F.col("payload")).alias("sha1"),
            F.octet_length("payload").alias("payload_bytes"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    response = rows.groupBy("address").agg(F.max(F.struct("page_id", "row")).alias("response"))
    linked = rows.join(response, "address").select(
        *rows.columns, (F.col("row") != F.col("response.row")).alias("revisit"), F.col("response.page_id").alias("response_id")
    )
    record_headers(linked, date).select("address", "revisit", "header").write.option("compression", "zstd").parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's records: ``header`` and ``payload``, null for revisits. A
    payload that no longer has its digest stops the read."""
    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("address")
    checked = F.when(intact, F.col("payload")).otherwise(F.raise_error(F.lit("a payload does not match its address")))
    records = spark.read.parquet(f"{folder}/records")
    responses = records.where("not revisit").join(payloads.select("address", checked.alias("payload")), "address", "left")
    revisits = records.where("revisit").withColumn("payload", F.lit(None).cast("binary"))
    return responses.select("header", "payload").unionByName(revisits.select("header", "payload"))


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files into ``folder``. Two line ends close a
    record, so Spark's text writer can put them between its rows."""
    body = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    lines = records.select(F.concat("header", body).alias("value"))
    lines.write.options(lineSep=LINE * 2, compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(folder)


def _records(file: BinaryIO) -> Iterator[tuple[str, bytes]]:
    """Header and payload of each record of a WARC file. Only the stated length tells
    where a record ends, as payloads may hold anything."""
    end = LINE.encode()
    while line := file.readline():
        fields = [line]
        while (line := file.readline()) not in (end, b""):
            fields.append(line)
        head = b"".join([*fields, line])
        size = re.search(rb"(?i)\r\ncontent-length: *(\d+)\r\n", head)
        block = file.read(int(size[1])) if size else b""
        if not size or len(block) < int(size[1]) or file.read(2 * len(end)) != 2 * end:
            raise ValueError(f"a WARC record is broken off: {head[:200]!r}")
        http, between, payload = block.partition(2 * end)
        yield (head + http + between).decode(), payload


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(headers, "string"), pa.array(payloads, "binary")], ["header", "payload"])

    for batch in batches:
        for content in batch.column(0):
            headers: list[str] = []
            payloads: list[bytes | None] = []
            waiting = 0
            with gzip.open(pa.BufferReader(content.as_buffer())) as file:
                for header, payload in _records(file):
                    headers.append(header)
                    payloads.append(None if f"{LINE}WARC-Type: revisit{LINE}" in header else payload)
                    waiting += len(header) + len(payload)
                    if waiting > BATCH_BYTES:
                        yield rows()
                        headers, payloads, waiting = [], [], 0
            yield rows()


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the gzipped WARC files in ``folder``: ``header`` and ``payload``,
    null for revisits. A file is held packed by one task and unpacked record by record."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_read_files, "header string, payload binary")


def record_report(records: DataFrame) -> DataFrame:
    """Per record: ``page_id``, size and digest of the payload, ``record_type``,
    ``refers_to`` and ``intact``.

    Both figures are measured on the stored payload. A revisit has that of the response
    it refers to, and nulls if there is none. ``intact`` tells whether the payload still
    has the digest that the record's own header states."""

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))

    def page(name: str) -> Column:
        return F.regexp_extract(field(name), "<urn:page:(.*)>", 1).cast("long")

    seen = stored(
        records.select(
            page("WARC-Record-ID").alias("page_id"),
            field("WARC-Type").alias("record_type"),
            page("WARC-Refers-To").alias("refers_to"),
            F.substring(field("WARC-Payload-Digest"), 6, 32).alias("stated"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_digest"),
        )
    )
    responses = seen.where("record_type = 'response'")
    measured = responses.groupBy(F.col("page_id").alias("response_id"), F.col("stated").alias("response_digest")).agg(
        F.first("payload_bytes").alias("payload_bytes"), F.first("payload_digest").alias("payload_digest")
    )
    shared = F.col("refers_to").eqNullSafe(F.col("response_id")) & (F.col("stated") == F.col("response_digest"))
    revisits = seen.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(measured, shared, "left")
    return responses.unionByName(revisits.select(*responses.columns)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        F.coalesce(F.col("payload_digest") == F.col("stated"), F.lit(False)).alias("intact"),
    )
