"""Writing pages to WARC archives and reading archives sequentially.

Each record is one gzip member, so a reader can start at any record.  The reader
inflates a member piece by piece, takes the record's block by its content length
and compares the payload with its digest.

Equal payloads are stored once: the page with the smallest id holds the response,
and the others are revisit records that point to it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import scratch_path
from basketry.sources.tables import read_table

# Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 100
# An archive ends with the record that takes it to this size.  It is written as one
# value and read by one task, which holds its compressed bytes.
ARCHIVE_BYTES = 1 << 25
PIECE = 1 << 16
BATCH_BYTES = 1 << 24

PAGE_URN = "urn:page:"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, verified boolean, payload binary"
)


class ArchiveError(ValueError):
    """An archive that ends within a record or doesn't follow the format."""


def record_bytes(fields: dict[str, str], http: bytes, payload: bytes) -> bytes:
    """One WARC record as a gzip member."""
    block = http + payload
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    raw = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    squeeze = zlib.compressobj(wbits=31)
    return squeeze.compress(raw) + squeeze.flush()


def _page_record(page: dict, date: str) -> bytes:
    revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["url"]:
        fields["WARC-Target-URI"] = quote(page["url"], safe="%/:?#[]@!$&'()*+,;=~")
    if revisit:
        fields["WARC-Refers-To"] = f"<{PAGE_URN}{page['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return record_bytes(fields, http.encode(), b"" if revisit else payload)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one WARC record for each row of ``page_id, url, html`` into a new folder.

    Null html is an empty payload.  Of equal payloads of at least 100 bytes the
    smallest ``page_id`` is stored; rows that repeat that id are stored too.
    Other columns are ignored.

    The text writer is Spark's only one for free-form files, and it ends every
    row with a separator.  A gzip member ends with the high byte of its length,
    zero below 16 MiB, so that byte of an archive's last member serves as the
    separator; an empty member is put after a longer record.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha2(html, 256).alias("digest")
    )
    stored = (
        pages.filter(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy(F.sha2("html", 256).alias("digest"))
        .agg(F.min(F.col("page_id").cast("long")).alias("stored"), F.count("*").alias("n"))
        .filter("n > 1").drop("n")
    )
    rows = rows.join(stored, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(F.col("page_id").eqNullSafe(F.col("stored")), None).otherwise(F.col("stored")).alias("refers_to"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = zlib.compress(b"", wbits=31)
        archive = bytearray()

        def closed() -> pa.RecordBatch:
            whole = bytes(archive if archive[-1] == 0 else archive + nothing)
            archive.clear()
            return pa.RecordBatch.from_arrays([pa.array([whole[:-1]], pa.binary())], ["archive"])

        for batch in batches:
            for i in range(batch.num_rows):
                archive += _page_record({c: batch.column(c)[i].as_py() for c in batch.schema.names}, date)
                if len(archive) >= ARCHIVE_BYTES:
                    yield closed()
        if archive:
            yield closed()

    (
        rows.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
        .write.option("encoding", "ISO-8859-1").option("lineSep", "\0")
        .option("maxRecordsPerFile", 1).text(folder)
    )


def inflate(data: memoryview) -> Iterator[Iterator[bytes]]:
    """For each gzip member, its contents piece by piece; the caller takes all of them."""
    at = 0

    def member() -> Iterator[bytes]:
        nonlocal at
        stream = zlib.decompressobj(wbits=31)
        rest = b""
        while not stream.eof:
            if not rest:
                rest = bytes(data[at:at + PIECE])
                at += len(rest)
                if not rest:
                    raise ArchiveError("the archive ends within a record")
            piece = stream.decompress(rest, PIECE)
            rest = stream.unconsumed_tail
            if piece:
                yield piece
        at -= len(stream.unused_data)

    while at < len(data):
        yield member()


def read_records(data: memoryview) -> Iterator[dict]:
    """The records of one archive, in order; an empty member is passed over."""
    for pieces in inflate(data):
        text = bytearray()
        while (end := text.find(b"\r\n\r\n")) < 0:
            piece = next(pieces, None)
            if piece is None:
                break
            text += piece
        if not text:
            continue
        if end < 0 or not text.startswith(b"WARC/"):
            raise ArchiveError("a record has no WARC header")
        lines = text[:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        block = text[end + 4:]
        for piece in pieces:
            block += piece
        if bytes(block[length:]) != b"\r\n\r\n":
            raise ArchiveError("a record's block doesn't have its content length")
        del block[length:]
        yield _parsed(fields, block)


def _parsed(fields: dict[str, str], block: bytearray) -> dict:
    kind, payload, size = fields.get("warc-type"), bytes(block), len(block)
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
        size = int(stated[1]) if stated and kind == "revisit" else len(payload)
    method, _, digest = fields.get("warc-payload-digest", "").partition(":")
    verified = None
    if method == "sha256" and kind != "revisit":
        verified = hashlib.sha256(payload).hexdigest() == digest
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
        "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": digest or None, "payload_bytes": size, "verified": verified, "payload": payload,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder.

    ``payload_bytes`` is the size of the full payload, also for a revisit, which
    holds none.  ``verified`` tells whether a stored payload has its SHA-256
    digest, and is null where there is nothing to compare.  A damaged archive
    raises ``ArchiveError``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.bool_(), pa.binary()]

        def packed(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([row[name] for row in rows], kind) for name, kind in zip(names, kinds)], names
            )

        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in read_records(memoryview(content.as_buffer())):
                    rows.append(record)
                    size += len(record["payload"]) + 500
                    if size > BATCH_BYTES:
                        yield packed(rows)
                        rows, size = [], 0
                yield packed(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages of a data folder to archives in the shared scratch folder and read these back."""
    folder = scratch_path(spark, f"archives-{uuid.uuid4()}")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder)
    damaged = F.raise_error(F.concat(F.lit("payload without its digest: "), "record_id"))
    page = {c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long") for c in ("record_id", "refers_to")}
    return records.select(
        page["record_id"].alias("page_id"), "payload_bytes",
        F.when(F.coalesce("verified", F.lit(True)), F.col("payload_digest")).otherwise(damaged).alias("payload_digest"),
        "record_type", page["refers_to"].alias("refers_to"),
    )
