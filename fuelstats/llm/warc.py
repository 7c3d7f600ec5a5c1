"""Write web pages as WARC 1.1 archives (ISO 28500) and read archives back.

Each record is a separate gzip member, so it can be fetched by its offset. Tasks stream their
files to and from shared storage and hold one record in memory at a time.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    sha2,
    struct,
    timestamp_seconds,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fuelstats.errors import InputError
from fuelstats.llm.arrays import SLICE_BYTES, Batches, slice_batches
from fuelstats.llm.frames import freeing_shuffles
from fuelstats.llm.storage import open_storage, resolve_uri
from fuelstats.operators.joins import join_lookup
from fuelstats.sources import filesystem
from fuelstats.workspace import checkpoint

DEFAULT_ARCHIVE_BYTES = 1024**3

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)

# The WARC profile for revisit records whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The variant is a hash that distinguishes captures with the same page id.
_CAPTURE_KEY = ["page_id", "variant"]

_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 31
_READ_BYTES = 16 * 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = DEFAULT_ARCHIVE_BYTES,
) -> DataFrame:
    """Write pages to WARC files and return each file's URI, record count and size.

    ``pages`` must have ``page_id``, ``url``, ``captured_at`` and ``html`` columns, and ``folder``
    must be new or empty. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the smallest id is written as a response record and the others as revisit records.

    Null HTML defaults to an empty payload, a null URL to ``about:blank`` and a null timestamp to
    the Unix epoch. Whitespace and control characters in URLs are percent-encoded. Rows with a null
    id are dropped, and duplicate rows are written once. Rows that share an id but differ in URL,
    timestamp or payload are written as separate records.
    """
    spark = pages.sparkSession
    if filesystem.glob(spark, filesystem.join(folder, "*")):
        raise InputError(f"{folder} is not empty")
    fs, output_path = filesystem.resolve_hadoop_path(spark, folder)
    fs.mkdirs(output_path)
    captured_at = coalesce(
        col("captured_at").cast("timestamp"), timestamp_seconds(lit(0))
    )
    captures = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        coalesce(nullif("url", lit("")), lit("about:blank")).alias("url"),
        captured_at.alias("at"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).dropna(subset="page_id")
    captures = captures.withColumn("variant", F.hash("url", "at", "payload"))
    write = partial(
        _write_partition, uri=resolve_uri(spark, folder), archive_bytes=archive_bytes
    )
    with freeing_shuffles(spark):
        records = captures.join(
            _find_revisits(captures, min_revisit_bytes), _CAPTURE_KEY, "left"
        )
        records = records.repartition(*_CAPTURE_KEY).sortWithinPartitions(*_CAPTURE_KEY)
        return checkpoint(
            records.mapInArrow(write, "archive string, records bigint, bytes bigint")
        )


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = False
) -> DataFrame:
    """Read the response and revisit records from all ``.warc.gz`` files under ``folder``.

    The result follows ``CAPTURE_SCHEMA``, including ``payload`` only if ``with_payload`` is set.
    A response's size and digest are computed from the bytes read. A revisit has no payload and
    reports the size and digest of the payload it refers to. Ids are null for records not written by
    ``write_archives``. A corrupt file or a digest mismatch fails the job.
    """

    def read_partition(batches: Batches) -> Batches:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            buffer, buffered_bytes = [], 0
            for capture in _read_archive(uri):
                buffered_bytes += capture["length"] + len(capture["payload"] or b"")
                buffer.append(capture if with_payload else capture | {"payload": None})
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, CAPTURE_SCHEMA)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, CAPTURE_SCHEMA)

    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    files = spark.read.format("binaryFile").load(folder, **options)
    files = files.select(col("_metadata.file_path").alias("uri"))
    captures = files.mapInArrow(read_partition, from_arrow_schema(CAPTURE_SCHEMA))
    return captures if with_payload else captures.drop("payload")


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages with a duplicate payload and pair each with the ``original`` capture."""
    digest = unhex(sha2("payload", 256)).alias("digest")
    page = struct("page_id", "at", "url", "variant").alias("page")
    digests = checkpoint(
        captures.where(F.length("payload") >= min_bytes).select(digest, page)
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return (
        join_lookup(digests, originals, ["digest"], weight="copies")
        .where(col("page") != col("original"))
        .select("page.page_id", "page.variant", "original")
        .distinct()
    )


def _write_partition(batches: Batches, uri: str, archive_bytes: int) -> Batches:
    """Write a partition to WARC files, rolling over to a new file at ``archive_bytes``.

    Each file is written to a temporary path and renamed once complete. A retried task writes the
    same files, so retries are idempotent.
    """
    fs, folder = open_storage(uri)
    members = (
        zlib.compress(_serialize_record(page), 1, _GZIP_FORMAT)
        for page in _deduplicate_pages(batches)
    )
    for file_index, first_member in zip(count(), members):
        name = f"part-{TaskContext.get().partitionId():05}-{file_index:05}.warc.gz"
        temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
        records = 0
        size = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as file:
            for member in chain([first_member], members):
                records, size = records + 1, size + file.write(member)
                if size >= archive_bytes:
                    break
        fs.move(temp_path, f"{folder}/{name}")
        yield pa.record_batch(
            {"archive": [f"{uri}/{name}"], "records": [records], "bytes": [size]}
        )


def _deduplicate_pages(batches: Batches) -> Iterator[dict]:
    previous_key = None
    for page in (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    ):
        key = [page[name] for name in _CAPTURE_KEY]
        if key != previous_key:
            yield page
        previous_key = key


def _serialize_record(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    record_id, target_uri, date = _get_record_identity(page)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": target_uri,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        names = ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")
        fields |= zip(names, _get_record_identity(original), strict=True)
        fields["WARC-Profile"] = _REVISIT_PROFILE
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _get_record_identity(page: dict) -> tuple[str, str, str]:
    target_uri = re.sub(
        r"[\s\x00-\x1f\x7f<>]", lambda match: quote(match[0]), page["url"]
    )
    date = page["at"].astimezone(UTC).isoformat().replace("+00:00", "Z")
    return (
        f"<urn:page:{page['page_id']}:{page['variant'] % 2**32:08x}>",
        target_uri,
        date,
    )


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_archive(uri: str) -> Iterator[dict]:
    for offset, length, record in _read_gzip_members(uri):
        fields, body = _parse_header(record)
        size = int(fields.get("content-length", -1))
        if not record.startswith(b"WARC/") or body[size:] != _BLANK_LINE:
            raise ValueError(
                f"The gzip member at byte {offset} of {uri} is not one WARC record"
            )
        record_type = fields.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        http_headers, payload = (
            _parse_header(body[:size])
            if body.startswith(b"HTTP/")
            else ({}, body[:size])
        )
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        if record_type == "response":
            expected = digest
            digest = _compute_digest(payload)
            payload_bytes = len(payload)
            if (
                algorithm == "sha1"
                and len(expected) == len(digest)
                and expected != digest
            ):
                raise ValueError(
                    f"The payload at byte {offset} of {uri} does not match its digest"
                )
        else:
            payload = None
            payload_bytes = _extract_int(r"(\d+)", http_headers.get("content-length"))
        yield {
            "page_id": _extract_int(
                r"<urn:page:(-?\d+):.*", fields.get("warc-record-id")
            ),
            "url": fields.get("warc-target-uri", "").strip("<>"),
            "captured_at": datetime.fromisoformat(fields["warc-date"]),
            "record_type": record_type,
            "refers_to": _extract_int(
                r"<urn:page:(-?\d+):.*", fields.get("warc-refers-to")
            ),
            "payload_bytes": payload_bytes,
            "payload_digest": digest or None,
            "archive": uri,
            "offset": offset,
            "length": length,
            "payload": payload,
        }


def _read_gzip_members(uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    fs, path = open_storage(uri)
    with fs.open_input_stream(path, compression=None, buffer_size=SLICE_BYTES) as file:
        offset, buffer = 0, b""
        while buffer := buffer or file.read(_READ_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_FORMAT), [], 0
            while not decompressor.eof:
                if not (buffer := buffer or file.read(_READ_BYTES)):
                    raise ValueError(f"{uri} ends inside the record at byte {offset}")
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data
            yield offset, length, b"".join(chunks)
            offset += length


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields, keyed by lowercase name, and a body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _extract_int(pattern: str, text: str | None) -> int | None:
    match = re.fullmatch(pattern, text or "")
    return int(match[1]) if match else None
