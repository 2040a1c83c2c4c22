"""WARC 1.1 archives stored as seekable Zstandard bundles.

Records are grouped into frames, which compress better than single records and can be decompressed
independently. An archive is a directory of bundles plus an index that maps each record ID to its
bundle, frame and offset within the frame. Reading one record requires only the bundle's seek table
and one frame.

Each task attempt writes uniquely named bundles, and Spark commits the index rows of only one
attempt. The index is thus the source of truth, and a lost executor leaves at most orphaned files.
"""

import base64
import hashlib
import re
import time
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.files import Folder
from loadbay.llm.seekable import DamagedArchiveError, FrameReader, FrameWriter
from loadbay.operators.lookup import lookup
from loadbay.operators.sizing import shuffle_partitions
from loadbay.scratch import materialize, temporary_work

# The WARC profile for a revisit record whose payload is identical to that of another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"

Frame = list[tuple[str, bytes]]


def write_archive(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    *,
    revisit_from_bytes: int = 0,
    frame_bytes: int = 256 * 1024,
    bundle_bytes: int = 1024**3,
    level: int = 3,
) -> None:
    """Write one record per row of ``pages`` to a new archive on storage shared by all executors.

    Payloads are deduplicated: the first page with a given payload becomes a response record, and
    the rest become revisit records that refer to it and have no payload. Duplicate rows are all
    written. A null payload defaults to empty, a null url defaults to about:blank, and a null
    record_id is derived from the url and payload. Whitespace and control characters in url and
    record_id are percent-encoded. Other columns are ignored.

    Args:
        pages: record_id (a URI), url, payload (binary) and precedence. Pages are ranked by
            ascending precedence, nulls last, with ties broken by the lowest record_id.
        captured_at: Capture timestamp of the records. A naive datetime is treated as UTC.
        revisit_from_bytes: Minimum payload size to deduplicate. Smaller ones are always stored.
        frame_bytes: A frame is closed once it reaches this size. Records are never split.
        bundle_bytes: A bundle is closed once it reaches this compressed size.
        level: Zstandard compression level.
    """
    spark = pages.sparkSession
    bundle_dir_uri = _bundle_dir_uri(spark, location)
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    payload_hash = sha2(payload, 256)
    derived_id = concat(
        lit("urn:sha256:"), sha2(concat_ws(" ", "url", payload_hash), 256)
    )
    pages = pages.select(
        coalesce("record_id", derived_id).alias("record_id"),
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
        unhex(payload_hash).alias("content"),
        "precedence",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warc_date = time.strftime("%Y-%m-%dT%H:%M:%SZ", captured_at.utctimetuple())
        records = ((row[0], _format_record(*row, warc_date)) for row in _rows(batches))
        return _write_bundles(
            _group_into_frames(records, frame_bytes),
            bundle_dir_uri,
            bundle_bytes,
            level,
        )

    original_id = F.min(struct(isnull("precedence"), "precedence", "record_id"))[
        "record_id"
    ]
    originals = (
        pages.where(F.length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(original_id.alias("original"), count("*").alias("copies"))
    )
    with temporary_work(spark):
        joined = lookup(pages, materialize(originals.where("copies > 1")), ["content"])
        records = joined.select(
            "record_id", "url", "payload", nullif("original", "record_id")
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{location}/index")


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index: record_id, bundle, frame, and offset and length in the decompressed frame."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{location}/index"
    )


def read_archive(
    spark: SparkSession,
    location: str,
    record_ids: DataFrame | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Read all records, or only those in ``record_ids`` (record_id), and verify their digests.

    Only frames that contain a requested record are read.

    Returns:
        record_id, record_type, url, refers_to, payload_bytes, payload_digest (base32 SHA-1) and
        payload. For a revisit record, the size and digest describe the referenced payload, and
        payload is null. If ``payloads`` is False, payload is null for all records.
    """
    bundle_dir_uri = _bundle_dir_uri(spark, location)
    index = read_index(spark, location)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, bundle_dir = FileSystem.from_uri(bundle_dir_uri)
        for bundle, bundle_entries in groupby(_rows(batches), itemgetter(0)):
            with file_system.open_input_file(f"{bundle_dir}/{bundle}") as file:
                reader = FrameReader(file)
                for frame_number, frame_entries in groupby(
                    bundle_entries, itemgetter(1)
                ):
                    content = reader.read(frame_number)
                    records = [
                        _parse_record(content[offset : offset + length], payloads)
                        for *_, offset, length in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return (
        index.select("bundle", "frame", "offset", "length")
        .repartition(shuffle_partitions(index), "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def _bundle_dir_uri(spark: SparkSession, location: str) -> str:
    """Return the URI of an archive's bundle directory, with an Arrow-compatible scheme."""
    folder = Folder(spark, location)
    uri = (
        folder.file_system.makeQualified(folder.hadoop_path("bundles"))
        .toUri()
        .toASCIIString()
    )
    return re.sub("^s3[an]:", "s3:", uri)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _group_into_frames(
    records: Iterable[tuple[str, bytes]], frame_bytes: int
) -> Iterator[Frame]:
    frame, size = [], 0
    for record_id, record in records:
        frame.append((record_id, record))
        size += len(record)
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundles(
    frames: Iterator[Frame], uri: str, bundle_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Write frames to bundles, rolling over at ``bundle_bytes``, and yield their index rows."""
    file_system, bundle_dir = FileSystem.from_uri(uri)
    for first_frame in frames:
        file_system.create_dir(bundle_dir)
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with file_system.open_output_stream(
            f"{bundle_dir}/{bundle}", compression=None
        ) as stream:
            writer = FrameWriter(stream, level)
            for frame in chain([first_frame], frames):
                frame_number = writer.add(b"".join(record for _, record in frame))
                index_entries, offset = [], 0
                for record_id, record in frame:
                    index_entries.append(
                        (record_id, bundle, frame_number, offset, len(record))
                    )
                    offset += len(record)
                yield pa.record_batch(list(zip(*index_entries)), schema=INDEX_SCHEMA)
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()


def _format_record(
    record_id: str, url: str, payload: bytes, refers_to: str | None, warc_date: str
) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_escape_uri(record_id)}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_escape_uri(refers_to)}>",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes, include_payload: bool) -> dict:
    fields, body = _parse_header(record)
    http_headers, payload = _parse_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise DamagedArchiveError(
            f"{fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "record_id": fields["WARC-Record-ID"][1:-1],
        "record_type": fields["WARC-Type"],
        "url": fields["WARC-Target-URI"],
        "refers_to": None if is_response else fields["WARC-Refers-To"][1:-1],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response and include_payload else None,
    }


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _escape_uri(uri: str) -> str:
    return re.sub(r"[\x00-\x20\x7f<>]", lambda match: quote(match[0]), uri)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
