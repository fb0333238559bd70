"""Read and write WARC 1.1 archives as DataFrames of records, on any file system that Spark supports."""

import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendboard.llm.tasks import (
    BATCH_BYTES,
    as_bytes,
    map_partitions,
    iter_key_groups,
    apply_text_udf,
)
from trendboard.storage.files import Location

RESPONSE, REVISIT = "response", "revisit"

# Header fields that have a dedicated column. All other fields go in the ``fields`` map.
COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "warc_date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(COLUMN_TO_HEADER, pa.string())
    | {
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)
PAGE_ID_FIELD = "Page-ID"

_HEADER_TO_COLUMN = {
    header.lower(): column for column, header in COLUMN_TO_HEADER.items()
}
_BLANK_LINE = b"\r\n\r\n"


def build_response_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build one response record per page (``page_id``, ``url``, ``html``), dated ``captured_at`` (default: now).

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. The field for a null ID or URL is omitted.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    columns = {
        "record_type": F.lit(RESPONSE),
        "record_id": new_record_id(
            F.col("page_id"), F.col("url"), F.xxhash64("payload"), F.lit(warc_date)
        ),
        "warc_date": F.lit(warc_date),
        "target_uri": F.col("url"),
        "content_type": F.lit("application/http; msgtype=response"),
        "payload_digest": labelled_digest(F.col("payload")),
        "fields": F.create_map(F.lit(PAGE_ID_FIELD), F.col("page_id").cast("string")),
        "http_headers": F.format_string(header_template, F.length("payload")).cast(
            "binary"
        ),
        "payload": F.col("payload"),
    }
    with_payload = pages.select(
        "page_id", "url", as_bytes(F.col("html")).alias("payload")
    )
    return with_payload.select(
        *(
            columns.get(name, F.lit(None).cast("string")).alias(name)
            for name in RECORD_SCHEMA.names
        )
    )


def write_archives(
    records: DataFrame, path: str, records_per_file: int = 50_000, gzip_level: int = 1
) -> None:
    """Write ``*.warc.gz`` files, one gzip member per record, to a directory that must not already exist.

    ``Content-Length`` and ``WARC-Block-Digest`` are recomputed, null fields are omitted, and line breaks in values
    are percent-encoded. Writes go through Spark's text sink, so a failed task leaves no partial file. The sink
    appends a separator to each row, so the trailing zero byte of each record's gzip data is used as the separator.
    """

    def compress(serialized: list[bytes]) -> pa.Array:
        gzip_members = (
            zlib.compress(record, gzip_level, wbits=31) for record in serialized
        )
        zero_terminated = (
            member + zlib.compress(b"", wbits=31) if member[-1] else member
            for member in gzip_members
        )
        return pa.array([member[:-1] for member in zero_terminated], pa.binary())

    block = F.concat(as_bytes(F.col("http_headers")), as_bytes(F.col("payload")))
    blocks = records.select(*COLUMN_TO_HEADER, "fields", block.alias("block"))
    serialized = F.concat(
        _format_header(F.col("block")).cast("binary"), "block", F.lit(_BLANK_LINE)
    )
    gzip_members = blocks.select(
        apply_text_udf(compress, serialized, "binary").cast("string")
    )
    gzip_members.write.options(
        maxRecordsPerFile=records_per_file, lineSep="\0", compression="none"
    ).text(str(path))
    output_dir = Location(records.sparkSession, path)
    for name in output_dir.names("part-*.txt"):
        output_dir.rename_entry(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``*.warc.gz`` and ``*.warc`` files at ``path``. A corrupt or truncated record fails the job.

    Compressed files are streamed and can be any size. Uncompressed files are read whole and are limited to 2 GB.
    """
    archive_id = F.xxhash64("_metadata.file_path").alias("archive")
    lines = (
        spark.read.options(pathGlobFilter="*.warc.gz", lineSep="\n")
        .format("text")
        .load(str(path))
    )
    files = (
        spark.read.options(pathGlobFilter="*.warc").format("binaryFile").load(str(path))
    )
    chunks = lines.select(
        archive_id,
        F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("content"),
    )
    return map_partitions(
        chunks.union(files.select(archive_id, "content")),
        _parse_archives,
        from_arrow_schema(RECORD_SCHEMA),
    )


def labelled_digest(data: Column) -> Column:
    """Return the digest in WARC header format: ``sha1:`` followed by the Base32-encoded SHA-1 of the data."""

    def hex_to_base32(hex_digest: Column) -> Column:
        digits = (
            F.lpad(F.conv(F.substring(hex_digest, offset + 1, 10), 16, 32), 8, "0")
            for offset in range(0, 40, 10)
        )
        return F.translate(
            F.concat(*digits),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return F.concat(
        F.lit("sha1:"), F.transform(F.array(F.sha1(data)), hex_to_base32)[0]
    )


def new_record_id(*key_columns: Column) -> Column:
    """Generate a deterministic, name-based UUID so that record IDs are stable across task retries."""
    hex_digest = F.md5(
        F.to_json(F.array(*(column.cast("string") for column in key_columns)))
    )
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(block: Column) -> Column:
    def format_line(name: Column, value: Column) -> Column:
        escaped = F.replace(
            F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )
        return F.concat(name, F.lit(": "), escaped, F.lit("\r\n"))

    column_fields = {
        header: F.col(column) for column, header in COLUMN_TO_HEADER.items()
    }
    computed_fields = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = (
        format_line(F.lit(name), value)
        for name, value in (column_fields | computed_fields).items()
    )
    extra_lines = F.transform(
        F.map_entries("fields"), lambda entry: format_line(entry["key"], entry["value"])
    )
    return F.concat_ws("", F.lit("WARC/1.1\r\n"), *lines, extra_lines, F.lit("\r\n"))


class _ChunkStream(io.RawIOBase):
    """A read-only file-like object backed by an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks, self._current = chunks, io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not (n_read := self._current.readinto(buffer)):
            if (chunk := next(self._chunks, None)) is None:
                break
            self._current = io.BytesIO(chunk)
        return n_read


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for _, archive_batches in iter_key_groups(batches, "archive"):
        chunks = (
            b"".join(batch["content"].to_numpy(zero_copy_only=False))
            for batch in archive_batches
        )
        stream = io.BufferedReader(_ChunkStream(chunks), 1 << 16)
        while record := _read_record(stream):
            records.append(record)
            n_bytes += len(record["payload"]) + 1024
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _read_record(stream: io.BufferedReader) -> dict | None:
    version = next((line for line in stream if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"expected the start of a WARC record, found {version[:40]!r}")
    record, fields, content_length = {}, {}, None
    for name, value in _read_header_fields(stream):
        if column := _HEADER_TO_COLUMN.get(name.lower()):
            record[column] = value
        elif name.lower() == "content-length":
            content_length = int(value)
        elif name.lower() != "warc-block-digest":
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    block = stream.read(max(content_length or 0, 0))
    if len(block) != content_length or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError(
            f"the WARC record {record.get('record_id')} does not have its stated length"
        )

    payload_start = (
        _end_of_http_headers(block)
        if record.get("content_type", "").startswith("application/http")
        else 0
    )
    return record | {
        "fields": fields,
        "http_headers": block[:payload_start],
        "payload": block[payload_start:],
    }


def _read_header_fields(stream: io.BufferedReader) -> list[tuple[str, str]]:
    """Read (name, value) pairs up to the next blank line. An indented line continues the previous field."""
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields.append((name, value.strip(" \t")))
    return fields


def _end_of_http_headers(block: bytes) -> int:
    stream = io.BytesIO(block)
    while stream.readline().strip():
        pass
    return stream.tell()
