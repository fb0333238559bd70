"""Tests for writing, deduplicating and reading WARC archives. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from trendboard.llm.queries import archived_pages
from trendboard.llm.revisits import (
    IDENTICAL_PAYLOAD_PROFILE,
    deduplicate_archives,
    resolve_revisits,
)
from trendboard.llm.warc import build_response_records, read_archives, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0\n\r"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_and_validate_records(archive_dir: Path) -> list[tuple[dict, bytes]]:
    """Return each record's header fields and block, asserting it is one gzip member with a valid length and digest."""
    records = []
    for file in archive_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            remaining = decompressor.unused_data
            if header:
                version, *lines = header.decode().split("\r\n")
                fields = dict(line.split(": ", 1) for line in lines)
                block = body[:-4]
                assert (version, body[-4:], fields["Content-Length"]) == (
                    "WARC/1.1",
                    b"\r\n\r\n",
                    str(len(block)),
                )
                assert fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
                records.append((fields, block))
    return records


def build_external_record(
    record_type: str, name: str, date: str, block: bytes, extra_headers: str = ""
) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{name}>\r\nWARC-Date: {date}T00:00:00Z\r\n"
        f"WARC-Target-URI: {name}\r\nContent-Type: application/http\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_deduplication_keeps_payload_on_highest_page_id(
    spark, tmp_path, small_partitions
):
    rows = [(i, f"http://a.test/{i}", "<p>same</p>") for i in range(-5, 300)]
    rows += [
        (400, None, None),
        (401, "x\r\nWARC-Type: no", ""),
        (402, "", WARC_LIKE_PAYLOAD),
        (None, "x", ""),
    ]
    rows += [(403, "x", "twice")] * 2
    with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        original_id = {"<p>same</p>": 299, "": 401}.get(html or "", page_id)
        payload = (html or "").encode()
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return page_id, len(payload), digest(payload), *type_and_reference

    result_df = archived_pages(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        result_df, [build_expected_row(page_id, html) for page_id, _, html in rows]
    )

    records = read_and_validate_records(tmp_path / "out")
    fields_by_id = {fields["WARC-Record-ID"]: fields for fields, _ in records}
    assert len(records) == len(rows) == len(fields_by_id) + 1
    for fields, block in records:
        if fields["WARC-Type"] == "revisit":
            original = fields_by_id[fields["WARC-Refers-To"]]
            assert fields["WARC-Payload-Digest"] == original["WARC-Payload-Digest"]
            assert fields["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]
            assert fields[
                "WARC-Profile"
            ] == IDENTICAL_PAYLOAD_PROFILE and block.endswith(b"\r\n\r\n")


def test_records_round_trip_even_when_larger_than_16_mb(spark, tmp_path):
    rows = [
        (1, "http://a.test/é", WARC_LIKE_PAYLOAD),
        (2, "b", "x" * (1 << 24)),
        (3, "c", ""),
    ]
    records = build_response_records(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1),
        datetime(2020, 3, 1, tzinfo=UTC),
    )
    write_archives(records, str(tmp_path / "out"), records_per_file=2)
    assert (
        len(read_and_validate_records(tmp_path / "out")) == 3
        and len(list(tmp_path.glob("out/*.warc.gz"))) == 2
    )
    assert_same_rows(read_archives(spark, str(tmp_path / "out")), records)


def test_deduplicating_external_archives_keeps_earliest_capture_without_data_loss(
    spark, tmp_path
):
    http_header = b"HTTP/1.1 200 OK\n\n"
    image = bytes(range(256))
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(
        build_external_record(
            "response",
            "late",
            "2021-01-01",
            http_header + image,
            "Note: one\r\n two\r\nNote: three\r\n",
        )
        + build_external_record("request", "asked", "2021-01-01", http_header + image)
        + build_external_record("response", "tiny", "2021-01-01", http_header + b"ok")
    )
    records_to_compress = [
        build_external_record("response", "early", "2020-01-01", http_header + image),
        build_external_record(
            "revisit",
            "again",
            "2022-01-01",
            http_header,
            f"WARC-Payload-Digest: sha1:{digest(image)}\r\n",
        ),
        build_external_record(
            "response", "tiny too", "2020-01-01", http_header + b"ok"
        ),
    ]
    (tmp_path / "in/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records_to_compress))
    )
    deduplicate_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), min_payload_bytes=3
    )

    resolved_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "out")), "payload"
    )
    assert collect_sorted_rows(
        resolved_df,
        "target_uri",
        "record_type",
        "refers_to",
        "payload",
        "original.payload",
        "fields",
    ) == [
        ("again", "revisit", "<early>", b"", image, {}),
        ("asked", "request", None, image, None, {}),
        ("early", "response", None, image, None, {}),
        ("late", "revisit", "<early>", b"", image, {"Note": "one two, three"}),
        ("tiny too", "response", None, b"ok", None, {}),
        ("tiny", "response", None, b"ok", None, {}),
    ]


def test_truncated_archive_fails_the_job(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        build_external_record("response", "x", "2020-01-01", b"0123456789")[:-7]
    )
    with pytest.raises(Exception, match="stated length"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archived_pages(spark, str(tmp_path)).collect() == []
