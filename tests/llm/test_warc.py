"""Round-trip tests for WARC files. All pages and records are synthetic."""

import gzip
import io
import zlib
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from wardlens.llm.results_sql import ARCHIVED_PAGES
from wardlens.llm.tables import PAGES
from wardlens.llm.warc import (
    archived_pages,
    read_archives,
    resolve_revisits,
    run_archive_deduplication,
    write_archives,
)
from wardlens.llm.warc_format import read_records

# This payload and the first URL deliberately mimic WARC record syntax.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
ROWS = [
    (7, "http://a.test/\r\nWARC-Type: request", WARC_LIKE_PAYLOAD),
    (3, None, WARC_LIKE_PAYLOAD),
    (None, "http://c.test/", WARC_LIKE_PAYLOAD),
    (9, "http://d.test/", WARC_LIKE_PAYLOAD),
    (9, "http://d.test/", WARC_LIKE_PAYLOAD),
    (10, "http://e.test/", "x" * 99),
    (11, "http://e.test/", "x" * 99),
    (12, "http://f.test/", "é" * 50),
    (13, "http://f.test/", "é" * 50),
    (14, "", None),
    (15, "http://g.test/", ""),
    (16, "http://h.test/", "long " * 2_000_000),
]
ORIGINAL_ID_BY_DUPLICATE = {7: 3, None: 3, 9: 3, 13: 12}


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGES.schema).coalesce(3)


def read_gzip_members(path):
    data = path.read_bytes()
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def make_third_party_record(record_type, record_id, payload=b"", digest="sha1:MADEUP"):
    """Build a third-party crawler's WARC record with a fake digest and a folded header field."""
    block = b"HTTP/1.0 200 OK\r\nServer: other\r\n\r\n" + payload
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
        f"WARC-Date: 202{record_id}-01-01T00:00:00Z\r\nWARC-Target-URI: http://o.test/{record_id}\r\n"
        f"WARC-Payload-Digest: {digest}\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_archived_pages_match_sql(spark, landed):
    assert_matches_sql(archived_pages(spark, landed), ARCHIVED_PAGES, landed)


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, either_size):
    output_dir = str(tmp_path / "odd 100% name")
    output = write_archives(
        with_conflicting_columns(create_pages_df(spark, ROWS)), output_dir
    )
    records_df = resolve_revisits(read_archives(spark, output.folder))
    expected = [
        (
            page_id,
            (html or "").encode(),
            page_id in ORIGINAL_ID_BY_DUPLICATE,
            ORIGINAL_ID_BY_DUPLICATE.get(page_id),
        )
        for page_id, _, html in ROWS
    ]
    actual_df = records_df.selectExpr(
        "page_id", "payload", "record_type = 'revisit'", "refers_to"
    )
    assert_same_rows(actual_df, expected)
    assert output.read_summary().items() >= {"records": 12, "revisits": 5}.items()


def test_each_record_is_a_gzip_member_and_revisits_reference_their_response(
    spark, tmp_path
):
    rows = [
        (page_id, f"http://{page_id}.test/", WARC_LIKE_PAYLOAD)
        for page_id in range(300)
    ]
    crawl_date = datetime(2025, 3, 1, tzinfo=timezone.utc)
    output = write_archives(create_pages_df(spark, rows), str(tmp_path), crawl_date)
    records_by_type = {}
    for archive in Path(output.folder).glob("*.warc.gz"):
        for member in read_gzip_members(archive):
            ((headers, block),) = read_records(io.BytesIO(member))
            records_by_type.setdefault(headers["warc-type"], []).append(
                (headers, block)
            )

    ((response_headers, block),) = records_by_type["response"]
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        WARC_LIKE_PAYLOAD.encode()
    )
    assert (
        len({headers["warc-record-id"] for headers, _ in records_by_type["revisit"]})
        == 299
    )
    for headers, block in records_by_type["revisit"]:
        assert headers["warc-refers-to"] == response_headers["warc-record-id"]
        assert headers["warc-refers-to-target-uri"] == "http://0.test/"
        assert headers["warc-refers-to-date"] == "2025-03-01T00:00:00Z"
        assert WARC_LIKE_PAYLOAD.encode() not in block


def test_deduplicating_third_party_archives_keeps_earliest_response(spark, tmp_path):
    payload = bytes(range(256))
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.warc").write_bytes(
        make_third_party_record("request", 1) + make_third_party_record("revisit", 2)
    )
    with pytest.raises(ValueError, match="No response for revisit <urn:x:2>"):
        run_archive_deduplication(spark, str(input_dir), str(tmp_path / "out"))

    later_records = make_third_party_record(
        "response", 3, payload
    ) + make_third_party_record("response", 4, payload, "md5:X")
    later_records += b"".join(
        make_third_party_record("response", record_id, b"small", "md5:S")
        for record_id in (5, 6)
    )
    later_records += make_third_party_record("revisit", 7, digest="md5:S")
    (input_dir / "b.warc.gz").write_bytes(gzip.compress(later_records))
    output = run_archive_deduplication(spark, str(input_dir), str(tmp_path / "out"))
    records_df = resolve_revisits(read_archives(spark, output.folder))
    assert_same_rows(
        records_df.selectExpr(
            "url", "record_type", "payload", "contains(http_header, 'other')"
        ),
        [
            ("http://o.test/2", "revisit", payload, True),
            ("http://o.test/3", "response", payload, True),
            ("http://o.test/4", "revisit", payload, True),
            ("http://o.test/5", "response", b"small", True),
            ("http://o.test/6", "response", b"small", True),
            ("http://o.test/7", "revisit", b"small", True),
        ],
    )


@pytest.mark.parametrize(
    "damaged",
    [
        make_third_party_record("response", 1, b"cut")[:-6],
        make_third_party_record("response", 1, b"", "sha256:" + "0" * 64),
    ],
    ids=["truncated", "wrong digest"],
)
def test_reading_corrupt_archive_raises(spark, tmp_path, damaged):
    (tmp_path / "a.warc").write_bytes(damaged)
    with pytest.raises(PySparkException, match="a.warc is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    output = write_archives(create_pages_df(spark, []), str(tmp_path))
    assert resolve_revisits(read_archives(spark, output.folder)).collect() == []
