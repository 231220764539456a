"""Test lossless WARC round trips and corruption reporting. The pages and corrupt records are synthetic."""

import gzip
import io
import random

import pytest

from sponsorscope.errors import InvalidInputError
from sponsorscope.llm import queries
from sponsorscope.llm.reference_sql import ARCHIVED_PAGES_SQL
from sponsorscope.llm.warc import read_archives, with_originals, write_archives
from sponsorscope.llm.warc_records import encode_record, labeled_digest, read_records
from tests.llm.support import to_multiset, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://a.test/{page_id}", "é" * 500)
        for page_id in (1, 7, 7, None, 3)
    ),
    *((page_id, f"http://a.test/{page_id}", "x" * 999) for page_id in (10, 11)),
    (20, None, None),
    (21, "http://a.test/\r\nContent-Length: 0", ""),
    (22, "http://漢.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (22, "", generate_text("long", 200_000)),
]


def errors(archive):
    records = list(read_records(io.BytesIO(archive)))
    assert sum(record.stored_bytes for record in records) == len(archive)
    return [record.error and record.error.split(":")[0] for record in records]


def test_payloads_round_trip_and_gzip_members_decompress_independently(spark, tmp_path):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA)
    )
    output_dir = str(tmp_path / "a [b] %20")
    assert write_archives(pages_df, output_dir) == len(EDGE_CASE_PAGES)
    records = with_originals(
        read_archives(spark, output_dir), "original", ["payload"]
    ).collect()
    restored = [
        (row.page_id, bytes((row.original or row).payload).decode(), row.error)
        for row in records
    ]
    assert to_multiset(restored) == to_multiset(
        (page_id, html or "", None) for page_id, _, html in EDGE_CASE_PAGES
    )
    assert {row.page_id for row in records if row.record_type == "revisit"} == {
        1,
        3,
        None,
    }
    for row in records:
        with open(row.path.removeprefix("file:"), "rb") as archive:
            archive.seek(row.offset)
            assert row.record_id.encode() in gzip.decompress(
                archive.read(row.stored_bytes)
            )
    with pytest.raises(InvalidInputError):
        write_archives(pages_df, output_dir)


def test_reader_reports_corrupt_records_and_continues():
    valid_member = encode_record(
        {"WARC-Type": "resource"}, random.Random(0).randbytes(100_000)
    )
    raw_record = gzip.decompress(encode_record({"WARC-Type": "resource"}, b"content"))
    cases = {
        gzip.compress(
            raw_record.replace(b"content", b"CONTENT")
        ): "warc-block-digest does not match",
        gzip.compress(
            raw_record.replace(b"sha1:", b"none:")
        ): "warc-block-digest is unreadable",
        gzip.compress(
            raw_record.replace(b"Length: 7", b"Length: 6")
        ): "Content-Length does not frame the record",
        gzip.compress(
            raw_record + raw_record
        ): "Content-Length does not frame the record",
        gzip.compress(b"hello"): "not a WARC record",
        encode_record(
            {"WARC-Payload-Digest": labeled_digest(b"a")}, b"b"
        ): "warc-payload-digest does not match",
        valid_member[:-6] + b"\0\0" + valid_member[-4:]: "broken gzip member",
        valid_member[:40_000]: "broken gzip member",
        b"junk": "broken gzip member",
    }
    for corrupt_member, expected_error in cases.items():
        assert errors(valid_member + corrupt_member + valid_member) == [
            None,
            expected_error,
            None,
        ]
    assert errors(valid_member + valid_member[:-1]) == [None, "broken gzip member"]
    assert errors(b"") == []


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_query_handles_edge_case_and_empty_input(spark, tmp_path, ask_duckdb, rows):
    spark.createDataFrame(rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = ask_duckdb(ARCHIVED_PAGES_SQL, f"{tmp_path}/pages.parquet/*.parquet")
    assert to_multiset(queries.archived_pages(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_query_matches_reference_sql(spark, data_dir, ask_duckdb):
    expected = ask_duckdb(ARCHIVED_PAGES_SQL, f"{data_dir}/pages.parquet")
    assert to_multiset(queries.archived_pages(spark, data_dir)) == to_multiset(expected)
