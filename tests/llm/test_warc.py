"""Round-trip tests for WARC archives read through their index. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import row_multiset, random_text
from touchledger.errors import InputError
from touchledger.llm import queries
from touchledger.llm.warc import (
    coalesce_ranges,
    read_index,
    read_records,
    write_archives,
)
from touchledger.llm.warc_records import Capture, decode_record, encode_record

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/", "<p>same</p>"),
    (7, "http://b.example/", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (-2, None, None),
    (0, "http://d.example/a b\r\nWARC-Type: x", ""),
    (4, "http://e.example/", WARC_LIKE_PAYLOAD),
    (5, "http://f.example/", random_text(random.Random(1), 200_000)),
    (6, "http://g.example/", random_text(random.Random(2), 200_000)),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("crawl") / "with space"
    pages_df = spark.createDataFrame(PAGES, PAGE_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )
    write_archives(pages_df.coalesce(2), str(output_dir), archive_bytes=1000)
    return output_dir


def test_records_round_trip_with_duplicates_as_revisits(spark, folder):
    refers_to = {1: 7, None: 7, -2: 0}
    expected = Counter(
        (page_id, len((html or "").encode()), digest(html), refers_to.get(page_id))
        + (("revisit", None) if page_id in refers_to else ("response", html.encode()))
        for page_id, _, html in PAGES
    )
    records_df = read_records(read_index(spark, str(folder)), str(folder))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert row_multiset(records_df, *columns) == expected


def test_index_entries_cover_archives_with_complete_gzip_members(spark, folder):
    entries = read_index(spark, str(folder)).collect()
    for entry in entries:
        member = (folder / "archives" / entry.archive).read_bytes()[entry.offset :][
            : entry.length
        ]
        header = f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        assert gzip.decompress(member).startswith(header)
    sizes = [path.stat().st_size for path in (folder / "archives").iterdir()]
    assert sum(entry.length for entry in entries) == sum(sizes)
    assert Counter(entry.url for entry in entries) == Counter(
        url for _, url, _ in PAGES
    )


def test_filtered_index_reads_only_matching_records(spark, folder):
    filtered_index_df = read_index(spark, str(folder)).where(
        "url = 'http://e.example/'"
    )
    assert row_multiset(read_records(filtered_index_df, str(folder)), "payload") == {
        (WARC_LIKE_PAYLOAD.encode(),): 1
    }


def test_coalesces_nearby_byte_ranges():
    byte_ranges = [
        ("a", 0, 10),
        ("a", 12, 10),
        ("a", 90, 10),
        ("a", 100, 45),
        ("b", 145, 5),
    ]
    assert list(coalesce_ranges(byte_ranges, max_gap=5, max_read=50)) == [
        ("a", [(0, 10), (12, 10)]),
        ("a", [(90, 10)]),
        ("a", [(100, 45)]),
        ("b", [(145, 5)]),
    ]


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    pages_df = spark.createDataFrame(PAGES[:6], PAGE_SCHEMA)
    index_df = write_archives(pages_df, str(tmp_path), min_revisit_bytes=1)
    assert set(row_multiset(index_df.where("record_type = 'revisit'"), "page_id")) == {
        (1,),
        (None,),
    }
    with pytest.raises(AnalysisException):
        write_archives(pages_df, str(tmp_path))


def test_corrupt_record_raises_input_error():
    record = encode_record(
        Capture(1, None, digest("x")), b"x", None, "2025-01-01T00:00:00Z", 1
    )
    # Both records are corrupted on purpose.
    for corrupt_record in (record[:-9], gzip.compress(gzip.decompress(record)[:-1])):
        with pytest.raises(InputError):
            decode_record(corrupt_record)


def test_archived_pages_query_includes_every_page(spark, small_dir):
    pages = queries.read_table(spark, small_dir, "pages").collect()
    expected = Counter(
        (page.page_id, len(page.html.encode()), digest(page.html)) for page in pages
    )
    report_df = queries.archived_pages(spark, small_dir)
    assert (
        row_multiset(report_df, "page_id", "payload_bytes", "payload_digest")
        == expected
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    index_df = write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert read_records(index_df, str(tmp_path)).count() == 0
