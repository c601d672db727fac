"""Tests for WARC round trips and capture index ordering. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import heapq
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, timestamp_seconds

from embergrid.llm import queries
from embergrid.llm.capture_index import (
    get_capture_history,
    index_captures,
    merge_runs,
    url_key,
)
from embergrid.llm.documents import read_corpus_table
from embergrid.llm.warc import read_archives, write_archives
from embergrid.llm.warc_records import Capture, decode_records, encode_record
from tests.llm.corpora import sort_rows, to_sorted_rows, with_clashing_columns

EDGE_CASE_PAGES = [
    (1, "http://example.org/a", "<p>same</p>"),
    (7, "http://example.org/b", "<p>same</p>"),
    (3, "http://example.org/a", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (4, "", None),
    (5, "http://example.org/ü x\r\nWARC-Type: revisit", ""),
    (6, "http://[broken", "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://example.org/twice", "twice"),
    (8, "http://example.org/twice", "twice"),
    (9, "http://example.org/long", "long " * 4_000_000),
    (None, "http://example.org/no-id", "no id"),
]
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def compute_expected_records(rows):
    def build_record(page_id, payload):
        canonical_id = max(
            (
                i
                for i, _, html in rows
                if (html or "").encode() == payload and i is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            *(
                ("response", None)
                if canonical_id == page_id
                else ("revisit", canonical_id)
            ),
        )

    return sort_rows(
        build_record(page_id, (html or "").encode()) for page_id, _, html in rows
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 5))).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == list(heapq.merge(*runs))


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.org/a?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://user@blog.example.org:80", "org,example,blog)/"),
        ("http://192.0.2.1:8080/p?", "192.0.2.1:8080)/p"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


@settings(deadline=None)
@given(st.text(":/?#@.[]a1 \n"))
def test_url_key_handles_malformed_urls(url):
    assert ")" in url_key(url)


def test_query_lists_every_page(spark, medium_data):
    rows = read_corpus_table(spark, medium_data, "pages").collect()
    assert to_sorted_rows(
        queries.warc_round_trip(spark, medium_data), *RESULT_COLUMNS
    ) == compute_expected_records(rows)


@pytest.mark.parametrize("huge", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    archive_dir = tmp_path / "crawl [1]"
    write_archives(pages(spark, EDGE_CASE_PAGES), str(archive_dir))
    records = read_archives(spark, str(archive_dir)).collect()
    assert sort_rows(
        [record[name] for name in RESULT_COLUMNS] for record in records
    ) == compute_expected_records(EDGE_CASE_PAGES)
    assert to_sorted_rows(
        index_captures(spark, str(archive_dir)), *RESULT_COLUMNS
    ) == compute_expected_records(EDGE_CASE_PAGES)
    payloads = {
        record.payload.decode() for record in records if record.payload is not None
    }
    assert payloads == {html or "" for *_, html in EDGE_CASE_PAGES}

    members = [
        gzip.decompress(
            (archive_dir / record.archive).read_bytes()[record.offset :][
                : record.length
            ]
        )
        for record in records
    ]
    headers = [member.partition(b"\r\n\r\n")[0].decode() for member in members]
    for header, member in zip(headers, members):
        assert header.startswith("WARC/1.1\r\n")
        assert (
            len(member)
            == len(header) + int(header.rpartition("Content-Length: ")[2]) + 8
        )
    ids, references = (
        set(re.findall(rf"WARC-{name}: (\S+)", "\n".join(headers)))
        for name in ("Record-ID", "Refers-To")
    )
    assert len(references & ids) == len(references) == 2


def test_index_is_ordered_across_archives_and_ranges(spark, tmp_path):
    urls = ["https://www.example.org/hot", "http://example.org/hot#part"]
    urls += [f"http://site{n}.example.com/" for n in range(3)]
    pages_df = pages(
        spark, [(i, urls[i % 5], f"version {i // 50}") for i in range(400)]
    )
    captured_at = timestamp_seconds(1_700_000_000 + col("page_id") * 37 % 101)
    write_archives(pages_df, str(tmp_path / "crawl"), captured_at, archive_bytes=200)
    index = index_captures(spark, str(tmp_path / "crawl"), captures_per_merge=30)
    captures = index.collect()
    keys = [(capture.url_key, capture.date, capture.page_id) for capture in captures]
    assert len(keys) == 400
    assert keys == sorted(keys)
    assert [capture.position for capture in captures] == sorted(
        {capture.position for capture in captures}
    )
    assert len({capture.archive for capture in captures}) > 15
    history = get_capture_history(index, "HTTP://example.org:80/hot").collect()
    assert (len(history), history[0].date) == (160, "2023-11-14T22:13:20Z")
    assert len({capture.position >> 32 for capture in history}) > 3


def test_decode_rejects_corrupt_archives():
    member = encode_record(
        Capture(1, "http://example.org/", "2024-01-01T00:00:00Z"), b"intact"
    )
    # Both archives are deliberately corrupt: one is truncated, the other has a modified payload.
    for archive in (
        member[:-3],
        gzip.compress(gzip.decompress(member).replace(b"intact", b"broken")),
    ):
        with pytest.raises(ValueError, match="byte 0"):
            list(decode_records(archive))


def test_empty_table(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "crawl"))
    assert to_sorted_rows(index_captures(spark, str(tmp_path / "crawl"))) == []
