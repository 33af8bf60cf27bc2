"""All pages and URLs here are synthetic, including those that imitate WARC record syntax."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds

from fieldlake.llm import jobs
from fieldlake.llm.capture_index import merge_sorted
from fieldlake.llm.warc import WarcCollection, write_collection
from fieldlake.llm.warc_records import (
    format_record,
    format_http_headers,
    parse_record,
    escape_uri,
    url_key,
)
from tests.llm.support import LONG_TEXT, inject_task_failures, sort_rows, write_corpus
from tests.support import make_df, values

PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://é.example/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n🙂\x00",
    ),
    (-7, "not a url", LONG_TEXT),
]


def make_pages_df(spark, rows):
    pages_df = make_df(
        spark, "page_id BIGINT, url STRING, html STRING", rows
    ).repartition(3)
    return pages_df.withColumns(
        {
            name: lit("extra")
            for name in ("payload", "capture", "content", "original", "seconds")
        }
    )


def read_record_headers(path):
    """Yield the header fields of each record, using only Content-Length to find record boundaries."""
    with gzip.open(path) as archive:
        while version := archive.readline():
            fields = dict(
                line.decode().rstrip().split(": ", 1)
                for line in iter(archive.readline, b"\r\n")
            )
            archive.read(int(fields["Content-Length"]))
            assert (version, archive.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            yield fields


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.lists(strategies.integers(0, 30))))
def test_merge_sorted_handles_any_number_of_runs(runs):
    assert list(merge_sorted([sorted(run) for run in runs])) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://user@WWW.Shop.Example:443/A/?z=1&b=2#top", "example,shop)/a?b=2&z=1"),
        ("http://shop.example", "example,shop)/"),
        ("http://m.shop.example:8080/é x", "example,shop,m:8080)/%c3%a9%20x"),
        ("http://[::1]:80/", "[::1])/"),
        ("Mailto:someone", "mailto:someone"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(escape_uri(url)) == key


def test_parse_record_rejects_corrupt_records():
    record = format_record({"WARC-Type": "response"}, format_http_headers(2) + b"hi")
    assert parse_record(record).payload == b"hi"
    for corrupt in (
        record[:-3],
        gzip.compress(gzip.decompress(record).replace(b"hi", b"hi there")),
    ):
        with pytest.raises(ValueError, match="Damaged"):
            parse_record(corrupt)


def test_archived_pages_round_trips_edge_case_pages(spark, tmp_path):
    def expected(page_id, html):
        payload = (html or "").encode()
        refers_to = {1: 3, None: 3, 4: 5}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    result_df = jobs.archived_pages(spark, write_corpus(tmp_path, pages=PAGES))
    assert values(result_df, *result_df.columns[:5]) == sort_rows(
        expected(page_id, html) for page_id, _, html in PAGES
    )
    assert values(jobs.archived_pages(spark, write_corpus(tmp_path))) == []


def test_writes_standard_warc_files_and_respects_min_revisit_bytes(spark, tmp_path):
    collection = write_collection(
        make_pages_df(spark, PAGES), str(tmp_path), min_revisit_bytes=1
    )
    records = [
        fields
        for path in tmp_path.glob("archives/*.warc.gz")
        for fields in read_record_headers(path)
    ]
    by_page = {
        fields.get("WARC-Page-ID"): fields
        for fields in records
        if fields["WARC-Type"] != "warcinfo"
    }
    assert {
        page for page, fields in by_page.items() if fields["WARC-Type"] == "revisit"
    } == {"1", None}
    assert by_page["1"]["WARC-Refers-To"] == by_page["3"]["WARC-Record-ID"]
    assert by_page["1"]["WARC-Refers-To-Target-URI"] == "http://b.example/"
    assert values(collection.records(), "page_id", "payload") == sort_rows(
        (page_id, None if page_id in (1, None) else (html or "").encode())
        for page_id, _, html in PAGES
    )


def test_capture_order_is_consistent_across_runs_ranges_and_task_retries(
    spark, tmp_path
):
    def make_url(page_id):
        return (
            "http://www.hot.example/"
            if page_id % 3 == 0
            else f"http://{'az'[page_id % 2]}{page_id % 17}.example"
        )

    pages_df = inject_task_failures(
        make_pages_df(
            spark, [(i, make_url(i), f"<p>{i % 200}</p>") for i in range(-300, 300)]
        )
    )
    captured_at = timestamp_seconds(pmod(col("page_id") * 7, lit(50)))
    write_collection(
        pages_df,
        str(tmp_path),
        captured_at=captured_at,
        archive_bytes=20_000,
        range_lines=40,
    )
    collection = WarcCollection.at(spark, str(tmp_path))
    capture_counts = Counter()
    expected = []
    for key, second, page_id in sorted(
        (url_key(make_url(i)), i * 7 % 50, i) for i in range(-300, 300)
    ):
        expected.append(
            (
                len(expected),
                key,
                f"197001010000{second:02}",
                capture_counts[key],
                page_id,
            )
        )
        capture_counts[key] += 1
    assert (
        values(
            collection.records(),
            "position",
            "url_key",
            "timestamp",
            "capture_no",
            "page_id",
        )
        == expected
    )
    assert collection.index.select("file").distinct().count() > 6
    history = [
        row.page_id for row in collection.history("https://HOT.example").collect()
    ]
    assert history == [
        page_id for _, key, _, _, page_id in expected if key == "example,hot)/"
    ]
