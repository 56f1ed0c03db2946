"""Web archives read back as they were written.  All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rxsavings.llm import web_archive
from rxsavings.session import work_dir

SCHEMA = "page_id long, url string, html string, key string, content string, n string"


def pages() -> list[tuple]:
    long, other = "<p>Ünïcode\r\n\r\nWARC/1.1\r\n" * 60, "b" * 1000
    rows = [(i, f"http://www{i % 7}.example.com:80/a/{i}?q=1", f"<p>{i}</p>" * (i % 5 * 60)) for i in range(60)]
    # Equal payloads, just below and at the smallest size of a revisit, and under one address.
    rows += [(100 + i, f"https://h{i % 3}.example.org/{i}", long) for i in range(25)]
    rows += [(200, "http://same.example.net/", other), (201, "http://same.example.net/", other), (202, None, other),
             (203, "http://short.example.net/", "c" * 999), (204, "http://short.example.net/", "c" * 999)]
    # No address, no text, no id, line breaks in an address, and rows that repeat.
    rows += [(300, None, None), (301, "", ""), (None, "http://x.example.com/", "d"), (302, "no address\r\nX: 1", "e"),
             (303, "http://u:p@EXAMPLE.com/ü?a=b c", "f" * 2000), (303, "http://u:p@EXAMPLE.com/ü?a=b c", "f" * 2000),
             (304, "http://example.com", "f" * 2000), (302, "http://other.example.com/", "g")]
    return rows


def expected(rows):
    best: dict = {}
    for page, _, html in rows:
        if html and len(html.encode()) >= 1000:
            best[html] = max(best.get(html, page), page)
    out = Counter()
    for page, _, html in rows:
        payload, stored = (html or "").encode(), best.get(html, page)
        kind = ("response", None) if page == stored else ("revisit", stored)
        out[page, len(payload), hashlib.sha1(payload).hexdigest(), *kind] += 1
    return out


@pytest.mark.parametrize("block", [3, 2000])
def test_archives_give_back_every_page(spark, monkeypatch, block):
    monkeypatch.setattr(web_archive, "BLOCK", block)
    table = spark.createDataFrame([(*row, "k", "c", "n") for row in pages()], SCHEMA).repartition(3)
    found = web_archive.archive_report(table, work_dir(spark, "archive-test"))
    assert Counter(map(tuple, found.collect())) == expected(pages())


def test_pages_are_found_by_address(spark):
    table = spark.createDataFrame([(*row, "k", "c", "n") for row in pages()], SCHEMA)
    folder = work_dir(spark, "archive-test")
    index = web_archive.build_index(web_archive.write_archives(table, folder), folder)
    wanted = spark.createDataFrame([("a", "http://www3.EXAMPLE.com:80/a/24?q=1", "24"), ("b", "http://nowhere.example.com/", "1")],
                                   "asked string, url string, page string")
    keys = wanted.select("asked", web_archive.capture_key(web_archive.clean_address(F.col("url")), F.col("page")).alias("key"))
    row, = web_archive.read_records(web_archive.find_captures(keys, index)).collect()
    assert (row.asked, row.page, row.record_type, bytes(row.payload)) == ("a", "24", "response", b"<p>24</p>" * 240)
    assert keys.first().key == "com,example,www3:80)/a/24?q=1 24"


def test_records_are_valid():
    data = gzip.decompress(web_archive.record("7", "http://example.com/", b"hello", None, None))
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and data.endswith(b"\r\n\r\nhello\r\n\r\n")
    assert b"Content-Length: 5\r\n" in data


def test_no_pages(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert web_archive.archive_report(empty, work_dir(spark, "archive-test")).collect() == []
