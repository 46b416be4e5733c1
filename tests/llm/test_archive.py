from __future__ import annotations

import hashlib

from rollbook.llm.archive import read_archive, write_archive
from rollbook.sources.tables import new_location

BIG = "<p>" + "page é " * 40

# Made-up pages: copies, a tiny copy, nulls, and an url that tries to add a header.
PAGES = [
    (5, "http://a/5", BIG), (3, "http://a/3", BIG), (9, None, BIG), (None, "http://a/n", BIG),
    (1, "http://a/1\r\nWARC-Refers-To: <urn:page:7>", "tiny"), (2, "http://a/2", "tiny"),
    (4, "http://a/4", None), (6, "http://a/6", "x" * 300000), (3, "http://a/3", BIG),
]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").selectExpr("*", "1 AS digest")
    got = read_archive(spark, write_archive(pages, new_location(spark, "archive_test"))).collect()
    assert len(got) == len(PAGES)
    by_id = {r.page_id: r for r in got}
    for page, url, html in PAGES:
        payload, row = (html or "").encode(), by_id[page]
        assert row.payload == payload and row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()
        revisit = html == BIG and page != 3
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        head, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert head.startswith(b"WARC/1.1\r\n") and len(rest) == length + 4
        assert rest.endswith((b"" if revisit else payload) + b"\r\n\r\n")


def test_payloads_are_stored_once(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    archive = write_archive(pages, new_location(spark, "archive_test"))
    assert spark.read.parquet(archive.payloads).count() == 4


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert read_archive(spark, write_archive(pages, new_location(spark, "archive_test"))).count() == 0
