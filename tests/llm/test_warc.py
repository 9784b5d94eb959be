"""WARC round trips, with payloads that imitate records."""

from __future__ import annotations

import base64
import hashlib

from forumlens.llm import warc
from forumlens.llm.storage import new_folder

FAKE = warc.VERSION_LINE + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nHTTP/\r\n\r\n"


def made_up_pages():
    """Invented pages: empty, long, repeated and non-ASCII ones, and some that hold whole fake records."""
    html = ["", None, "plain", "plain", "é漢\r\n\r\nß", "x" * 300_000, FAKE, FAKE * 30 + "end", "a" + warc.VERSION_LINE,
            warc.VERSION_LINE, warc.VERSION_LINE * 3, "WARC/1.1", "\r\n\r\n", "plain", " plain ", "WARC/1.1\r", "\r\n"]
    return [(3 * i + 1, None if i == 2 else f"http://e.example/{i}\r\n{warc.VERSION_LINE}é", h) for i, h in enumerate(html * 4)]


def round_trip(spark, rows, split=None, least_bytes=0):
    pages = spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], "page_id long, url string, html string, target string")
    folder = new_folder(spark, "archive")
    warc.write_warc(pages.repartition(3), folder, least_bytes)
    if split:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        return {r.page_id: r for r in warc.read_warc(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def check(rows, got, least_bytes=0):
    assert sorted(got) == sorted(i for i, _, _ in rows)
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = max(i, largest.get(html or "", i))
    for i, _, html in rows:
        html = html or ""
        repeated = largest[html] != i and len(html.encode()) >= least_bytes
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert got[i].record_type == ("revisit" if repeated else "response")
        assert got[i].refers_to == (largest[html] if repeated else None)
        assert got[i].payload == (None if repeated else html)
        assert got[i].payload_bytes == len(html.encode())


def test_round_trip_in_one_piece_per_file(spark):
    rows = made_up_pages()
    check(rows, round_trip(spark, rows))


def test_round_trip_of_files_read_by_many_tasks(spark):
    rows = made_up_pages()
    check(rows, round_trip(spark, rows, split="5000", least_bytes=10), least_bytes=10)


def test_empty_table(spark):
    assert round_trip(spark, []) == {}


def test_page_ids_that_repeat_keep_every_payload(spark):
    pages = spark.createDataFrame([(1, "", "A"), (1, "", "B"), (2, "", "A"), (None, "", "C")], "page_id long, url string, html string")
    folder = new_folder(spark, "archive")
    warc.write_warc(pages, folder)
    got = warc.read_warc(spark, folder).select("page_id", "record_type", "refers_to", "payload").collect()
    assert sorted(map(tuple, got), key=str) == [(1, "response", None, "B"), (1, "revisit", 2, None), (2, "response", None, "A")]
