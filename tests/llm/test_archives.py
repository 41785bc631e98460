"""WARC archives: an exact round trip, revisits, and reads of selected records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest

from flightops.llm import warc
from flightops.llm.warc import read_records, write_archives

PAGES = "page_id long, url string, html string"


def table(spark, rows):
    return spark.createDataFrame(rows, PAGES).selectExpr("*", "1 as pages", "'x' as archive", "2 as sha1")


@pytest.fixture()
def rows():
    made = [(i, f"https://site{i % 7}.example.org/{i}", f"<p>größe {i % 40}</p>\r\n\r\n" * (i % 9)) for i in range(200)]
    return [*made, (900, None, None), (901, "none", ""), (902, "http://a.example.com/x y\nz", "WARC/1.1\r\n\r\n" * 50),
            (903, "http://long.example.com", "é" * 3_000_000)]


def test_round_trip_with_revisits(spark, scratch, rows):
    found = {r.page_id: r for r in read_records(write_archives(table(spark, rows), scratch), scratch).collect()}
    latest = {}
    for page, _, html in rows:
        latest[html or ""] = max(page, latest.get(html or "", page))
    assert len(found) == len(rows)
    for page, url, html in rows:
        row, payload = found[page], (html or "").encode()
        original = latest[html or ""]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if original == page else ("revisit", original))
        assert (row.payload is None) if original != page else bytes(row.payload) == payload
        assert row.url == (url and url.replace("x y\nz", "x%20y%0Az"))


def test_selected_records_and_small_payloads(spark, scratch, rows):
    index = write_archives(table(spark, rows), scratch, revisit_from_bytes=100)
    small = read_records(index.where("page_id % 50 = 0"), scratch).collect()
    assert sorted(r.page_id for r in small) == [0, 50, 100, 150, 900]
    assert all(r.record_type == "response" for r in small if r.payload_bytes < 100)


def test_archives_are_plain_warc_files(spark, scratch, rows, monkeypatch):
    index = write_archives(table(spark, rows).coalesce(1), scratch).orderBy("archive", "offset").collect()
    (name,) = {r.archive for r in index}
    content = open(os.path.join(scratch, name), "rb").read()
    assert [r.offset for r in index[1:]] == [r.offset + r.length for r in index[:-1]]
    assert index[-1].offset + index[-1].length == len(content)
    assert gzip.decompress(content).count(b"WARC/1.1\r\nWARC-Type") == len(rows)


def test_no_rows_missing_ids_and_repeated_rows(spark, scratch):
    assert read_records(write_archives(table(spark, []), scratch), scratch).count() == 0
    odd = [(None, "u", "same"), (1, "u", "same"), (1, "u", "same")]
    found = read_records(write_archives(table(spark, odd), scratch), scratch).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found) == [
        (0, "revisit", 1), (1, "response", None), (1, "response", None)
    ]


def test_damaged_payloads_are_noticed():
    record = gzip.decompress(warc._record(1, "u", "text", warc.payload_digest(b"other"), None, "2024-01-01T00:00:00Z"))
    with pytest.raises(ValueError):
        warc._parse(gzip.compress(record))
