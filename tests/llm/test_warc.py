"""Archives written and read back, and archives that are damaged. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import tempfile
from base64 import b32encode

import pytest

from shelfscope.llm import warc


def _digest(html: str | None) -> str:
    return b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_come_back_as_they_were_stored(spark):
    same, long = "<p>é\r\n\r\n</p>", "xy" * 3_000_000
    pages = [(1, "http://a/ b", same), (2, None, None), (3, "u", ""), (4, "http://é\n/", same), (9, "u", same), (5, "u", long), (6, "u", "WARC/1.1\r\n"), (None, "u", "other")]
    frame = spark.createDataFrame([(*page, "clash") for page in pages], "page_id long, url string, html string, digest string").repartition(3)
    archives = warc.write_archives(frame, tempfile.mkdtemp(prefix="archives-"))
    records = warc.resolve_revisits(warc.read_archives(archives)).collect()
    found = {row.record_id.removeprefix(warc.PAGE_ID): row for row in records}
    assert len(records) == len(pages) and all(row.intact for row in records)
    for page_id, _, html in pages[:-1]:
        row, last = found[str(page_id)], max(other for other, _, text in pages[:-1] if (text or "") == (html or ""))
        assert (row.payload_bytes, row.payload_digest) == (len((html or "").encode()), _digest(html))
        expected = ("response", None) if last == page_id else ("revisit", f"{warc.PAGE_ID}{last}")
        assert (row.record_type, row.refers_to) == expected
    assert {row.payload_digest for row in records if row.record_id.startswith("urn:uuid:")} == {_digest("other")}
    payloads = {bytes(row.payload) for row in warc.read_archives(archives, with_payloads=True).collect()}
    assert payloads == {(html or "").encode() for _, _, html in pages}


def test_no_pages_make_no_archive(spark):
    archives = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), tempfile.mkdtemp(prefix="archives-"))
    assert archives.count() == warc.read_archives(archives).count() == 0


def _member(block: bytes, digest: str) -> bytes:
    head = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


def test_damaged_records_are_told_from_intact_ones():
    good, wrong = _member(b"text", _digest("text")), _member(b"texT", _digest("text"))
    records = list(warc.read_records(io.BytesIO(good + wrong + good + good[:-30])))
    assert [record[-1] for record in records] == [True, False, True, False]
    assert list(warc.read_records(io.BytesIO(b""))) == []
    with pytest.raises(ValueError, match="not a WARC record"):
        list(warc.read_records(io.BytesIO(gzip.compress(b"something else\n"))))
