"""Archives written and read back, and archives damaged on purpose; all pages are made up for the tests."""

import base64
import hashlib
import struct
import tempfile

import pytest
import zstandard as zstd

from ledgerscope.llm import warc
from tests_llm_data import prose


def digest(payload):
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def page_rows():
    same = "<p>" + prose(1, 50)
    pages = [(i, f"https://site.example/{i}", f"<html><title>{i}</title><p>{prose(i, 80)}") for i in range(300)]
    pages += [(900 + i, f"https://copy.example/{i}", same) for i in range(40)]
    return pages + [(500, None, None), (501, "a\r\nWARC-Type: x", ""), (502, "ü", "é🙂" * 90_000), (502, "ü", "é🙂" * 90_000), (None, "no id", "x")]


def test_archives_return_every_page(spark, page_rows):
    pages = spark.createDataFrame([(*r, 7) for r in page_rows], "page_id long, url string, html string, payload int")
    path = tempfile.mkdtemp(prefix="warc-") + "/archives"
    warc.write_warc(pages.repartition(3), path, archive_bytes=100_000)
    got = warc.read_warc(spark, path).collect()
    assert all(r.problem is None for r in got) and len({r.archive for r in got}) > 3
    first = {}
    for page_id, _, html in page_rows[:-1]:
        first[html or ""] = min(page_id, first.get(html or "", page_id))
    want = []
    for page_id, url, html in page_rows[:-1]:
        data, lead = (html or "").encode(), first[html or ""]
        kind = ("response", None, data) if lead == page_id else ("revisit", f"<urn:page:{lead}>", None)
        want.append((f"<urn:page:{page_id}>", url and url.replace("\r", "%0D").replace("\n", "%0A"), len(data), digest(data), *kind))
    key = lambda r: (r[0], r[4])
    rows = [(r.record_id, r.target_uri, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) or r.payload) for r in got]
    assert sorted(rows, key=key) == sorted(want, key=key)


def test_short_payloads_can_be_kept_whole(spark):
    pages = spark.createDataFrame([(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abcd"), (4, "d", "abcd")], "page_id long, url string, html string")
    path = tempfile.mkdtemp(prefix="warc-") + "/archives"
    warc.write_warc(pages, path, least_revisit_bytes=3)
    assert {r.record_id[10:-1]: r.refers_to for r in warc.read_warc(spark, path).collect()} == {"1": None, "2": None, "3": None, "4": "<urn:page:3>"}


def test_an_empty_table_gives_no_records(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = tempfile.mkdtemp(prefix="warc-") + "/archives"
    warc.write_warc(pages, path)
    assert warc.read_warc(spark, path).count() == 0


def read(data):
    return list(warc.records("file", memoryview(data)))


def test_dictionaries_may_be_plain_and_frames_of_unknown_length():
    pages = [warc.record(i, "u", prose(i, 60).encode(), None, "2024-01-01T00:00:00Z") for i in range(200)]
    dictionary = zstd.train_dictionary(2000, pages)
    packer = zstd.ZstdCompressor(dict_data=dictionary, write_content_size=False)
    lead = struct.pack("<II", warc.DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes()
    got = read(lead + b"".join(map(packer.compress, pages)) + struct.pack("<II", 0x184D2A53, 2) + b"xx")
    assert [r["payload"] for r in got] == [prose(i, 60).encode() for i in range(200)]


@pytest.mark.parametrize(
    "change,problem",
    [
        (lambda r: r.replace(b"WARC/1.1", b"WARC/9.9"), "version"),
        (lambda r: r.replace(b"WARC-Date", b"WARC-Dote"), "WARC-Date is missing"),
        (lambda r: r[:-1], "Content-Length"),
        (lambda r: r + b"more", "Content-Length"),
        (lambda r: r.replace(b"hello", b"jello"), "digest"),
        (lambda r: r.replace(b"Content-Length: 5", b"Content-Length: 6"), "HTTP length"),
        (lambda r: r.replace(b"WARC-Type: response", b"no colon here"), "colon"),
    ],
)
def test_wrong_headers_and_lengths_are_named(change, problem):
    good = warc.record(1, "u", b"hello", None, "2024-01-01T00:00:00Z")
    pack = zstd.ZstdCompressor().compress
    got = read(pack(good) + pack(change(good)) + pack(good))
    assert [problem in r.get("problem", "") for r in got] == [False, True, False]
    assert got[2]["payload"] == b"hello"


def test_a_cut_archive_keeps_the_records_before_the_cut():
    good = zstd.ZstdCompressor().compress(warc.record(1, "u", b"hello", None, "2024-01-01T00:00:00Z"))
    for cut in (1, 5, 20, len(good) - 1):
        got = read(good + good[:cut])
        assert got[0]["payload"] == b"hello" and "unreadable" in got[1]["problem"] and got[1]["position"] == len(good)
    assert "unreadable" in read(good + b"not a frame")[1]["problem"]
