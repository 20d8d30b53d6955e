"""Archives of made-up pages: what is written comes back, and other readers find their way in the files."""

from __future__ import annotations

import glob
import hashlib
import os
import struct
import tempfile

import zstandard
from pyspark.sql import functions as F

from keyflow.llm import warc

LONG = "<html><body>" + "the same menu on every page " * 20
PAGES = [(9, "http://a.example/x y", LONG), (4, None, LONG), (4, None, LONG), (7, "http://a.example/\n", LONG + "é"), (1, "http://b.example", None),
         (2, "", ""), (3, "http://c.example", "short"), (5, "http://d.example", "short"), (None, "http://e.example", LONG),
         (11, "http://f.example", "\r\n\r\nWARC/1.1\r\n" * 20), (12, "http://g.example", "x" * 300_000),
         *((100 + i, f"http://h.example/{i}", LONG + str(i)) for i in range(40))]


def _pages(spark, rows):
    rows = [(i, url, html, "response", b"1") for i, url, html in rows]
    return spark.createDataFrame(rows, "page_id long, url string, html string, record_type string, digest binary")


def _written(spark, rows, **options):
    folder = tempfile.mkdtemp(prefix="keyflow-warc-")
    listed = warc.write_archives(_pages(spark, rows), folder, "2024-01-01T00:00:00Z", **options).collect()
    return folder, listed


def test_records_come_back_whole(spark):
    folder, listed = _written(spark, PAGES)
    got = warc.read_archives(spark, folder).collect()
    assert sum(r.n_records for r in listed) == len(got) == len(PAGES)
    ids = {f"urn:page:{i}": html or "" for i, _, html in PAGES if i is not None}
    for r in got:
        text = ids.get(r.record_id, LONG).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(text), hashlib.sha256(text).hexdigest())
        assert r.payload == (None if r.record_type == "revisit" else text)
    # Page 4 has the smallest id of the copies; page 9 refers to it, and the page without an id is stored itself.
    assert [(r.record_id, r.refers_to) for r in got if r.record_type == "revisit"] == [("urn:page:9", "urn:page:4")]
    assert {r.target_uri for r in got if r.record_id == "urn:page:9"} == {"http://a.example/x%20y"}


def test_each_record_is_a_frame_behind_the_dictionary(spark):
    folder, listed = _written(spark, PAGES, archive_bytes=20_000)
    files = glob.glob(f"{folder}/*.warc.zst")
    assert len(files) == len(listed) > 2 and not [f for f in os.listdir(folder) if f.startswith(".") and not f.endswith(".crc")]
    for path in files:
        data = open(path, "rb").read()
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        shared, rest, n = zstandard.ZstdCompressionDict(data[8:8 + size]), data[8 + size:], 0
        while rest:
            frame = zstandard.ZstdDecompressor(dict_data=shared).decompressobj()
            record = frame.decompress(rest)
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            rest, n = frame.unused_data, n + 1
        assert n == next(r.n_records for r in listed if r.path.endswith(os.path.basename(path)))


def test_shared_markup_is_stored_in_the_dictionary():
    records = [f"<div class='menu'><a href='/start'>Start</a><a href='/news'>News</a></div><p>{i * 7919}</p>".encode() * 3 for i in range(10_000)]
    alone = sum(len(zstandard.ZstdCompressor(level=3).compress(r)) for r in records)
    packed = warc.pack_archive(records)
    assert len(packed) < alone / 2


def test_no_pages(spark):
    folder, listed = _written(spark, [])
    assert listed == []
    assert warc.revisits(_pages(spark, PAGES).select("page_id", F.lit("d").alias("digest"), F.lit(b"").alias("payload"))).count() == 0
