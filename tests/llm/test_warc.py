"""WARC archives: an exact round trip, in chunks, with equal payloads stored once."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import Counter

import pytest

from civicpay.llm import warc

# Made-up pages: equal, missing and empty payloads, line ends and record marks inside, one large page.
PAGES = [(1, "http://a/1", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://a/\r\nX: 3", "WARC/1.1\r\n\r\n\r\n\r\nß"), (4, "u", None),
         (5, "u", ""), (None, "u", "only"), (7, "u", "lärge " * 500), (7, "u", "lärge " * 500), (6, "u", "lärge " * 500)]
DDL = "page_id long, url string, html string, payload string, data int, start string"


@pytest.fixture()
def pages(spark):
    return lambda rows: spark.createDataFrame([(*r, "x", 1, "y") for r in rows], DDL)


def expected(rows, smallest=0):
    out = []
    for i, _, html in rows:
        data = (html or "").encode()
        keep = max((j for j, _, h in rows if (h or "") == (html or "") and j is not None), default=None)
        again = len(data) >= smallest and i != keep
        out.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "revisit" if again else "response", keep if again else None))
    return Counter(out)


@pytest.mark.parametrize("smallest", [0, 5])
def test_archives_hold_every_page(pages, scratch_dir, smallest):
    folder = os.path.join(scratch_dir, "web archive %41")
    manifest = warc.write_warc(pages(PAGES).repartition(3), folder, smallest_revisit=smallest, chunk=100)
    chunks = warc.read_warc(manifest, chunk=64).collect()
    assert max(len(c.data) for c in chunks) == 64
    found = warc.whole_records(warc.read_warc(manifest)).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == expected(PAGES, smallest)
    texts = {i: (html or "").encode() for i, _, html in PAGES}
    parts = {}
    for c in sorted(chunks, key=lambda c: c.chunk):
        if c.record_type == "response" and c.page_id != 7:  # two records of one name
            parts[c.page_id] = parts.get(c.page_id, b"") + c.data
            assert c.digest_so_far == base64.b32encode(hashlib.sha1(parts[c.page_id]).digest()).decode()
            assert c.bytes_so_far == len(parts[c.page_id])
    assert parts and all(texts[i] == data for i, data in parts.items())
    assert {r.url for r in found if r.page_id in (2, 3)} == {None, "http://a/ X: 3"}


def test_archives_are_plain_gzip_members(pages, scratch_dir):
    warc.write_warc(pages(PAGES[:3]).coalesce(1), scratch_dir)
    data = b"".join(gzip.open(os.path.join(scratch_dir, x)).read() for x in sorted(os.listdir(scratch_dir)) if x.endswith(".gz"))
    assert data.count(b"WARC-Type: response\r\n") == 2 and data.count(b"WARC-Refers-To: <urn:page:2>") == 1
    assert data.endswith(b"\r\n\r\n") and b"WARC-Type: warcinfo" in data


def test_an_empty_table_and_damage(spark, pages, scratch_dir):
    assert warc.whole_records(warc.read_warc(warc.write_warc(pages([])))).count() == 0
    manifest = warc.write_warc(pages([(1, "u", "some text")]), scratch_dir)
    path = manifest.first().archive.removeprefix("file:")
    data = gzip.open(path).read().replace(b"some text", b"some test")
    damaged = os.path.join(scratch_dir, "damaged.warc.gz")
    with gzip.open(damaged, "wb") as out:
        out.write(data)
    with pytest.raises(Exception, match="damaged payload"):
        warc.whole_records(warc.read_warc(spark.createDataFrame([(f"file:{damaged}",)], "archive string"))).collect()
