"""Web archives against the pages they were written from.  All pages are made up."""

import base64
import gzip
import hashlib
from pathlib import Path

from idweave.llm import warc

PAGES = "url string, page_id long, html string, record_id string"


def pages_of(spark):
    long = "<p>Größe</p>" * 20_000
    rows = [("https://a.example/1", 1, "<p>one</p>", "x"), ("https://a.example/2", 2, "<p>one</p>", "x"), (None, 3, "<p>one</p>", None)]
    rows += [("https://b.example/ä b\r\nX: y", 4, long, "x"), ("https://b.example/5", 5, long, "x"), ("c", 6, long[:-1], "x")]
    rows += [("d", 7, None, "x"), ("e", 8, "", "x"), ("f", 9, "WARC/1.1\r\n\r\n", "x"), ("g", None, "nameless", "x")]
    rows += [("h", 10, "twice", "x")] * 2 + [("i", 11, "x" * 64, "x"), ("j", 12, "y" * 65, "x")]
    return spark.createDataFrame(rows, PAGES).repartition(3)


def expected(rows, least=0):
    out = []
    for r in rows:
        data = (r.html or "").encode()
        same = [x.page_id for x in rows if (x.html or "") == (r.html or "")]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append([r.page_id, len(data), digest, max(same, key=lambda i: -1 if i is None else i), len(same)])
    done, records = set(), []
    for page, size, digest, best, n in sorted(out, key=str):
        first = page == best and digest not in done
        if first:
            done.add(digest)
        keep = first or size < least
        records.append((page, size, digest, "response" if keep else "revisit", None if keep else best))
    return sorted(records, key=str)


def test_archives_round_trip_in_chunks(spark, scratch):
    pages = pages_of(spark)
    rows = pages.collect()
    archives = warc.write_archives(pages, f"{scratch}/a", chunk_bytes=64)
    assert sorted(map(tuple, warc.read_records(archives).collect()), key=str) == expected(rows)
    payloads = {}
    for r in sorted(warc.read_payloads(archives, 1000).collect(), key=lambda r: (str(r.record_id), r.chunk)):
        payloads[r.record_id] = payloads.get(r.record_id, b"") + r.data
        assert len(r.data) <= 1000
    assert {hashlib.sha1(p).digest() for p in payloads.values() if p} == {hashlib.sha1(r.html.encode()).digest() for r in rows if r.html}
    # Chunk size changes no byte, and short payloads can be kept out of revisits.
    whole = warc.write_archives(pages, f"{scratch}/b", min_revisit_bytes=11)
    assert sorted(map(tuple, warc.read_records(whole).collect()), key=str) == expected(rows, 11)


def test_archives_follow_the_format(spark, scratch):
    warc.write_archives(pages_of(spark).where("page_id = 4"), scratch, date="2026-12-31T00:00:00Z")
    [file] = Path(scratch).glob("*.warc.gz")
    head, http, payload = gzip.decompress(file.read_bytes()).split(b"\r\n\r\n", 2)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"\r\nX: y" not in head
    size = int(head.rsplit(b"Content-Length: ", 1)[1].split(b"\r\n")[0])
    assert payload.endswith(b"</p>\r\n\r\n") and size == len(http) + 4 + len(payload) - 4


def test_no_pages_no_archives(spark, scratch):
    archives = warc.write_archives(pages_of(spark).limit(0), scratch)
    assert archives.count() == 0 and warc.read_records(archives).count() == 0
