"""WARC archives: exact round trips, whatever the byte ranges of the readers."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest

from crashlens.llm import web_archive as wa


@pytest.fixture(scope="module")
def pages(spark):
    """Pages made up for the test: equal payloads, nulls, a repeated row, and text that holds a record's start."""
    rng = random.Random(6)
    long = ["<html>" + "".join(rng.choices("abc é\r\n", k=n)) + "</html>" for n in (100, 300, 90_000)]
    bodies = [None, "", "short", "short", "\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08" * 30, "x" * 99, "x" * 99, "y" * 100, "y" * 100]
    bodies += [rng.choice(long) for _ in range(60)]
    rows = [(k, f"http://a/{k}\n" if k % 7 else None, body, "x") for k, body in enumerate(bodies)]
    rng.shuffle(rows)
    return spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, digest string").repartition(3)


@pytest.mark.parametrize("split_bytes", [97, 5000, 8 << 20])
def test_round_trip(pages, split_bytes):
    rows = pages.collect()
    first: dict[bytes, int] = {}
    for row in sorted(rows):
        first.setdefault((row.html or "").encode(), row.page_id)
    found = wa.read_archives(wa.write_archives(pages), split_bytes=split_bytes).collect()
    number = lambda name: None if name is None else int(name.removeprefix("urn:page:"))
    assert sorted(number(r.record_id) for r in found) == sorted(r.page_id for r in rows)
    bodies = {r.page_id: (r.html or "").encode() for r in rows}
    for r in found:
        body = bodies[number(r.record_id)]
        refers_to = first[body] if len(body) >= 100 and first[body] != number(r.record_id) else None
        assert (r.record_type, number(r.refers_to)) == ("response" if refers_to is None else "revisit", refers_to)
        assert (r.payload_bytes, r.payload_digest) == (len(body), f"sha256:{hashlib.sha256(body).hexdigest()}")
        assert r.payload == (body if refers_to is None else None)


def _record(kind: str, name: str, block: bytes, **fields: str) -> bytes:
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", "WARC-Date: 2024-05-01T10:00:00Z"]
    lines += [f"{field.replace('_', '-')}: {value}" for field, value in fields.items()] + [f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n")


@pytest.mark.parametrize("split_bytes", [60, 700, 8 << 20])
def test_archives_of_other_programs(spark, tmp_path, split_bytes):
    """An archive made up for the test, in the form that crawlers write."""
    http = "application/http; msgtype=response"
    sha1 = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    page = b"HTTP/1.1 200\r\ncontent-type:text/html\r\nX-Odd\r\n\r\n<p>\xff one</p>"
    records = [
        _record("warcinfo", "0", b"software: crawler\r\n", Content_Type="application/warc-fields"),
        _record("request", "1", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", Content_Type="application/http; msgtype=request"),
        _record("response", "2", page, warc_target_uri="http://a/", WARC_Payload_Digest=sha1, Content_Type=http),
        _record("revisit", "3", b"HTTP/1.1 200\r\nContent-Length: 12\r\n\r\n", WARC_Refers_To="<urn:uuid:2>", Content_Type=http),
        _record("revisit", "4", b"", WARC_Payload_Digest=sha1),
        _record("metadata", "5", b"fetchTimeMs: 9" * 400),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    size = sum(map(len, records))
    archives = spark.createDataFrame([(f"file://{tmp_path}/crawl.warc.gz", size)], "file string, bytes long")
    found = {r.record_id[-1]: r for r in wa.read_archives(archives, split_bytes=split_bytes).collect()}
    assert [found[k].record_type for k in "012345"] == ["warcinfo", "request", "response", "revisit", "revisit", "metadata"]
    assert (found["2"].payload, found["2"].uri, found["2"].payload_digest) == (b"<p>\xff one</p>", "http://a/", sha1)
    assert (found["3"].payload, found["3"].payload_bytes, found["3"].refers_to) == (None, 12, "urn:uuid:2")
    assert (found["4"].payload_bytes, found["4"].refers_to, found["5"].payload_bytes) == (None, None, 5600)
    assert found["0"].payload == b"software: crawler\r\n" and found["1"].payload == b""


def test_empty_table(pages):
    assert wa.read_archives(wa.write_archives(pages.where("false"))).count() == 0


def test_a_changed_payload_is_noticed():
    row = {"id": 1, "uri": None, "payload": "text", "digest": "0" * 64, "refers_to": None}
    import zlib

    with pytest.raises(ValueError):
        wa.parse_record(zlib.decompress(wa.warc_record(row, "2020-01-01T00:00:00Z"), 31))
