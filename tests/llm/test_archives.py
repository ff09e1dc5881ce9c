"""ARC archives of both versions become WARC records with the same content."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from regstar.llm import archives

V1_ABOUT = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
V1 = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(V1_ABOUT) + V1_ABOUT
V2_ABOUT = b"2 0 made-up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
V2 = b"filedesc://b.arc 0.0.0.0 20010203 text/plain 200 - - 0 b.arc %d\n" % len(V2_ABOUT) + V2_ABOUT
PAGE = b"HTTP/1.0 200 OK\r\nX: \xe9\r\n\r\n"
# Made-up payloads: one that looks like record headers, bytes that aren't text, none.
TRAP = b"\nWARC/1.1\r\n\r\nhttp://x 1.2.3.4 20010101000000 text/html 5\n" * 30


def v1(url, block, date=b"20010203040506"):
    return url + b" 192.0.2.7 " + date + b" text/html %d\n" % len(block) + block + b"\n"


def v2(url, block):
    return url + b" 192.0.2.8 20020304050607 text/html 200 - - 9 b.arc %d\n" % len(block) + block + b"\n"


@pytest.fixture()
def folder(scratch_dir):
    os.makedirs(f"{scratch_dir}/arc")
    with open(f"{scratch_dir}/arc/a.arc", "wb") as f:
        f.write(V1 + b"\n" + v1(b"http://a/with space", PAGE + TRAP) + v1(b"http://a/2", PAGE + b"\xff\x00" * 600) + v1(b"http://a/3", PAGE) + v1(b"dns:a", b"1.2.3.4"))
    with gzip.open(f"{scratch_dir}/arc/b.arc.gz", "wb") as f:
        f.write(V2 + b"\n" + v2(b"http://b/1", PAGE + TRAP) + v2(b"http://b/2", PAGE))
    return scratch_dir


def test_convert_and_read_back(spark, folder):
    records = archives.read_arc(spark, f"{folder}/arc")
    archives.write_warc(archives.convert(records), f"{folder}/warc")
    found = {r.url or r.type: r for r in archives.read_warc(spark, f"{folder}/warc").collect()}
    kinds = {k: r.type for k, r in found.items()}
    assert kinds == {
        "warcinfo": "warcinfo", "http://a/with space": "revisit", "http://a/2": "response", "http://a/3": "response",
        "dns:a": "resource", "http://b/1": "response", "http://b/2": "response",
    }
    assert found["http://a/with space"].refers_to == found["http://b/1"].record_id
    assert found["http://a/with space"].payload_bytes == len(TRAP)
    assert bytes(found["http://b/1"].block) == PAGE + TRAP and bytes(found["http://a/2"].block) == PAGE + b"\xff\x00" * 600
    assert found["http://a/with space"].payload_sha1 == hashlib.sha1(TRAP).hexdigest()
    assert found["http://a/3"].date == "2001-02-03T04:05:06Z" and found["http://a/3"].payload_bytes == 0
    ids = [r.record_id for r in archives.read_arc(spark, f"{folder}/arc").select("record_id").collect()]
    assert len(set(ids)) == 8 and set(ids) >= {r.record_id for r in found.values()}


def test_headers_are_standard(spark, folder):
    archives.write_warc(archives.convert(archives.read_arc(spark, f"{folder}/arc").filter("url = 'http://a/3'")), f"{folder}/one")
    content = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(f"{folder}/one").collect())
    head, _, rest = gzip.decompress(content).partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    assert lines[0] == "WARC/1.1" and "WARC-Type: response" in lines and f"Content-Length: {len(PAGE)}" in lines
    assert f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(b'').digest()).decode()}" in lines
    assert rest == PAGE + b"\r\n\r\n"


def test_damaged_archives_are_named():
    for content in (b"nonsense\n", b"http://a 1.1.1.1 20010101000000 text/html 99\nshort", b"filedesc://a 0 0 text/plain 5\n7 0 x"):
        with pytest.raises(ValueError, match="bad.arc"):
            list(archives.parse_arc("bad.arc", content))
    assert list(archives.parse_arc("empty.arc", b"")) == []


def test_no_records(spark, folder):
    none = archives.read_arc(spark, f"{folder}/arc").filter(F.lit(False))
    assert archives.convert(none).count() == 0


@pytest.mark.parametrize("end", [b"\r\n", b"\n"])
def test_payloads_follow_headers_with_either_line_end(end):
    # Made-up messages: with a blank line in the payload, without a payload, without a blank line.
    head = end.join([b"HTTP/1.0 200 OK", b"X: y"])
    for rest, payload in ((end + end + b"a\n\nb\r\n\r\nc", b"a\n\nb\r\n\r\nc"), (end + end, b""), (b"", b"")):
        _, found = archives.parse_arc("a.arc", V1 + v1(b"http://a/1", head + rest))
        row = dict(zip((c.split()[0] for c in archives.ARC_SCHEMA.split(", ")), found))
        assert row["http_headers"] == head.decode() and row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_repeated_records_and_clashing_columns(spark, folder):
    records = archives.read_arc(spark, f"{folder}/arc")
    twice = records.unionByName(records).withColumns({"type": F.lit("x"), "refers_to": F.lit(1)})
    archives.write_warc(archives.convert(twice.select(records.columns)), f"{folder}/twice")
    found = archives.read_warc(spark, f"{folder}/twice").groupBy("type").count().collect()
    assert {r.type: r["count"] for r in found}["response"] + {r.type: r["count"] for r in found}["revisit"] == 10
