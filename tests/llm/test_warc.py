"""Archives against the pages they were written from. All pages are made up."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from parley.llm import warc

PAGES = [
    (5, "http://a.example/5", "<p>same</p>"), (3, "http://a.example/3", "<p>same</p>"), (3, None, "<p>same</p>"),
    (9, "http://b.example/9 x\r\ny", "<p>same</p>"), (1, "http://b.example/1", ""), (2, "", None), (None, "http://c.example/", "<p>same</p>"),
    (7, "http://b.example/7", "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\né"), (8, "http://c.example/8", "long é " * 200_000),
]
SCHEMA = "page_id long, url string, html string, payload string, digest string"


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*page, "clash", "clash") for page in PAGES], SCHEMA).repartition(3)


def digest(html):
    return "sha1:" + base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_round_trip(spark, pages, scratch, compression):
    warc.write_archives(pages, f"{scratch}/a", compression=compression)
    got = [(row.record_id, row.record_type, row.refers_to, row.payload_bytes, row.payload_digest, row.payload and bytes(row.payload))
           for row in warc.read_archives(spark, f"{scratch}/a").collect()]
    want = []
    for number, _, html in PAGES:
        first = {"<p>same</p>": 3, "": 1}.get(html or "")
        revisit = None not in (number, first) and number > first
        body = (html or "").encode()
        want.append((f"urn:page:{'' if number is None else number}", "revisit" if revisit else "response", f"urn:page:{first}" if revisit else None,
                     len(body), digest(html), None if revisit else body))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_filters_reach_the_reader(spark, pages, scratch):
    warc.write_archives(pages, f"{scratch}/a", min_bytes=1)
    rows = warc.read_archives(spark, f"{scratch}/a", payload=False)
    assert rows.columns[-1] == "payload_bytes"
    some = rows.where("record_type = 'response' and target_uri like 'http://b.example/%' and payload_bytes > 0")
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "(payload_bytes" in plan and "isnotnull(record_type" not in plan
    assert [row.record_id for row in some.collect()] == ["urn:page:7"]
    assert rows.where("record_type in ('revisit', 'metadata')").count() == 2  # empty payloads are below min_bytes
    assert rows.where("target_uri is null").count() == 1


def test_foreign_archive(spark, scratch):
    record = b"WARC/1.0\r\nwarc-type:  %s\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Type: text/plain\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    members = [gzip.compress(record % (kind, k, len(body), body)) for k, (kind, body) in enumerate([(b"warcinfo", b"a: b\r\n\r\n"), (b"resource", b"")])]
    Path(scratch, "x.warc.gz").write_bytes(b"".join(members))
    rows = warc.read_archives(spark, f"{scratch}/x.warc.gz").collect()
    assert [(row.record_type, row.record_id, row.payload_bytes, bytes(row.payload)) for row in rows] == [("warcinfo", "urn:x:0", 8, b"a: b\r\n\r\n"), ("resource", "urn:x:1", 0, b"")]


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/a")
    assert warc.read_archives(spark, f"{scratch}/a").count() == 0
