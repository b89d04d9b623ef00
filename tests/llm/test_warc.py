"""WARC records of made-up pages."""

import gzip
from pathlib import Path

from quayside.llm.warc import derived_records, digest, parse_head, plain_text, response_records, write_warc

PAGE = ("<html><head><title>A &amp; B</title><style>p{}</style></head><body><script>var t='</p>';</script><p>Über <b>al</b>l</p>"
        "<a href='/x?y=1'>link</a><a href='http://[bad'>bad</a><p>end\r\n\r\nWARC/1.1 no record")


def records_of(data: bytes):
    """Cut a WARC file by the lengths that its records state."""
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = parse_head(head.decode())[1]
        size = int(headers["content-length"])
        assert rest[size : size + 4] == b"\r\n\r\n"
        yield headers, rest[:size]
        data = rest[size + 4 :]


def test_plain_text_and_links():
    title, text, links = plain_text(PAGE, "http://a.example/b/")
    assert (title, text) == ("A & B", "Über all\nlinkbad\nend WARC/1.1 no record") and links == ["http://a.example/x?y=1"]
    assert plain_text("") == ("", "", []) and plain_text("a < b <p") [1].startswith("a < b")


def test_derived_records_refer_to_their_response(spark, scratch):
    rows = [(1, "http://a.example/b", PAGE, 0), (2, None, None, 1), (2, None, None, 1), (3, "x\r\ny: z", "text " * 100_000, 2)]
    responses = response_records(spark.createDataFrame(rows, "page_id long, url string, html string, record int"), "2019-01-01T00:00:00Z")
    derived = derived_records(responses).collect()
    sources = {r["page_id"]: r["record"] for r in responses.collect()}
    assert sorted((r["page_id"], r["type"]) for r in derived) == sorted((p, t) for p in (1, 2, 2, 3) for t in ("conversion", "metadata"))
    for r in derived:
        _, headers, block = parse_head(sources[r["page_id"]])
        body = parse_head(block)[2]
        assert r["refers_to"] == headers["warc-record-id"] and r["source_digest"] == digest(body.encode()) == headers["warc-payload-digest"]
        assert r["block_digest"] == digest(r["content"].encode())
    write_warc(responses.unionByName(derived_records(responses).select("page_id", "record")), f"{scratch}/warc")
    stored = [r for f in Path(scratch, "warc").glob("*.gz") for r in records_of(gzip.decompress(f.read_bytes()))]
    assert len(stored) == 12 and all(digest(block) == h["warc-block-digest"] for h, block in stored)
    known = {h["warc-record-id"] for h, _ in stored if h["warc-type"] == "response"}
    assert all(h["warc-refers-to"] in known for h, _ in stored if h["warc-type"] != "response")


def test_other_records_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "WARC/1.1\r\nWARC-Type: request\r\n\r\n")], "page_id long, record string")
    assert derived_records(rows).count() == 0
    assert response_records(spark.createDataFrame([], "page_id long, url string, html string"), "2019-01-01T00:00:00Z").count() == 0
