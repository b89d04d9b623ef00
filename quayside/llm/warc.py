"""WARC records of fetched pages, and the records derived from them.

``response_records`` writes each page as a WARC/1.1 response. ``derived_records`` turns
each response into two linked records: *metadata* (title, outgoing links, and the
response's own HTTP headers) and a *conversion* to plain text. Both name the response
in WARC-Refers-To and keep its target, date and payload digest, so a text can always
be traced to the bytes that it came from.

Record ids are derived from the record's content, so a task that runs again writes the
same records. ``write_warc`` stores records as WARC files through Spark's text writer,
wherever Spark can write.

A null page or url counts as empty; a record without a WARC header or of another type
than response gives nothing. Repeated pages give repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import sliced

CRLF = "\r\n"
_BLOCKS = {"p", "div", "br", "li", "ul", "ol", "tr", "table", "h1", "h2", "h3", "h4", "h5", "h6", "article", "section", "nav", "header",
           "footer", "pre", "blockquote", "body", "hr", "dd", "dt", "main", "aside", "form"}
#: Comments, elements whose content isn't shown, tags with their attributes, and declarations.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|title)\b[^>]*>(.*?)(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>
    |<[!?/a-z][^>]*>""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
_HREF = re.compile(r"""(?<![\w-])href\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def record(kind: str, target: str, date: str, content_type: str, block: str, **more: str) -> str:
    """One record without the empty lines that end it; ``more`` names further headers with _ for -."""
    raw = block.encode()
    headers = {"WARC-Type": kind, "WARC-Target-URI": target, "WARC-Date": date, "Content-Type": content_type,
               "WARC-Block-Digest": digest(raw), **{k.replace("_", "-"): v for k, v in more.items()}}
    name = uuid.uuid5(uuid.NAMESPACE_URL, repr(sorted(headers.items())))
    lines = ["WARC/1.1", f"WARC-Record-ID: <urn:uuid:{name}>", *(f"{k}: {v}" for k, v in headers.items() if v), f"Content-Length: {len(raw)}"]
    return CRLF.join(lines) + CRLF * 2 + block


def parse_head(text: str) -> tuple[str, dict[str, str], str]:
    """(first line, headers by lower-case name, rest) of a WARC record or an HTTP message."""
    head, _, rest = text.partition(CRLF * 2)
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head).split(CRLF)
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, rest


def plain_text(page: str, base: str = "") -> tuple[str, str, list[str]]:
    """(title, text, absolute links in order) of a page; blocks are lines and white space is single."""
    page = page.replace("\r", " ").replace("\n", " ")
    parts, title, links, at = [], "", {}, 0
    for markup in _MARKUP.finditer(page):
        parts.append(page[at : markup.start()])
        at = markup.end()
        whole, content, closing, tag, attributes = markup.groups()
        if whole and whole.lower() == "title":
            title = title or " ".join(unescape(content).split())
        elif tag:
            tag = tag.lower()
            if tag in _BLOCKS:
                parts.append("\n")
            if tag == "a" and not closing and (target := _HREF.search(attributes)):
                try:
                    links[urljoin(base, unescape(target[1].strip("\"'")).strip())] = None
                except ValueError:
                    pass  # not a URL
    parts.append(page[at:])
    lines = (" ".join(line.split()) for line in unescape("".join(parts)).split("\n"))
    return title, "\n".join(line for line in lines if line), list(links)


def response_records(pages: DataFrame, date: str) -> DataFrame:
    """(page_id, record) for each row of ``pages`` (page_id, url, html), fetched at ``date`` (ISO, UTC)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            out = []
            for url, html in zip(batch["url"].to_pylist(), batch["html"].to_pylist()):
                body = html or ""
                http = CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(body.encode())}"])
                out.append(record("response", " ".join((url or "").split()), date, "application/http; msgtype=response",
                                  http + CRLF * 2 + body, WARC_Payload_Digest=digest(body.encode())))
            yield pa.RecordBatch.from_arrays([batch["page_id"], pa.array(out, pa.string())], names=["page_id", "record"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(run, "page_id long, record string")


def derived_records(responses: DataFrame) -> DataFrame:
    """The metadata and conversion records of ``responses`` (page_id, record), with their main headers as columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "record"):
            rows = []
            for page_id, source in zip(batch["page_id"].to_pylist(), batch["record"].to_pylist()):
                first, headers, block = parse_head(source or "")
                if not first.startswith("WARC/") or headers.get("warc-type") != "response":
                    continue
                status, http, body = parse_head(block)
                target, origin = headers.get("warc-target-uri", ""), headers.get("warc-record-id", "")
                payload = headers.get("warc-payload-digest") or digest(body.encode())
                title, text, links = plain_text(body, target)
                fields = [("title", title), ("http-status", status), *((f"http-{k}", v) for k, v in http.items()),
                          ("source-payload-digest", payload), *(("outlink", link) for link in links)]
                derived = (("metadata", "application/warc-fields", "".join(f"{k}: {' '.join(v.split())}{CRLF}" for k, v in fields)),
                           ("conversion", "text/plain; charset=utf-8", text))
                for kind, content_type, content in derived:
                    made = record(kind, target, headers.get("warc-date", ""), content_type, content, WARC_Refers_To=origin,
                                  WARC_Source_Payload_Digest=payload)
                    own = parse_head(made)[1]
                    rows.append({"page_id": page_id, "type": kind, "record_id": own["warc-record-id"], "refers_to": origin,
                                 "target_uri": target, "source_digest": payload, "block_digest": own["warc-block-digest"],
                                 "content": content, "record": made})
            yield pa.RecordBatch.from_pylist(rows, _DERIVED)

    return responses.select("page_id", "record").mapInArrow(run, ", ".join(
        f"{f.name} {'long' if f.name == 'page_id' else 'string'}" for f in _DERIVED))


_DERIVED = pa.schema([("page_id", pa.int64()), *((n, pa.string()) for n in (
    "type", "record_id", "refers_to", "target_uri", "source_digest", "block_digest", "content", "record"))])


def write_warc(records: DataFrame, path: str) -> None:
    """Store the column ``record`` as WARC files, gzip-compressed as a whole."""
    records.select("record").write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)
