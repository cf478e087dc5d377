"""Metadata and plain-text records derived from archived web responses.

Each response gives two records that refer to it by its record id: one with
its metadata (source headers, digest, title and links, as JSON), and one with
its text, converted from HTML. Record ids are derived from the response's id,
so a repeated run makes the same records.
"""

from __future__ import annotations

import html
import json
import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import urljoin
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import slices

UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"</?([a-z!?][^\s>/]*)[^>]*>", re.I)
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
LINK = re.compile(r"""<a\s[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BREAKS = set("p div br hr li ul ol tr table h1 h2 h3 h4 h5 h6 section article header footer nav aside main title "
             "blockquote pre form option dd dt dl".split())
RECORD = ("record_type string, record_id string, refers_to string, target_uri string, date string, "
          "content_type string, source_headers string, source_digest string, block_digest string, "
          "content_length long, block string")


def digest(content: bytes) -> str:
    """A digest as archive records write it."""
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def marked_up(page: str) -> tuple[str, str]:
    """What a page shows, up to the end of its last tag, and the text after it.

    In the first part every tag is closed, so no search for the end of a tag
    runs through the rest of the page in vain.
    """
    seen = UNSEEN.sub(" ", page)
    end = seen.rfind(">") + 1
    return seen[:end], seen[end:]


def page_text(page: str) -> str:
    """The text a reader sees: one line for each block, without markup, scripts or blank lines."""
    tagged, rest = marked_up(page)
    plain = html.unescape(TAG.sub(lambda tag: "\n" if tag[1].lower() in BREAKS else "", tagged) + rest)
    return "\n".join(filter(None, (" ".join(line.split()) for line in plain.split("\n"))))


def page_metadata(page: str, uri: str) -> dict:
    """Title and absolute links, in the page's order."""
    tagged, _ = marked_up(page)
    start = TITLE.search(tagged)
    end = start and TITLE_END.search(tagged, start.end())
    links = []
    for match in filter(None, (LINK.match(tagged, tag.start()) for tag in TAG.finditer(tagged))):
        link = html.unescape(next(filter(None, match.groups()), "")).strip()
        try:
            links.append(urljoin(uri, link))
        except ValueError:  # not a valid address; kept as it stands
            links.append(link)
    title = " ".join(html.unescape(tagged[start.end():end.start()]).split()) if end else None
    return {"title": title, "links": links}


def derived_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    ``responses`` has ``record_id, target_uri, date, http_headers, payload``,
    all strings, the payload as HTML, and optionally ``payload_digest``, which
    is kept as it is; where it is null or missing it is computed. Nulls count
    as empty; an empty payload gives an empty text. Repeated responses give
    repeated records. Other columns are ignored.
    """
    given = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None).cast("string")
    sources = ["record_id", "target_uri", "date", "http_headers", "payload"]
    rows = responses.select(*sources, given.alias("given"))
    names = [part.split()[0] for part in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            records = []
            for row in batch.to_pylist():
                source, uri, date, headers, payload = [row[c] or "" for c in sources]
                source_digest = row["given"] or digest(payload.encode())
                about = {"headers": headers, "digest": source_digest, **page_metadata(payload, uri)}
                for kind, content_type, block in (
                        ("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
                        ("conversion", "text/plain", page_text(payload))):
                    coded = block.encode()
                    new_id = f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{source} {uri} {kind}')}>"
                    records.append((kind, new_id, source, uri, date, content_type, headers, source_digest,
                                    digest(coded), len(coded), block))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in records], schema=arrow)

    arrow = pa.schema([(n, pa.int64() if n == "content_length" else pa.string()) for n in names])
    return rows.mapInArrow(run, RECORD)


def archive_text() -> Column:
    """A derived record as it stands in an archive file."""
    fields = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
              "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Block-Digest": "block_digest",
              "Content-Type": "content_type", "Content-Length": "content_length"}
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), F.col("block"),
                    F.lit("\r\n\r\n"))
