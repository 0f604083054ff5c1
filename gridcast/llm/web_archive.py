"""Derive metadata and plain-text records from archived web responses.

Every response gives two further archive records: ``metadata`` lists its
title, description and links as JSON, ``conversion`` holds its visible text.
Both name the response they come from, keep its headers and digest, and
carry a digest of their own block.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value
from gridcast.llm.common import table, texts_for_python

ship_by_value(__name__)

# A head needs no entry: its end tag may be missing, and whatever would show in it ends it.
HIDDEN = {"script", "style", "noscript", "template", "noframes"}
BREAKS = {
    "p", "br", "div", "li", "ul", "ol", "tr", "table", "h1", "h2", "h3", "h4", "h5", "h6", "article", "section", "nav", "header",
    "footer", "aside", "blockquote", "pre", "hr", "main", "form", "dd", "dt", "title", "figure",
}
LINKS = {"a": "href", "link": "href", "img": "src", "script": "src", "iframe": "src", "source": "src", "area": "href", "form": "action"}
LAYOUT = (
    "page_id {page_id}, record_type string, record_id string, refers_to string, target_uri string, content_type string, "
    "content_length long, block_digest string, source_digest string, source_headers string, block string"
)


class PageReader(HTMLParser):
    """Visible text by lines, title, description, base address and links of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.title: list[str] = []
        self.description = self.base = ""
        self.links: list[dict] = []
        self.hidden = self.titled = self.drawn = 0

    def parse_html_declaration(self, i):
        # A marked section means nothing on a web page; browsers take it as a comment up to the next ">".
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def handle_starttag(self, tag, attrs):
        own = {k: v or "" for k, v in attrs}
        if own.get(LINKS.get(tag, "")):
            self.links.append({"path": f"{tag}@{LINKS[tag]}", "url": own[LINKS[tag]]})
        if tag == "meta" and own.get("name", "").lower() == "description":
            self.description = own.get("content", "")
        if tag == "base":
            self.base = self.base or own.get("href", "")
        if tag == "body":
            self.hidden = 0
        self.drawn += tag == "svg"
        # The title of a drawing is neither the page's nor text of the page.
        self.hidden += tag in HIDDEN or (tag == "title" and self.drawn > 0)
        self.titled += tag == "title" and not self.drawn
        if tag in BREAKS:
            self.parts.append("\n")

    def handle_endtag(self, tag):
        if (tag in HIDDEN or (tag == "title" and self.drawn)) and self.hidden:
            self.hidden -= 1
        if tag == "svg" and self.drawn:
            self.drawn -= 1
        if tag == "title" and self.titled:
            self.titled -= 1
        if tag in BREAKS:
            self.parts.append("\n")

    def handle_data(self, data):
        if self.titled:
            self.title.append(data)
        elif not self.hidden:
            self.parts.append(data)

    def text(self) -> str:
        lines = (" ".join(line.split()) for line in "".join(self.parts).split("\n"))
        return "\n".join(filter(None, lines))


def digest(block: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"


def record_uri(*parts: str) -> str:
    """A record id that is the same whenever the same record is made."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(0).join(parts))}>"


def derive(url: str, html: str, headers: str, response_id: str) -> list[tuple]:
    """The metadata and the conversion record of one response, without its page id."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    source = digest(html.encode("utf-8", "surrogatepass"))
    links = []
    for link in reader.links:
        try:
            links.append({**link, "url": urljoin(urljoin(url, reader.base), link["url"])})
        except ValueError:
            links.append(link)
    envelope = {"title": " ".join("".join(reader.title).split()), "description": reader.description, "links": links, "source-headers": headers.splitlines()}
    blocks = (("metadata", "application/json", json.dumps(envelope, ensure_ascii=False)), ("conversion", "text/plain; charset=utf-8", reader.text()))
    rows = []
    for kind, content_type, block in blocks:
        body = block.encode("utf-8", "surrogatepass")
        rows.append((kind, record_uri(kind, response_id), response_id, url, content_type, len(body), digest(body), source, headers, block))
    return rows


def _derived(names):
    def run(frames):
        for frame in frames:
            rows = []
            for page_id, url, html, headers, response_id in frame.itertuples(index=False, name=None):
                url, html, headers = url or "", html or "", headers or ""
                rows += [(page_id, *row) for row in derive(url, html, headers, response_id or record_uri("response", url, digest(html.encode("utf-8", "surrogatepass"))))]
            yield pd.DataFrame(rows, columns=names)

    return run


def derived_records(pages: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for each row of ``pages (page_id, url, html)``.

    Columns ``headers`` (the response's header lines) and ``record_id`` are
    used where the table has them; else headers are empty and the id follows
    from address and content, so that reruns agree. Null addresses and pages
    count as empty and give records with empty blocks. Malformed marks are
    read as browsers do and cost no more than themselves. Repeated rows give
    repeated records; other columns are left out.
    """
    given = [F.col(x) if x in pages.columns else F.lit(None).cast("string").alias(x) for x in ("headers", "record_id")]
    layout = LAYOUT.format(page_id=pages.schema["page_id"].dataType.simpleString())
    names = [part.split()[0] for part in layout.split(", ")]
    return texts_for_python(pages, "page_id", "url", "html", *given).mapInPandas(_derived(names), layout)


def record_bytes(row, date: str) -> bytes:
    """One derived record as a compressed member of an archive file."""
    body = row["block"].encode("utf-8", "surrogatepass")
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Refers-To": row["refers_to"], "WARC-Target-URI": row["target_uri"],
        "WARC-Date": date, "WARC-Block-Digest": row["block_digest"], "Content-Type": row["content_type"], "Content-Length": str(len(body)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n", mtime=0)


def archive_members(records: DataFrame, date: str) -> DataFrame:
    """Derived records as members of archive files: ``record_id, member``; members joined in any order make a valid file."""

    def run(frames):
        for frame in frames:
            yield pd.DataFrame({"record_id": frame["record_id"], "member": [record_bytes(row, date) for row in frame.to_dict("records")]})

    return records.mapInPandas(run, "record_id string, member binary")


def page_derivatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata and plain-text records of all stored pages."""
    return derived_records(table(spark, base_dir, "pages"))
