"""Derived web-archive records: metadata and plain text of stored responses.

Each response gives a `metadata` record (title, language, links, and the
response's own status and type) and a `conversion` record with its text.
Both name the response they come from and repeat its address, date and
payload digest; each has a digest of its own block.  Records are WARC/1.1,
complete with headers, so that joining their bytes gives a valid file.

A response without an address gets records without WARC-Target-URI; a null
payload is an empty one and gives records with empty blocks of text; a
repeated response gives repeated records with equal ids.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.tables import corpus_table

# A comment or a tag.  One that never ends reaches to the end of the page, so
# each character is read once.
_MARKUP = re.compile(r"<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)"
                     r"|[/!?][^>]*+(?:>|\Z))", re.S)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]++)\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s>]++))")
_HIDDEN = {"script", "style", "template", "noscript", "svg", "head"}
# Markup in these is text; only their own closing tag ends them.
_RAW = {name: re.compile(rf"</{name}\b", re.I) for name in ("script", "style", "title")}
_LINES = set("p div br hr li ul ol dl dt dd h1 h2 h3 h4 h5 h6 tr table section article aside header footer nav main form "
             "blockquote pre figure figcaption title".split())
_CELLS = {"td", "th"}
_LINKS = {"a", "img", "link"}

RECORD_SCHEMA = ("record_id string, warc_type string, refers_to string, target_uri string, date string, "
                 "payload_digest string, block_digest string, content string, record binary")


class Page(NamedTuple):
    """What the records tell about a page."""

    text: str
    title: str | None
    language: str | None
    links: list[tuple[str, str, str]]


def read_page(page: str) -> Page:
    """Visible text (a line per block), title, language and visible links of
    a page, in one pass.

    An element that hides its content does so up to its closing tag or the
    end of the page; a head ends with the body's tag at the latest.
    """
    text, links, title, language, hidden, at = [], [], None, None, [], 0
    while found := _MARKUP.search(page, at):
        if not hidden:
            text.append(page[at:found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if name in _LINES and not hidden:
            text.append("\n")
        elif (name in _CELLS or name in ("script", "style") or found[0].startswith("<!--")) and not hidden:
            text.append(" ")
        if found[1]:
            if name in hidden:
                del hidden[hidden.index(name):]
                text.append(" ")
            continue
        if name in _RAW:
            end = _RAW[name].search(page, at)
            content = page[at:end.start() if end else len(page)]
            if name == "title":
                title = title or " ".join(html.unescape(content).split())
                if not hidden:
                    text.append(content)
            at += len(content)
        elif name in _HIDDEN and not found[3].endswith("/"):
            if name not in hidden:
                hidden.append(name)
        elif name == "body" and hidden == ["head"]:
            hidden = []
        elif name == "html" and not language:
            language = next((a[2] or a[3] or a[4] for a in _ATTRIBUTE.finditer(found[3]) if a[1].lower() == "lang"), None)
        elif name in _LINKS and not hidden:
            links += [(name, a[1].lower(), a[2] or a[3] or a[4] or "") for a in _ATTRIBUTE.finditer(found[3])
                      if a[1].lower() in ("href", "src")][:1]
    if not hidden:
        text.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(text)).split("\n"))
    return Page("\n".join(line for line in lines if line), title, language, links)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def metadata_fields(page: Page, address: str | None, source: list[tuple[str, str]]) -> str:
    """The response's own fields, title, language and links as name: value lines."""
    fields = [*source, *((name, value) for name, value in (("title", page.title), ("language", page.language)) if value)]
    for tag, attribute, value in page.links:
        link = html.unescape(value).strip()
        try:
            link = urljoin(address or "", link)
        except ValueError:  # a malformed address is kept as written
            pass
        fields.append(("outlink", f"{' '.join(link.split())} {tag}/@{attribute}"))
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def serialize(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A whole record: headers that have a value, the block and its length."""
    lines = [f"{name}: {value}" for name, value in [*headers, ("Content-Length", str(len(block)))] if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def derived_records(record_id: str, address: str | None, date: str, payload: str | None, status: int | None,
                    content_type: str | None) -> Iterator[tuple]:
    """The metadata and the conversion record of one response."""
    page = read_page(payload or "")
    address = address and " ".join(address.split())
    payload_digest = digest((payload or "").encode())
    source = [("http-status", str(status))] if status is not None else []
    source += [("http-content-type", content_type)] if content_type else []
    for kind, media, content in (("metadata", "application/warc-fields", metadata_fields(page, address, source)),
                                 ("conversion", "text/plain; charset=utf-8", page.text)):
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_id + kind)}>"
        block = content.encode()
        headers = [("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Refers-To", record_id),
                   ("WARC-Target-URI", address), ("WARC-Date", date), ("WARC-Refers-To-Date", date),
                   ("WARC-Source-Payload-Digest", payload_digest), ("WARC-Block-Digest", digest(block)),
                   ("Content-Type", media)]
        yield (own_id, kind, record_id, address, date, payload_digest, digest(block), content,
               serialize(headers, block))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response.  `responses` has `key` (any number that
    is handed through), `record_id`, `target_uri`, `date`, `payload`,
    `http_status` and `content_type`."""
    columns = ["key", "record_id", "target_uri", "date", "payload", "http_status", "content_type"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = [(row[0], *record) for row in batch.iloc[at:at + 500].astype(object).where(
                    batch.iloc[at:at + 500].notna(), None).itertuples(index=False)
                    for record in derived_records(*row[1:])]
                yield pd.DataFrame(rows, columns=["key", *(c.split()[0] for c in RECORD_SCHEMA.split(", "))])
    return responses.select(*columns).mapInPandas(run, f"key long, {RECORD_SCHEMA}")


def crawled_responses(pages: DataFrame) -> DataFrame:
    """Stored pages as responses: their id follows from key and address, their
    date is when the page's file was stored.  Status and type are not known."""
    name = F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), "url"))
    record_id = F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    return pages.select(
        F.col("page_id").cast("long").alias("key"), record_id.alias("record_id"), F.col("url").alias("target_uri"),
        F.date_format("stored_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), F.col("html").alias("payload"),
        F.lit(None).cast("int").alias("http_status"), F.lit(None).cast("string").alias("content_type"))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and plain-text records of every stored page."""
    pages = corpus_table(spark, tables_dir, "pages", "page_id", "url", "html",
                         F.col("_metadata.file_modification_time").alias("stored_at"))
    return derive_records(crawled_responses(pages)).withColumnRenamed("key", "page_id")
