"""Metadata and plain-text records derived from stored web responses (WARC).

An archive keeps each response as it came. For text work two derived records are added to it: a
``conversion`` record with the page's plain text, and a ``metadata`` record that describes the page.
Both name the response they were made from, so that every text can be traced to its source.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts of a page that hold no text of its own, and tags that end a line.
_HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|head)\b", re.I)
_BREAK = re.compile(r"<(?:br|/?(?:p|div|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|blockquote|pre))\b[^>]*>",
                    re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_TITLE_END = re.compile("</title", re.I)
_LANGUAGE = re.compile(r"\blang=[\"']?([A-Za-z-]+)", re.I)
_LINK = re.compile(r"\bhref=[\"']?([^\"'\s>]+)", re.I)
_SPACES = re.compile(r"[^\S\n]+")

FIELDS = ("warc_type string, record_id string, refers_to string, target_uri string, date string, "
          "content_type string, content_length long, block_digest string, source_payload_digest string, "
          "source_headers string, content string")


def digest(data: bytes) -> str:
    """The labelled digest that WARC headers use: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _without_hidden(page: str) -> str:
    """A page without its comments, scripts and the like; one that never ends hides nothing.

    Each kind of end is looked for in vain at most once, so the time grows with the page's length.
    """
    shown, at, found, endless = [], 0, _HIDDEN.search(page), set()
    while found:
        kind, go_on = (found[1] or "").lower(), found.end()
        if kind not in endless:
            end = re.compile(f"</{kind}\\s*>" if kind else "-->", re.I).search(page, go_on)
            if end:
                shown.append(page[at:found.start()])
                at = go_on = end.end()
            else:
                endless.add(kind)
        found = _HIDDEN.search(page, go_on)
    return " ".join([*shown, page[at:]])


def _split_tags(page: str) -> tuple[str, str]:
    """A page up to its last tag end, and the rest, which has no tags but may have many beginnings of some."""
    end = page.rfind(">") + 1
    return page[:end], page[end:]


def plain_text(page: str) -> str:
    """The readable text of an HTML page, one line for each block."""
    tagged, rest = _split_tags(_without_hidden(page))
    text = _TAG.sub("", _BREAK.sub("\n", tagged)) + rest
    lines = (_SPACES.sub(" ", line).strip() for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def page_facts(page: str, uri: str) -> str:
    """Title, language and outgoing links of a page as header-like lines."""
    first, links = {}, {}
    for tag in _TAG.finditer(_split_tags(page)[0]):
        name = re.match(r"<(html|title|a)\b", tag[0], re.I)
        if name and name[1].lower() == "a":
            links |= dict.fromkeys(_LINK.findall(tag[0])[-1:])
        elif name:
            first.setdefault(name[1].lower(), tag)
    title, language = "", _LANGUAGE.search(first["html"][0]) if "html" in first else None
    if "title" in first and (end := _TITLE_END.search(page, first["title"].end())):
        title = " ".join(html.unescape(page[first["title"].end():end.start()]).split())
    facts = [("title", title), ("language", language[1] if language else "")]
    for link in links:
        try:
            facts.append(("outlink", urljoin(uri, html.unescape(link))))
        except ValueError:  # an address that is no address, such as http://[
            continue
    return "".join(f"{name}: {value}\r\n" for name, value in facts if value)


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records, ``conversion`` and ``metadata``, for each row of ``responses``.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``http_headers`` and ``body`` (text).
    A derived record refers to its response, keeps the response's address, date, HTTP headers and
    payload digest, and has a digest of its own block. Its id follows from the response's id and its
    type, so a repeated run gives the same records. A null or empty body gives records with an empty
    text; other nulls stay null. Repeated responses each give their records.
    """
    columns = ["record_id", "target_uri", "date", "http_headers", "body"]
    names = [f.split()[0] for f in FIELDS.split(", ")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for source, uri, date, headers, body in zip(*(batch.column(c).to_pylist() for c in columns)):
                page = body or ""
                payload = digest(page.encode())
                for kind, type_, content in (
                        ("conversion", "text/plain; charset=UTF-8", plain_text(page)),
                        ("metadata", "application/warc-fields", page_facts(page, uri or ""))):
                    block = content.encode()
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{source or payload} {kind}")
                    out.append((kind, f"<urn:uuid:{name}>", source, uri, date, type_, len(block),
                                digest(block), payload, headers, content))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if n == "content_length" else pa.string())
                     for n, c in zip(names, zip(*out))], names)

    return responses.select(*[F.col(c).cast("string").alias(c) for c in columns]).mapInArrow(task, FIELDS)


def record_text(record: dict) -> str:
    """A derived record as it stands in a WARC file."""
    headers = [("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
               ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"),
               ("Content-Type", "content_type"), ("Content-Length", "content_length")]
    lines = [f"{name}: {record[field]}\r\n" for name, field in headers if record[field] is not None]
    return "WARC/1.1\r\n" + "".join(lines) + "\r\n" + record["content"] + "\r\n\r\n"
