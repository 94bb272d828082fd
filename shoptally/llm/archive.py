"""Derived records of a web archive: metadata and plain text of its responses.

Every HTML response yields a metadata record and, if it has text, a conversion
record. Both refer to the response by its record id and repeat its target, date and
digests, so a derivative can be traced to the capture it was made from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.plain_text import html_to_text

RESPONSE = "record_id string, target_uri string, date string, block binary, block_digest string, payload_digest string"
RECORD = ("struct<record_type:string,record_id:string,refers_to:string,content_type:string,block_digest:string,"
          "content_length:long,block:string,source_payload_digest:string>")
FIELDS = ("record_type", "record_id", "refers_to", "content_type", "block_digest", "content_length", "block")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_TITLE = re.compile(r"<title\b[^<>]*>", re.I)
_TITLE_END = re.compile(r"</title\s*>", re.I)
_LINK = re.compile(r"""<a\s[^<>]*?\bhref\s*=\s*["']?([^"'\s>]+)""", re.I)
_NAMES = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard's name space for URLs


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)], payload


def plain_payload(headers: list[tuple[str, str]], payload: bytes) -> bytes:
    """The payload without chunks and compression; as it is where it does not hold what its headers say."""
    coding = {name.lower(): value.lower() for name, value in headers}
    if "chunked" in coding.get("transfer-encoding", ""):
        parts, at = [], 0
        while (line_end := payload.find(b"\r\n", at)) >= 0:
            try:
                size = int(payload[at:line_end].split(b";")[0], 16)
            except ValueError:
                break
            parts.append(payload[line_end + 2 : line_end + 2 + size])
            at = line_end + 4 + size
            if size <= 0:
                break
        # Archives often store a payload whose chunks were already joined.
        payload = b"".join(parts) or payload
    if coding.get("content-encoding", "") in ("gzip", "x-gzip", "deflate"):
        for window in (47, -15):  # with a gzip or zlib header, or bare
            try:
                return zlib.decompressobj(window).decompress(payload)
            except zlib.error:
                continue
    return payload


def page_title(page: str) -> str | None:
    opened = _TITLE.search(page)
    closed = opened and _TITLE_END.search(page, opened.end())
    return " ".join(html.unescape(page[opened.end() : closed.start()]).split()) if closed else None


def one_line(value: str) -> str:
    """A line end inside a field would begin a new one."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def decode_page(content_type: str, payload: bytes) -> str:
    """The page as text, by the charset of its header or, failing that, of its first kilobyte."""
    for source in (content_type.encode("latin-1", "replace"), payload[:1024]):
        if found := _CHARSET.search(source):
            try:
                return payload.decode(found[1].decode(), "replace")
            except LookupError:
                continue
    return payload.decode("utf-8", "replace")


def derive_records(record_id: str | None, target: str | None, block: bytes | None, block_digest: str | None,
                   payload_digest: str | None) -> list[tuple]:
    """The records made from one response, in the order of the fields of ``RECORD``."""
    if block is None:
        return []
    status, headers, payload = split_response(block)
    content_type = next((v for n, v in headers if n.lower() == "content-type"), "")
    if "html" not in content_type.lower():
        page, text = "", ""
    else:
        page = decode_page(content_type, plain_payload(headers, payload))
        text = html_to_text(page)
    payload_digest = payload_digest or sha1(payload)
    fields = [("source-status", status), *((f"source-header", f"{n}: {v}") for n, v in headers),
              ("source-block-digest", block_digest or sha1(block)), ("source-payload-digest", payload_digest)]
    if (title := page_title(page)) is not None:
        fields.append(("title", title))
    fields += [("outlink", html.unescape(link)) for link in dict.fromkeys(_LINK.findall(page))]
    made = [("metadata", "application/warc-fields", "".join(f"{n}: {one_line(v)}\r\n" for n, v in fields))]
    if text:
        made.append(("conversion", "text/plain; charset=utf-8", text))
    out = []
    for kind, mime, content in made:
        data = content.encode("utf-8", "replace")
        name = f"<urn:uuid:{uuid.uuid5(_NAMES, f'{kind} {record_id} {target}')}>"
        out.append((kind, name, record_id, mime, sha1(data), len(data), content, payload_digest))
    return out


def derivatives(responses: DataFrame) -> DataFrame:
    """One row per derived record, with its source's target_uri, date and digests.

    ``responses`` has the columns of ``RESPONSE``; ``block`` is the HTTP message.
    Digests that a response lacks are computed from its bytes as stored; text and links
    come from the payload without chunks and compression. A response without block yields
    nothing, one that is no HTML or has no text yields metadata only. Ids depend on
    the source's id and target alone, so a second run gives the same records.
    """

    def derive(ids: pd.Series, targets: pd.Series, blocks: pd.Series, digests: pd.Series, payloads: pd.Series) -> pd.Series:
        return pd.Series([derive_records(*row) for row in zip(ids, targets, blocks, digests, payloads)], dtype=object)

    made = F.pandas_udf(derive, f"array<{RECORD}>")("record_id", "target_uri", "block", "block_digest", "payload_digest")
    return (responses.select("target_uri", "date", F.explode(made).alias("made"))
            .select(*[f"made.{c}" for c in FIELDS], "target_uri", "date", "made.source_payload_digest"))


def record_text() -> Column:
    """A derived record as it stands in a WARC file, without the two line ends that close it."""
    field = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    return F.concat(F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", F.col("record_id")),
                    field("WARC-Refers-To", F.col("refers_to")), field("WARC-Target-URI", F.col("target_uri")),
                    field("WARC-Date", F.col("date")), field("WARC-Block-Digest", F.col("block_digest")),
                    field("Content-Type", F.col("content_type")),
                    field("Content-Length", F.col("content_length").cast("string")), F.lit("\r\n"), F.col("block"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one per task."""
    (records.select(record_text().alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
