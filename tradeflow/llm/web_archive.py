"""Derive metadata and plain-text conversion records from WARC response records.

Each response gives a record of type ``metadata`` that refers to it, with what its HTTP headers and page
head say, and one of type ``conversion`` with the page's text.  Images, archives and other binary data, and bodies
in a coding that can't be undone (such as br), have no text and so no conversion record.
Their ids are hashed from the response's id, so a repeated run gives the same records.
Both carry the response's own WARC headers, each under its name with ``Source-`` before it.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame

HIDDEN = re.compile(r"<(script|style|noscript|template|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.I | re.S)
BREAKS = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|nav|header|footer|pre|blockquote)\b"
                    r"[^<>]*>?", re.I)
TAG = re.compile(r"<[!/?a-z][^<>]*>?", re.I)
TITLE = re.compile(r"<title\b[^>]*>([^<]*)", re.I)
LANGUAGE = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
CHUNK = re.compile(rb"[ \t]*([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
ZLIB_FORMATS = {"gzip": [31], "x-gzip": [31], "deflate": [15, -15]}
"""``wbits`` to try for each coding: servers send deflate with and without the zlib header."""
TEXT_TYPE = re.compile(r"\s*(text/|application/(?:[\w.-]+\+)?(?:xml|json)\b)", re.I)
PIECE = 65_536
NAMES = ["record_id", "type", "refers_to", "target_uri", "date", "source_headers", "source_digest",
         "block_digest", "content", "record", "source_warc_headers"]
SCHEMA = ("record_id string, type string, refers_to string, target_uri string, date string, "
          "source_headers map<string,string>, source_digest string, block_digest string, content string, record binary, "
          "source_warc_headers map<string,string>")


def plain_text(page: str) -> str:
    """The text a reader sees, one line per block element, without empty lines."""
    text = html.unescape(TAG.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_http(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-case name (repeated ones joined by commas) and body."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        key = name.strip().lower()
        headers[key] = f"{headers[key]}, {value.strip()}" if key in headers else value.strip()
    return status, headers, body


def _unchunked(body: bytes) -> bytes:
    """The data of all chunks, and what follows a damaged one; a body that is not in chunks (any more) stays as it is."""
    parts, at = [], 0
    while chunk := CHUNK.match(body, at):
        start, size = chunk.end(), int(chunk[1], 16)
        at = start + size
        if not size or body[at:at + 2] not in (b"\r\n", b""):
            at = len(body) if not size else chunk.start()
            break
        parts.append(body[start:at])
        at += 2
    return b"".join(parts) + body[at:]


def _inflated(body: bytes, formats: list[int]) -> bytes:
    """The data of all members, as far as they can be read; a body that is not compressed (any more) stays as it is."""
    for wbits in formats:
        parts, at, ended = [], 0, False
        with suppress(zlib.error):
            while at < len(body):
                stream = zlib.decompressobj(wbits)
                while at < len(body) and not stream.eof:
                    parts.append(stream.decompress(body[at:at + PIECE]))
                    at = min(at + PIECE, len(body)) - len(stream.unused_data)
                ended = ended or stream.eof
        if ended or any(parts):
            return b"".join(parts)
    return body


def unencoded(headers: dict[str, str], body: bytes) -> bytes | None:
    """The body as it was before chunking, gzip and deflate; None if it has any other coding."""
    codings = f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}".lower().split(",")
    for coding in filter(None, map(str.strip, reversed(codings))):
        if coding == "chunked":
            body = _unchunked(body)
        elif coding in ZLIB_FORMATS:
            body = _inflated(body, ZLIB_FORMATS[coding])
        elif coding != "identity":
            return None
    return body


def page_text(headers: dict[str, str], body: bytes) -> str | None:
    """The page as text, or None if it isn't one; a body of no stated type is text if it holds no zero byte."""
    plain, media = unencoded(headers, body), headers.get("content-type", "")
    if plain is None or not (TEXT_TYPE.match(media) if media.strip() else b"\0" not in plain):
        return None
    return _decoded(headers, plain)


def _decoded(headers: dict[str, str], body: bytes) -> str:
    named = CHARSET.search(headers.get("content-type", "")) or CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derived_records(response: dict) -> list[dict]:
    """The metadata record of one response and, if it is text, the conversion record; a null block counts as empty."""
    status, headers, body = parse_http(response["block"] or b"")
    page, warc = page_text(headers, body), dict(response.get("warc_headers") or {})
    source = next((value for name, value in warc.items() if name.lower() == "warc-payload-digest" and value), digest(body))
    title, language = TITLE.search(page or ""), LANGUAGE.search(page or "")
    fields = {"http-status": status, "title": " ".join(html.unescape(title[1]).split()) if title else "",
              "language": language[1] if language else headers.get("content-language", ""),
              "source-payload-digest": source, **{f"http-{name}": value for name, value in headers.items()}}
    contents = {"metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v))}
    if page is not None:
        contents["conversion"] = ("text/plain; charset=utf-8", plain_text(page))
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response['record_id']} {kind}')}>" for kind in contents}
    rows = []
    for kind, (media, content) in contents.items():
        data = content.encode("utf-8", "replace")
        lines = {"WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Date": response["date"],
                 "WARC-Target-URI": response["target_uri"], "WARC-Refers-To": response["record_id"],
                 "WARC-Concurrent-To": ids.get("conversion" if kind == "metadata" else "metadata"),
                 "WARC-Block-Digest": digest(data), "Content-Type": media, "Content-Length": len(data),
                 **{f"Source-{name}": " ".join(value.splitlines()) for name, value in warc.items() if value is not None}}
        head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
        rows.append({"record_id": ids[kind], "type": kind, "refers_to": response["record_id"],
                     "target_uri": response["target_uri"], "date": response["date"],
                     "source_headers": list(headers.items()), "source_digest": source,
                     "block_digest": digest(data), "content": content,
                     "record": head.encode() + b"\r\n" + data + b"\r\n\r\n",
                     "source_warc_headers": list(warc.items())})
    return rows


def derive_records(responses: DataFrame) -> DataFrame:
    """The records derived from each row of ``responses`` (record_id, target_uri, date, block), in one pass.

    ``block`` is the HTTP response with its headers.  ``record`` holds a result's bytes as a WARC file has them.
    An optional column ``warc_headers`` (map of strings) has the response's WARC headers.  Its payload digest is
    kept; without one it is computed from the body as captured.
    """
    kinds = [pa.string()] * 5 + [pa.map_(pa.string(), pa.string())] + [pa.string()] * 3 + [
        pa.binary(), pa.map_(pa.string(), pa.string())]
    schema = pa.schema(list(zip(NAMES, kinds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = [row for response in batch.slice(start, 256).to_pylist() for row in derived_records(response)]
                yield pa.RecordBatch.from_pylist(rows, schema)
    optional = [name for name in ["warc_headers"] if name in responses.columns]
    return responses.select("record_id", "target_uri", "date", "block", *optional).mapInArrow(run, SCHEMA)
