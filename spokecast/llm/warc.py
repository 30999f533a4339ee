"""Serialize and parse WARC 1.1 records for web pages, and format their CDXJ index lines."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import re
import string
import uuid
from typing import Any, NamedTuple
from urllib.parse import quote

from spokecast.llm.zip_ranges import CorruptArchiveError

RESPONSE, REVISIT = "response", "revisit"
REVISIT_MIME = "warc/revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class Page(NamedTuple):
    """A page to archive. For a revisit, ``original_id`` and ``original_url`` identify the original."""

    page_id: int | None
    url: str | None
    payload: bytes
    digest: str
    original_id: int | None
    original_url: str | None


class WarcRecord(NamedTuple):
    """A parsed WARC record. The payload excludes any HTTP headers."""

    page_id: int | None
    url: str | None
    record_type: str | None
    refers_to: int | None
    payload: bytes


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII so the URL is safe in a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_encode_target_uri(url)} {page_id} {digest}').urn}>"


def format_record(page: Page, captured_at: dt.datetime) -> bytes:
    """Serialize a page as a response record, or as a revisit record with HTTP headers only.

    Page ids are stored in WARC extension fields.
    """
    is_revisit = page.original_id is not None
    block = _HTTP_HEADER_TEMPLATE % len(page.payload) + (
        b"" if is_revisit else page.payload
    )
    fields: dict[str, Any] = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page.page_id, page.url, page.digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                page.original_id, page.original_url, page.digest
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page.original_url),
            "WARC-Refers-To-Date": fields["WARC-Date"],
            "Refers-To-Page-ID": page.original_id,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def format_index_line(page: Page, captured_at: dt.datetime, **location: Any) -> str:
    """Format a CDXJ line with the SURT-style URL key, capture timestamp and record location."""
    url = _encode_target_uri(page.url)
    host, path = re.fullmatch(r"(?:\w+://)?([^/?#]*)([^#]*).*", url.lower()).groups()
    mime = "text/html" if page.original_id is None else REVISIT_MIME
    entry = {"url": url, "mime": mime, "status": 200, "digest": f"sha256:{page.digest}"}
    # Escape "!" because CDXJ reserves a leading exclamation mark for metadata lines.
    labels = host.replace("!", "%21").split(".")
    key = f"{','.join(reversed(labels))}){path or '/'}"
    return f"{key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry | location)}\n"


def parse_record(raw: bytes) -> WarcRecord:
    """Parse a single WARC record, decompressing it first if it is gzipped."""
    data = gzip.decompress(raw) if raw.startswith(_GZIP_MAGIC) else raw
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise CorruptArchiveError(
            "The index points at something other than a whole WARC record"
        )
    block = body[: int(length)]
    is_http = fields.get("content-type", "").startswith("application/http")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    url = fields.get("warc-target-uri")
    record_type = fields.get("warc-type")
    return WarcRecord(page_id, url, record_type, refers_to, payload)
