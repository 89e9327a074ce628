"""Serialize and parse WARC 1.1 ``response`` and ``revisit`` records."""

import base64
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import Any
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, "
    "payload binary, payload_digest string, refers_to string"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"


def format_record(page: Mapping[str, Any], warc_date: str) -> tuple[str, bytes]:
    """Return a page's record ID and serialized record: a revisit if ``original`` is set, otherwise a response."""
    digest = page["payload_digest"]
    original = page["original"]
    record_id = _record_id(page, digest)
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(original, digest)}>",
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["n_bytes"]},
    )
    payload = b"" if original else page["payload"]
    warc_headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http_headers) + len(payload),
    }
    return record_id, b"".join(
        [_format_headers("WARC/1.1", warc_headers), http_headers, payload, _BLANK_LINE]
    )


def parse_records(data: bytes) -> Iterator[dict[str, Any]]:
    """Parse concatenated records into rows of :data:`RECORD_SCHEMA`.

    Records are delimited by ``Content-Length``, so payloads may contain arbitrary bytes.
    """
    offset = 0
    while offset < len(data):
        block_start = data.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
        version, *header_lines = (
            data[offset : block_start - len(_BLANK_LINE)].decode().split("\r\n")
        )
        headers = dict(line.split(": ", 1) for line in header_lines)
        block_end = block_start + int(headers["Content-Length"])
        if not version.startswith("WARC/") or not data.startswith(
            _BLANK_LINE, block_end
        ):
            raise ValueError(f"no whole WARC record at offset {offset}")
        is_revisit = headers["WARC-Type"] == "revisit"
        url = headers["WARC-Target-URI"]
        yield {
            "record_id": headers["WARC-Record-ID"].strip("<>"),
            "record_type": headers["WARC-Type"],
            "page_id": (
                int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
            ),
            "url": None if url == _PLACEHOLDER_URL else url,
            "payload": (
                None
                if is_revisit
                else data[
                    data.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : block_end
                ]
            ),
            "payload_digest": base64.b32decode(
                headers["WARC-Payload-Digest"].removeprefix("sha1:")
            ).hex(),
            "refers_to": headers["WARC-Refers-To"].strip("<>") if is_revisit else None,
        }
        offset = block_end + len(_BLANK_LINE)


def _record_id(page: Mapping[str, Any], digest: str) -> str:
    """Derive a deterministic ID from the content, so a revisit can reference a response written by another task."""
    return uuid.uuid5(
        uuid.NAMESPACE_URL, repr((page["page_id"], page["url"], digest))
    ).urn


def _encode_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def _format_headers(start_line: str, headers: Mapping[str, Any]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE
