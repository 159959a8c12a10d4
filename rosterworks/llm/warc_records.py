"""Encode and decode individual WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import re
import uuid

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI, so pages without a URL use this placeholder.
UNKNOWN_TARGET = "about:invalid"

RECORD_FIELDS = (
    "record_id string, record_type string, page_id long, url string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

_BLANK_LINE = b"\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record ID, so that task retries write the same ID."""
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id} {digest}").urn


def encode(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Return the ID and bytes of a response record, or a revisit record if ``refers_to`` is set."""
    digest = payload_digest(payload)
    identifier = record_id(page_id, digest)
    target = _INVALID_HEADER_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", url or UNKNOWN_TARGET
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{identifier}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": f"<{record_id(refers_to, digest)}>",
            "Refers-To-Page-ID": refers_to,
        }
    return identifier, _encode_headers("WARC/1.1", headers) + block + _BLANK_LINE


def decode(record: bytes) -> dict:
    """Parse a record into ``RECORD_FIELDS``. Raise if a response's digest or length is wrong."""
    headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http_headers["Content-Length"])
    is_response = headers["WARC-Type"] == "response"
    if is_response and (payload_digest(payload), len(payload)) != (digest, size):
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} is damaged"
        )
    target = headers["WARC-Target-URI"]
    return {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": None if target == UNKNOWN_TARGET else target,
        "refers_to": None if is_response else int(headers["Refers-To-Page-ID"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )
