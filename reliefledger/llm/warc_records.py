"""Serialize, parse and validate individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from datetime import datetime
from urllib.parse import quote

from reliefledger.llm.zstd_frames import ArchiveError

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
# Record types that require a WARC-Target-URI header.
TARGETED_TYPES = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):([^\r\n]*)")
_LINE_FOLD = re.compile(r"\r\n[ \t]+")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")
_HTTP_LENGTH = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\s*$")


def format_record(
    record_id: str, url: str | None, date: str, payload: bytes, refers_to: str | None
) -> bytes:
    """Serialize a response record or, if ``refers_to`` is set, a revisit record with HTTP headers but no payload."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (b"" if refers_to else payload)
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{_escape_uri(record_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url or "about:blank"),
        **(
            {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": f"<{_escape_uri(refers_to)}>",
            }
            if refers_to
            else {}
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [VERSIONS[-1], *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> dict:
    """Parse exactly one record into column values. Raise ``ArchiveError`` on an invalid header, length or digest."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    record_type = headers["warc-type"]
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ArchiveError(
            f"Content-Length is {length}, but {len(body)} bytes follow, the closing blank line included"
        )

    payload = block = body[:length]
    http_headers = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    payload_size = len(payload)
    if record_type == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        payload = None
        payload_size = length_match and int(length_match[1])
    _verify_digest(headers, "warc-block-digest", block)
    # The payload digest covers the full payload, so it cannot be verified for truncated or segmented records.
    is_complete = not headers.keys() & {"warc-truncated", "warc-segment-number"}
    return {
        "record_type": record_type,
        "record_id": headers["warc-record-id"].strip("<>"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": headers.get("warc-target-uri", "").strip("<>") or None,
        "headers": list(headers.items()),
        "payload": payload,
        "payload_bytes": payload_size,
        "payload_digest": _verify_digest(
            headers, "warc-payload-digest", payload if is_complete else None
        ),
    }


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse and validate headers, keyed by lowercase name. Values of repeated headers are joined with commas."""
    version, *lines = _LINE_FOLD.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        raise ArchiveError(f"a record starts with {version[:20]!r}")
    headers = {}
    for line in lines:
        if not (header_match := _HEADER.fullmatch(line)):
            raise ArchiveError(f"{line[:40]!r} is not a header")
        name, value = header_match[1].lower(), header_match[2].strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value

    record_type = headers.get("warc-type")
    required = list(MANDATORY_HEADERS)
    if record_type in TARGETED_TYPES:
        required.append("warc-target-uri")
    if record_type == "revisit":
        required.append("warc-profile")
    if missing := [name for name in required if not headers.get(name)]:
        raise ArchiveError(f"a record lacks {', '.join(missing)}")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise ArchiveError("Content-Length is not a number")
    try:
        datetime.fromisoformat(headers["warc-date"])
    except ValueError:
        raise ArchiveError("WARC-Date is not a date") from None
    return headers


def _verify_digest(
    headers: dict[str, str], header_name: str, content: bytes | None
) -> str | None:
    """Verify a base32 or hex digest header against ``content``, if given, and return it as lowercase hex.

    Return None if the header is missing or its algorithm is unsupported.
    """
    algorithm, _, value = headers.get(header_name, "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content or b"").digest()
    value = value.rstrip("=")
    try:
        is_hex = len(value) == 2 * len(actual)
        expected = (
            bytes.fromhex(value)
            if is_hex
            else base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
        )
    except ValueError:
        raise ArchiveError(f"{header_name} cannot be read") from None
    if content is not None and expected != actual:
        raise ArchiveError(f"{header_name} does not match")
    return expected.hex()


def _escape_uri(uri: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), uri)
