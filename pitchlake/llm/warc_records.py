"""Serialize and parse WARC 1.1 (ISO 28500) records: header fields, a blank line, a content block and two CRLFs."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_RECORD_END = b"\r\n\r\n"

# Standard profile URI for a revisit record whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Special characters left unescaped in a URI. Other unsafe characters, including line breaks, are percent-encoded.
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

# Blocks are copied in chunks of this size.
_CHUNK_BYTES = 1 << 20


class MalformedRecordError(Exception):
    """Raised when the next WARC record in the input is invalid or truncated."""


class Header(NamedTuple):
    """A record's raw header bytes, and its parsed fields keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record containing `payload`, or a revisit record pointing to page `refers_to` if it is set."""
    digest = payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        reference_fields = {
            "WARC-Refers-To": _record_id(refers_to, digest),
            "Refers-To-Page-ID": refers_to,
        }
        fields |= {"WARC-Profile": _REVISIT_PROFILE, **reference_fields}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_END
    )


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next record header, of any length, skipping leading blank lines. Return None at end of stream."""
    while (version_line := stream.readline(_CHUNK_BYTES)).isspace():
        continue
    if not version_line:
        return None
    if not version_line.startswith(b"WARC/"):
        raise MalformedRecordError("no WARC version line")
    raw = bytearray(version_line)
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        raw += line
        if not line:
            raise MalformedRecordError("the header does not end")
    lines = re.sub(r"\r?\n[ \t]+", " ", raw.decode(errors="replace")).split("\n")
    fields = {
        name.lower(): value.strip()
        for name, colon, value in (field.partition(":") for field in lines)
        if colon
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise MalformedRecordError("no Content-Length")
    return Header(bytes(raw + line), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the block after `header` in chunks. Only Content-Length delimits it, so it may embed other records."""
    remaining_bytes = int(header.fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise MalformedRecordError("the block is cut short")
        remaining_bytes -= len(chunk)
        yield chunk


def iter_record_bytes(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    yield header.raw
    yield from read_block(stream, header)
    yield _RECORD_END


def record_to_row(header: Header, block: bytes) -> dict[str, object]:
    """Convert a record to a row.

    Size and digest are computed from the payload. Revisit records have no payload, so theirs come from the headers.
    """
    fields = header.fields
    http_headers = b""
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][:2]
    row = {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id", "")),
        "refers_to": _parse_long(fields.get("refers-to-page-id", "")),
    }
    if row["record_type"] != "revisit":
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload),
        }
    size_match = re.search(rb"(?im)^content-length: *([0-9]{1,18})", http_headers)
    digest = fields.get("warc-payload-digest", "").partition("sha1:")[2]
    return row | {
        "payload": None,
        "payload_bytes": size_match and int(size_match[1]),
        "payload_digest": digest or None,
    }


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a record id, which is deterministic unless `page_id` is None.

    This lets a revisit record refer to a response written by another task.
    """
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')).urn}>"


def _parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )
