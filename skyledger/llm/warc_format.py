"""Serialisation and parsing of WARC 1.1 records (ISO 28500)."""

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Every record requires a target URI, so pages without a URL use this placeholder.
PLACEHOLDER_URI = "about:invalid"

MAX_HEADER_BYTES = 16 << 20
CHUNK_BYTES = 1 << 20

HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def build_page_record(page: Mapping[str, Any], captured_at: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record with only the HTTP header."""
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode() + page["payload"]
    target_uri = PLACEHOLDER_URI if page["url"] is None else page["url"]
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _UNSAFE_URI_CHARS.sub(
            lambda match: quote(match[0]), target_uri
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(page["refers_to"], page["digest"])
        fields["Refers-To-Page-ID"] = page["refers_to"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + HEADER_TERMINATOR
        + block
        + HEADER_TERMINATOR
    )


def split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's header fields and an iterator over its byte chunks.

    Exhaust each iterator before advancing to the next record. Record boundaries come from
    Content-Length, so a payload can safely contain data that looks like a record.
    """
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        header = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            if not (line := stream.readline(MAX_HEADER_BYTES - len(header))):
                raise ValueError("A WARC header does not end")
            header += line
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A WARC record lacks its length")
        yield fields, _iter_record_chunks(
            bytes(header), stream, int(fields["content-length"])
        )


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record into page fields. A revisit has a payload size and digest but no payload."""
    header, _, body = record.partition(HEADER_TERMINATOR)
    fields = _parse_header_fields(header)
    http_header = b""
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(HEADER_TERMINATOR)
    digest_match = re.fullmatch(
        r"sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "")
    )
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(_parse_header_fields(http_header).get("content-length"))
        digest = digest_match and digest_match[1]
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if digest_match and digest_match[1] != digest:
            raise ValueError(
                f"The payload of {fields.get('warc-record-id')} is damaged"
            )
    target_uri = fields.get("warc-target-uri")
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "url": None if target_uri == PLACEHOLDER_URI else target_uri,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _iter_record_chunks(
    header: bytes, stream: BinaryIO, length: int
) -> Iterator[bytes]:
    yield header
    while length:
        if not (chunk := stream.read(min(length, CHUNK_BYTES))):
            raise ValueError("A WARC record is cut off")
        length -= len(chunk)
        yield chunk
    yield HEADER_TERMINATOR


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line into a dict keyed by lowercase field name."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    parts = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t\r") for name, colon, value in parts if colon}


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
