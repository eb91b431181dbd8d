"""Serialization and parsing of individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:unknown:url"
_DOUBLE_CRLF = b"\r\n\r\n"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(name: str, warc_date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": warc_date,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        "warcinfo", headers, b"software: quadrangle\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    warc_date: str,
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is given. The output is deterministic."""
    digest = sha1_base32(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    headers = {
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original is None:
        return _serialise_record(
            "response", headers, http_headers + _DOUBLE_CRLF + payload
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialise_record("revisit", headers, http_headers + _DOUBLE_CRLF)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream. Raise ``ValueError`` on a corrupt record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != _DOUBLE_CRLF
            or headers["WARC-Block-Digest"] != f"sha1:{sha1_base32(block)}"
        ):
            raise ValueError(
                f"record {headers['WARC-Record-ID']} does not match its length and digest"
            )
        if headers["WARC-Type"] != "warcinfo":
            yield _parse_page(headers, block)


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_DOUBLE_CRLF)
    is_response = headers["WARC-Type"] == "response"
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": (
            None
            if headers["WARC-Target-URI"] == _NO_URL
            else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload)
            if is_response
            else int(http_headers.rpartition(b"Content-Length:")[2])
        ),
        "payload_digest": (
            sha1_base32(payload)
            if is_response
            else headers["WARC-Payload-Digest"].removeprefix("sha1:")
        ),
        "payload": payload if is_response else None,
    }


def _serialise_record(record_type: str, headers: dict, block: bytes) -> bytes:
    integrity_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (headers | integrity_headers).items()
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", f"WARC-Type: {record_type}", *lines]).encode()
        + _DOUBLE_CRLF
        + block
        + _DOUBLE_CRLF
    )


def _record_id(*key_parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _encode_uri(url: str | None) -> str:
    """Percent-encode a URL so that embedded line breaks cannot terminate the header."""
    return _NO_URL if url is None else quote(url, safe=string.punctuation)
