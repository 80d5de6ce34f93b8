"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import uuid
from base64 import b32decode, b32encode
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A page's WARC record. A revisit has no payload and references a response by id and URL."""

    page_id: int | None
    url: str | None
    record_type: str
    digest: str
    payload: bytes | None
    refers_to: int | None
    refers_to_url: str | None


def format_warcinfo(file_name: str, date: str) -> bytes:
    """Serialize the ``warcinfo`` record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _format_record(
        headers, b"software: railtally\r\nformat: WARC File Format 1.1\r\n"
    )


def format_capture(capture: Capture, date: str) -> bytes:
    """Serialize a response or revisit record. Page ids use custom headers, as the spec allows."""
    headers = {
        "WARC-Type": capture.record_type,
        "WARC-Record-ID": _record_id(
            capture.page_id, capture.url, capture.digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": to_target_uri(capture.url),
        "WARC-Payload-Digest": "sha1:"
        + b32encode(bytes.fromhex(capture.digest)).decode(),
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    if capture.record_type == RESPONSE:
        http_header += b"\r\nContent-Length: %d" % len(capture.payload)
        return _format_record(headers, http_header + _BLANK_LINE + capture.payload)
    original_id = _record_id(
        capture.refers_to, capture.refers_to_url, capture.digest, date
    )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": to_target_uri(capture.refers_to_url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": capture.refers_to,
    }
    return _format_record(headers, http_header + _BLANK_LINE)


def parse_capture(record: bytes) -> Capture:
    """Parse a record written by ``format_capture``. URLs keep their ``to_target_uri`` encoding."""
    warc_header, _, body = record.partition(_BLANK_LINE)
    version, *lines = warc_header.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    is_response = headers["WARC-Type"] == RESPONSE
    return Capture(
        page_id=get_int_header("Page-ID"),
        url=headers["WARC-Target-URI"],
        record_type=headers["WARC-Type"],
        digest=b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        payload=body[:length].partition(_BLANK_LINE)[2] if is_response else None,
        refers_to=get_int_header("Refers-To-Page-ID"),
        refers_to_url=headers.get("WARC-Refers-To-Target-URI"),
    )


def to_target_uri(url: str | None) -> str:
    """Percent-encode characters not allowed in a URI. A missing URL becomes ``about:blank``."""
    return quote(url, _URI_PUNCTUATION) if url else "about:blank"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    warc_header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE
