"""Single WARC 1.1 records, each compressed as its own gzip member so that it can be read by its byte range."""

import base64
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

# The WARC standard's profile URI for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:invalid"
_GZIP, _LEVEL = 16 + zlib.MAX_WBITS, 3
_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    page_id: int | None
    url: str | None


class WarcRecord(NamedTuple):
    """A parsed record. A revisit has no ``payload``; its length and digest are those of the referenced record."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes | None


def compress(data: bytes) -> bytes:
    return zlib.compress(data, _LEVEL, _GZIP)


def decompress(member: bytes) -> bytes:
    return zlib.decompress(member, _GZIP)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode everything except visible ASCII characters in the URL, to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _record(fields, b"software: textkin\r\nformat: WARC File Format 1.1\r\n")


def build_capture_record(
    page: Page, payload: bytes, date: str, original: Page
) -> bytes:
    """Build a response record if ``page`` equals ``original``, otherwise a revisit with only the HTTP headers."""
    digest = payload_digest(payload)
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(*page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if page == original:
        return _record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(*original, digest, date),
        "WARC-Refers-To-Target-URI": encode_target_uri(original.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _record(fields | revisit_fields, http_headers)


def parse_record(member: bytes) -> WarcRecord:
    """Parse a response or revisit record. Raises ``ValueError`` on a length or digest mismatch."""
    fields, body = _parse_headers(decompress(member))
    length = int(fields["content-length"])
    http_headers, payload = _parse_headers(body[:length])
    is_revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if (
        body[length:] != _BLANK_LINE
        or not is_revisit
        and payload_digest(payload) != digest
    ):
        raise ValueError(f"record {fields['warc-record-id']} is damaged")

    ids = [
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    ]
    urls = [
        fields.get(name) for name in ("warc-target-uri", "warc-refers-to-target-uri")
    ]
    urls = [None if url == _PLACEHOLDER_URL else url for url in urls]
    if is_revisit:
        return WarcRecord(
            ids[0],
            urls[0],
            "revisit",
            int(http_headers["content-length"]),
            digest,
            ids[1],
            urls[1],
            None,
        )
    return WarcRecord(
        ids[0], urls[0], fields["warc-type"], len(payload), digest, None, None, payload
    )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = data.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in headers.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _record(fields: dict, block: bytes) -> bytes:
    return compress(
        _format_headers("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
