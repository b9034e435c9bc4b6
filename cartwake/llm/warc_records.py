"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_URL_PATTERN = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_COMPRESSION_LEVEL = 3
_READ_CHUNK_BYTES = 16 * 1024


class Capture(NamedTuple):
    """Metadata for one page fetch. `date` is an ISO 8601 timestamp in UTC."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for use in a header, or `about:blank` if it is missing."""
        return quote(self.url or "about:blank", _URI_CHARACTERS)

    def record_id(self, payload_digest: str) -> str:
        """Return a deterministic record ID, so a revisit can reference its response without reading it."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.uri} {self.date} {self.page_id} {payload_digest}').urn}>"


class WarcRecord(NamedTuple):
    """A parsed record: its gzip member's offset and length, header fields by lowercase name, and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    non_null_fields = (
        (name, value)
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    )
    header = (
        _VERSION
        + "".join(f"\r\n{name}: {value}" for name, value in non_null_fields).encode()
    )
    return gzip.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), _COMPRESSION_LEVEL, mtime=0
    )


def build_warcinfo_record(first_capture: Capture) -> bytes:
    """Build the `warcinfo` record that starts an archive, deriving its ID and date from the first capture."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": first_capture.record_id("warcinfo"),
        "WARC-Date": first_capture.date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: cartwake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record without the payload if its `original` capture is given."""
    digest = sha1_base32(payload)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return _build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": original.date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(fields | revisit_fields, http_header)


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields (keyed by lowercase name) and body, skipping the start line."""
    header, _, body = message.partition(_BLANK_LINE)
    header_lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in header_lines}, body


def read_records(archive: memoryview) -> Iterator[WarcRecord]:
    """Yield records from an archive with one gzip member per record. Raise ValueError if it is truncated or corrupt."""
    position = 0
    while position < len(archive):
        offset = position
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = []
        while not decompressor.eof and position < len(archive):
            chunk = archive[position : position + _READ_CHUNK_BYTES]
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise ValueError(f"the record at byte {offset} is damaged") from error
            position += len(chunk) - len(decompressor.unused_data)
        message = b"".join(parts)
        if decompressor.eof and not message:
            continue
        fields, body = split_message(message)
        block_size = len(body) - len(_BLANK_LINE)
        if (
            not decompressor.eof
            or not message.startswith(b"WARC/")
            or fields.get("content-length") != str(block_size)
        ):
            raise ValueError(f"the member at byte {offset} is not one whole record")
        yield WarcRecord(offset, position - offset, fields, body[:block_size])


def url_key(uri: str) -> str:
    """Return a SURT-style sort key that groups a site's pages together, e.g. `org,example)/path?a=1&b=2`.

    The key ignores case, scheme, user info, a leading `www.`, default ports, the fragment and query parameter order.
    """
    url_match = _URL_PATTERN.match(uri.lower())
    if not url_match:
        return uri.lower()
    scheme, host, port, path, query = url_match.groups()
    reversed_host = ",".join(reversed(host.removeprefix("www.").strip(".").split(".")))
    port = f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{reversed_host}{port}){path or '/'}{sorted_query}"
