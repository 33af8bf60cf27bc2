"""Serialize and parse WARC 1.1 (ISO 28500) records, one gzip member each, and build URL sort keys."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_DOUBLE_CRLF = b"\r\n\r\n"

_URL_PATTERN = re.compile(
    r"(\w[\w+.-]*)://(?:[^/?#]*@)?(\[[^]/?#]*]|[^:/?#]*)(?::([^/?#]*))?([^?#]*)\??([^#]*)"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


class WarcRecord(NamedTuple):
    """A parsed record: its WARC header fields and HTTP message body."""

    fields: dict[str, str]
    payload: bytes


def escape_uri(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters so the URL fits on one header line."""
    return quote(url, safe=string.punctuation)


def url_key(uri: str) -> str:
    """Return a canonical SURT-style key that sorts a domain's pages together, e.g. `com,example)/a?b=1`.

    Lowercases the URI, sorts the query parameters, and strips the scheme, user info, default port, leading
    `www`, trailing slashes and fragment. A URI without a host is only lowercased.
    """
    if not (match := _URL_PATTERN.match(uri.lower())):
        return uri.lower()
    scheme, host, port, path, query = match.groups()
    host = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    port = f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    return f"{host}{port}){path.rstrip('/') or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a gzip-compressed WARC record, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            "\r\n".join(["WARC/1.1", *lines]).encode()
            + _DOUBLE_CRLF
            + block
            + _DOUBLE_CRLF
        )
        + compressor.flush()
    )


def format_http_headers(content_length: int) -> bytes:
    """Build the HTTP status line and headers for an HTML response."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d%b"
        % (content_length, _DOUBLE_CRLF)
    )


def parse_record(gzip_member: bytes) -> WarcRecord:
    """Parse a compressed WARC record containing an HTTP message. Raises `ValueError` if it is corrupt."""
    try:
        header, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
            _DOUBLE_CRLF
        )
    except zlib.error as error:
        raise ValueError(f"Damaged WARC record: {error}") from error
    version, *lines = header.decode().split("\r\n")
    fields = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or body[length:] != _DOUBLE_CRLF:
        raise ValueError("Damaged WARC record: its version line or length is wrong")
    return WarcRecord(fields, body[:length].partition(_DOUBLE_CRLF)[2])
