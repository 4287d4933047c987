"""Serialize and parse individual WARC 1.1 records (ISO 28500), and build their CDXJ index lines."""

import base64
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

GZIP_WBITS = 16 + zlib.MAX_WBITS
# Placeholder for a null URL, since a record must have a target URI.
NO_URL = "about:invalid"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_OR_ZLIB_WBITS = 32 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3
_HEX_DIGEST_LENGTHS = {"md5": 32, "sha1": 40, "sha256": 64}
# Guard against decompression bombs: a small response can expand to any size.
_MAX_UNZIPPED_BYTES = 256 << 20


class Capture(NamedTuple):
    """A page to archive. For a revisit, ``refers_to`` and ``original_url`` identify the original record."""

    page_id: int | None
    url: str | None
    record_id: str
    refers_to: str | None
    original_url: str | None
    payload: bytes


class Record(NamedTuple):
    """A parsed WARC record. For an invalid record, only ``problem`` is set.

    ``declared_digest`` is the payload digest, formatted as ``algorithm:hex_value``.
    """

    page_id: int | None = None
    url: str | None = None
    date: str | None = None
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    declared_digest: str | None = None
    payload: bytes | None = None
    problem: str | None = None


def serialize_capture(
    capture: Capture, moment: datetime, filename: str, offset: int
) -> tuple[bytes, str]:
    """Return a response or revisit as a standalone gzip member, plus its CDXJ line for the given file and offset."""
    target_uri = _as_uri(capture.url)
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    digest = "sha1:" + base64.b32encode(hashlib.sha1(capture.payload).digest()).decode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(capture.payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if capture.refers_to else capture.payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if capture.refers_to else "response",
        "WARC-Record-ID": f"<{capture.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if capture.refers_to:
        warc_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{capture.refers_to}>",
            "WARC-Refers-To-Target-URI": _as_uri(capture.original_url),
            "WARC-Refers-To-Date": date,
        }
    member = zlib.compress(
        _serialize_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR,
        _COMPRESSION_LEVEL,
        GZIP_WBITS,
    )
    entry = {
        "url": target_uri,
        "mime": "warc/revisit" if capture.refers_to else "text/html",
        "status": 200,
    }
    entry |= {
        "digest": digest,
        "filename": filename,
        "offset": offset,
        "length": len(member),
    }
    return (
        member,
        f"{_to_surt_key(target_uri)} {moment:%Y%m%d%H%M%S} {json.dumps(entry)}\n",
    )


def parse_record(data: bytes) -> Record:
    """Parse a gzipped or plain record, verify any declared digest, and dechunk and decompress the payload."""
    try:
        return _parsed(
            zlib.decompress(data, GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
        )
    except (ValueError, OverflowError, zlib.error) as error:
        return Record(problem=str(error))


def _parsed(data: bytes) -> Record:
    version, warc_headers, body = _parse_message(data)
    if not version.startswith("WARC/") or "content-length" not in warc_headers:
        raise ValueError("not a WARC record")
    if len(body) < (length := int(warc_headers["content-length"])):
        raise ValueError("the record is cut short")
    payload = body[:length]
    record_type = warc_headers.get("warc-type")
    http_headers = {}
    if warc_headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _parse_message(payload)
    digest = _digest_to_hex(warc_headers.get("warc-payload-digest", ""))
    payload = (
        None
        if record_type == "revisit"
        else _decode_payload(payload, http_headers, digest)
    )

    def get_uri(name: str) -> str | None:
        return (
            None
            if warc_headers.get(name, NO_URL) == NO_URL
            else warc_headers[name].strip("<>")
        )

    page_id = warc_headers.get("warc-page-id", "")
    page_id = (
        int(page_id)
        if re.fullmatch(r"-?\d+", page_id) and -(1 << 63) <= int(page_id) < 1 << 63
        else None
    )
    ids = get_uri("warc-record-id"), get_uri("warc-refers-to"), digest or None
    return Record(
        page_id,
        get_uri("warc-target-uri"),
        warc_headers.get("warc-date"),
        record_type,
        *ids,
        payload,
    )


def _parse_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers (keyed by lowercase name) and body."""
    header_block, _, body = data.partition(_HEADER_TERMINATOR)
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_block.decode(errors="replace")
    ).split("\r\n")
    return (
        start_line,
        {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        },
        body,
    )


def _decode_payload(
    raw_body: bytes, http_headers: Mapping[str, str], declared_digest: str
) -> bytes:
    """Verify and decode a payload. Crawlers compute the digest before or after dechunking, so accept either."""
    dechunked = (
        b"".join(_iter_http_chunks(raw_body))
        if http_headers.get("transfer-encoding", "").lower() == "chunked"
        else raw_body
    )
    if not (
        _matches_digest(dechunked, declared_digest)
        or _matches_digest(raw_body, declared_digest)
    ):
        raise ValueError("the payload does not have its declared digest")
    if not dechunked or (
        encoding := http_headers.get("content-encoding", "").lower()
    ) in ("", "identity"):
        return dechunked
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"the payload has the unknown encoding {encoding}")
    decompressor = zlib.decompressobj(_GZIP_OR_ZLIB_WBITS)
    content = decompressor.decompress(dechunked, _MAX_UNZIPPED_BYTES)
    if not decompressor.eof:
        raise ValueError("the zipped payload is cut short or too large")
    return content


def _iter_http_chunks(raw_body: bytes) -> Iterator[bytes]:
    source = io.BytesIO(raw_body)
    while raw_body and (size := int(source.readline().partition(b";")[0], 16)) > 0:
        yield source.read(size)
        source.readline()


def _digest_to_hex(declared_digest: str) -> str:
    """Normalize a hex or Base32 digest to hex, since crawlers use both. Unknown algorithms pass through unchanged."""
    algorithm, _, value = declared_digest.lower().rstrip("=").partition(":")
    if algorithm not in _HEX_DIGEST_LENGTHS:
        return declared_digest
    if len(value) != _HEX_DIGEST_LENGTHS[algorithm]:
        value = base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    return f"{algorithm}:{value}"


def _matches_digest(payload: bytes, declared_digest: str) -> bool:
    algorithm, _, value = declared_digest.partition(":")
    return (
        algorithm not in _HEX_DIGEST_LENGTHS
        or value == hashlib.new(algorithm, payload).hexdigest()
    )


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _as_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else NO_URL


def _to_surt_key(uri: str) -> str:
    """The form by which replay tools look a page up: ``https://www.example.org/a`` gives ``org,example)/a``."""
    if not (
        match := re.match(
            r"https?://(?:www\d*\.)?([^/?#:]*)(:\d+)?/?([^#]*)", uri.lower()
        )
    ):
        return uri.lower()
    host, port, path = match.groups("")
    return f"{','.join(reversed(host.split('.')))}{port})/{path}"
