"""Locate ZIP members from the directory records using a few range reads (PKWARE's APPNOTE, section 4.3)."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Each record's signature and the struct format of the fields that follow. Unused fields are skipped.
_EOCD = b"PK\x05\x06", "<8xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<36xQQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<4xHH4xIIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"
_END_BYTES = 22
_LOCATOR_BYTES = 20
_ZIP64_END_BYTES = 56
_ENTRY_BYTES = 46
_LOCAL_HEADER_BYTES = 30
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_CHUNK_BYTES = 1 << 20


class Member(NamedTuple):
    name: str
    method: int
    crc32: int
    size: int
    stored_size: int
    header_at: int


def read_members(source: pa.NativeFile) -> list[Member]:
    """Read the central directory. Raise `ValueError` if the file is truncated, encrypted or not a ZIP file."""
    size, offset = _locate_central_directory(source)
    directory = _read_range(source, size, offset)
    pos = 0
    members = []
    while pos < size:
        (
            flags,
            method,
            crc,
            stored_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _fields(_DIRECTORY_ENTRY, directory, pos)
        extra_offset = pos + _ENTRY_BYTES + name_len
        name = directory[pos + _ENTRY_BYTES : extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        resolved_fields = _resolve_zip64_fields(
            [file_size, stored_size, header_offset],
            directory[extra_offset : extra_offset + extra_len],
        )
        members.append(Member(name, method, crc, *resolved_fields))
        pos = extra_offset + extra_len + comment_len
    return members


def read_data_offset(source: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset from its local header, whose extra fields may differ from the directory entry's."""
    name_len, extra_len = _fields(
        _LOCAL_HEADER, _read_range(source, _LOCAL_HEADER_BYTES, member.header_at)
    )
    start = member.header_at + _LOCAL_HEADER_BYTES + name_len + extra_len
    if start + member.stored_size > source.size():
        raise ValueError(f"{member.name} ends beyond the file")
    return start


def content(source: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a member's uncompressed content in bounded chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    start, crc = read_data_offset(source, member), 0
    stop = start + member.stored_size
    chunks = (
        source.read_at(min(_CHUNK_BYTES, stop - offset), offset)
        for offset in range(start, stop, _CHUNK_BYTES)
    )
    for chunk in (
        decompress_chunks(chunks, -zlib.MAX_WBITS)
        if member.method == DEFLATED
        else chunks
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc32:
        raise ValueError(f"{member.name} fails its CRC")


def decompress_chunks(chunks: Iterator[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding bounded chunks."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def _read_range(source: pa.NativeFile, size: int, offset: int) -> bytes:
    """Read a byte range, checking bounds first so a corrupt directory can't trigger a huge allocation."""
    if offset + size > source.size():
        raise ValueError("a ZIP directory points beyond the file")
    return source.read_at(size, offset)


def _fields(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, fmt = record_spec
    if not data.startswith(signature, offset) or offset + len(
        signature
    ) + struct.calcsize(fmt) > len(data):
        raise ValueError(f"a ZIP record {signature!r} is missing or cut short")
    return struct.unpack_from(fmt, data, offset + len(signature))


def _locate_central_directory(source: pa.NativeFile) -> tuple[int, int]:
    tail_bytes = min(source.size(), _LOCATOR_BYTES + _END_BYTES + _MAX_COMMENT_BYTES)
    tail = source.read_at(tail_bytes, source.size() - tail_bytes)
    # The signature can also appear in the archive comment. The real EOCD record's comment ends exactly at EOF.
    pos = len(tail)
    while (pos := tail.rfind(_EOCD[0], 0, pos)) >= 0:
        if pos + _END_BYTES <= len(tail) and pos + _END_BYTES + _fields(
            _EOCD, tail, pos
        )[-1] == len(tail):
            break
    else:
        raise ValueError("not a complete ZIP file")
    if pos < _LOCATOR_BYTES or not tail.startswith(
        _ZIP64_LOCATOR[0], pos - _LOCATOR_BYTES
    ):
        return _fields(_EOCD, tail, pos)[:2]
    [zip64_eocd_offset] = _fields(_ZIP64_LOCATOR, tail, pos - _LOCATOR_BYTES)
    return _fields(
        _ZIP64_EOCD, _read_range(source, _ZIP64_END_BYTES, zip64_eocd_offset)
    )


def _resolve_zip64_fields(values: list[int], extra: bytes) -> list[int]:
    """Replace sizes and offsets that overflow 32 bits with their ZIP64 extra field values, stored in the same order."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + length :]
    return values
