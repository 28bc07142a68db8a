"""Reading stored members of ZIP archives in place, from their directories."""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

#: Signatures of the end record, the ZIP64 end locator and record, and of directory and member headers.
END, LOCATOR, END64, ENTRY, MEMBER = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04"
STORED = 0
#: A field with all bits set has its value in the ZIP64 record.
WIDE16, WIDE32 = 0xFFFF, 0xFFFFFFFF


class Range(NamedTuple):
    offset: int
    length: int


def read_range(f: BinaryIO, offset: int, length: int) -> bytes:
    f.seek(offset)
    data = f.read(length)
    if len(data) != length:
        raise ValueError(f"archive ends before {offset + length}")
    return data


def _directory(f: BinaryIO, size: int) -> Range:
    tail_at = max(0, size - 65_557)  # the end record with the longest comment
    tail = read_range(f, tail_at, size - tail_at)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("no ZIP directory found")
    entries, length, offset = struct.unpack_from("<H2L", tail, at + 10)
    locator = at - 20
    if WIDE16 == entries or WIDE32 in (length, offset):
        if locator < 0 or tail[locator : locator + 4] != LOCATOR:
            raise ValueError("ZIP64 locator is missing")
        (end64,) = struct.unpack_from("<Q", tail, locator + 8)
        record = read_range(f, end64, 56)
        if record[:4] != END64:
            raise ValueError("ZIP64 end record is missing")
        length, offset = struct.unpack_from("<2Q", record, 40)
    return Range(offset, length)


def stored_members(f: BinaryIO, size: int) -> dict[str, Range]:
    """Where the bytes of each uncompressed member lie in the archive."""
    data, at, found = read_range(f, *_directory(f, size)), 0, {}
    while at < len(data):
        if data[at : at + 4] != ENTRY:
            raise ValueError("damaged ZIP directory")
        method, packed, full, name_n, extra_n, comment_n, header = struct.unpack_from("<10xH8x2L3H8xL", data, at)
        name = data[at + 46 : at + 46 + name_n].decode("utf-8", "replace")
        extra = data[at + 46 + name_n : at + 46 + name_n + extra_n]
        if WIDE32 in (packed, full, header):
            packed, header = _wide_fields(extra, packed, full, header)
        if method == STORED:
            start = read_range(f, header, 30)
            if start[:4] != MEMBER:
                raise ValueError(f"member {name} is damaged")
            found[name] = Range(header + 30 + sum(struct.unpack_from("<2H", start, 26)), packed)
        at += 46 + name_n + extra_n + comment_n
    return found


def _wide_fields(extra: bytes, packed: int, full: int, header: int) -> tuple[int, int]:
    """Compressed size and header place from the ZIP64 field, which lists only
    the values that didn't fit, in a fixed order."""
    at = 0
    while at + 4 <= len(extra):
        kind, n = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{n // 8}Q", extra, at + 4))
            next(values) if full == WIDE32 else None
            return next(values) if packed == WIDE32 else packed, next(values) if header == WIDE32 else header
        at += 4 + n
    raise ValueError("ZIP64 sizes are missing")
