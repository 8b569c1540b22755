"""A plain reader of Book messages, to compare the library's decoder with."""

from __future__ import annotations

from brook.functions.book_message import BOOK_FIELDS


class _Truncated(Exception):
    pass


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    value = 0
    shift = 0
    while True:
        if pos >= len(buf) or shift >= 70:
            raise _Truncated
        b = buf[pos]
        pos += 1
        value |= (b & 0x7F) << shift
        if b < 0x80:
            return value, pos
        shift += 7


_STRING_FIELDS = {number: name for number, name, kind in BOOK_FIELDS if kind == "string"}


def decode_book_bytes(buf: bytes | None) -> dict | None:
    """Decode one payload; None when it is not a valid Book encoding."""
    if buf is None:
        return None
    out = {name: ("" if kind == "string" else 0) for _, name, kind in BOOK_FIELDS}
    pos = 0
    end = len(buf)
    try:
        while pos < end:
            tag, pos = _read_varint(buf, pos)
            number, wire = tag >> 3, tag & 7
            if number == 0:
                return None
            if wire == 0:
                value, pos = _read_varint(buf, pos)
                if number == 5:
                    value &= 0xFFFFFFFF
                    out["price"] = value - (1 << 32) if value >= 1 << 31 else value
            elif wire == 2:
                size, pos = _read_varint(buf, pos)
                if pos + size > end:
                    return None
                chunk = buf[pos : pos + size]
                pos += size
                if number in _STRING_FIELDS:
                    out[_STRING_FIELDS[number]] = chunk.decode("utf-8")
            elif wire == 1 or wire == 5:
                pos += 8 if wire == 1 else 4
                if pos > end:
                    return None
            else:
                return None
    except (_Truncated, UnicodeDecodeError):
        return None
    return out
