"""Column-level helpers: text splitting, time parsing and the Book message codec."""

from brook.functions.book_message import BOOK_FIELDS, BOOK_STRUCT, decode_book, encode_book, with_book
from brook.functions.numbers import power_exact
from brook.functions.text import (
    digits_to_int,
    field,
    first_token,
    full_match,
    last_token,
    literal_pattern,
    parse_delimited,
    remove_chars,
    split_exact,
    strip_ws,
)
from brook.functions.times import COMMON_LOG, ISO_SECONDS, QUOTE_DATE, floor_to, hour_minute, parse_date, parse_time

__all__ = [
    "BOOK_FIELDS",
    "BOOK_STRUCT",
    "COMMON_LOG",
    "ISO_SECONDS",
    "QUOTE_DATE",
    "decode_book",
    "digits_to_int",
    "encode_book",
    "field",
    "first_token",
    "floor_to",
    "full_match",
    "hour_minute",
    "last_token",
    "literal_pattern",
    "parse_delimited",
    "power_exact",
    "parse_date",
    "parse_time",
    "remove_chars",
    "split_exact",
    "strip_ws",
    "with_book",
]
