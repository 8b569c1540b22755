"""Column helpers for splitting and cleaning text. All are JVM-side Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return "\\Q" + text + "\\E"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space, carriage returns and tabs included (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"\A\s+|\s+\z", "")


def split_exact(c: Column | str, sep: str) -> Column:
    """Split on the exact text ``sep``; empty pieces, trailing ones included, are kept."""
    return F.split(_col(c), literal_pattern(sep), -1)


def field(parts: Column | str, index: int) -> Column:
    """The ``index``-th piece (0-based, negative counts from the end); null when out of range."""
    if index >= 0:
        return F.get(_col(parts), index)
    return F.try_element_at(_col(parts), F.lit(index))


def remove_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def first_token(c: Column | str, sep: str = " ") -> Column:
    """Text before the first ``sep``, or all of it when there is none."""
    return F.substring_index(_col(c), sep, 1)


def last_token(c: Column | str, sep: str = " ") -> Column:
    """Text after the last ``sep``, or all of it when there is none."""
    return F.substring_index(_col(c), sep, -1)


def full_match(c: Column | str, regex: str) -> Column:
    """True when the whole text matches ``regex``; false (not null) for null text."""
    return F.coalesce(_col(c).rlike(r"\A(?:" + regex + r")\z"), F.lit(False))


def digits_to_int(c: Column | str) -> Column:
    """The integer written by an all-ASCII-digit text; null for anything else or on overflow."""
    return F.when(full_match(c, "[0-9]+"), _col(c).try_cast("int"))


def parse_delimited(c: Column | str, fields: list[tuple[str, str]], sep: str = ",") -> list[Column]:
    """Columns named and typed as ``fields`` (name, Spark SQL type) from one split of a delimited
    line. No quote handling; a missing field or a value that does not convert gives null."""
    parts = split_exact(c, sep)
    return [field(parts, i).try_cast(kind).alias(name) for i, (name, kind) in enumerate(fields)]
