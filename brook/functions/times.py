"""Time parsing and bucketing. Text times are read in the session time zone, which must be UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time formats of the inputs, in Spark datetime-pattern syntax.
ISO_SECONDS = "yyyy-MM-dd HH:mm:ss"  # 2026-02-01 00:01:35
COMMON_LOG = "dd/MMM/yyyy:HH:mm:ss"  # 01/Feb/2026:00:01:35, English month abbreviations
QUOTE_DATE = "yyyy.M.d"  # 2025.1.3, unpadded


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str, fmt: str = ISO_SECONDS) -> Column:
    """Parse text to a timestamp; null when the text is null or does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_date(c: Column | str, fmt: str = QUOTE_DATE) -> Column:
    """Parse text to a date; null when the text is null or does not parse."""
    return F.to_date(F.try_to_timestamp(_col(c), F.lit(fmt)))


def hour_minute(ts: Column | str) -> tuple[Column, Column]:
    """Hour (0-23) and minute (0-59) of the day."""
    return F.hour(_col(ts)).alias("hour"), F.minute(_col(ts)).alias("minute")


def floor_to(ts: Column | str, unit: str) -> Column:
    """Start of the calendar ``unit`` ('minute', 'hour', 'day') holding ``ts``."""
    return F.date_trunc(unit, _col(ts))
