"""Exact arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def power_exact(c: Column | str, exponent: int) -> Column:
    """``c`` raised to a small whole ``exponent`` as a 38-digit decimal, so that results beyond
    64 bits (cubes of values near ten million) keep every digit; ``pow`` would round through a
    double."""
    base = _col(c).cast("decimal(38,0)")
    out = base
    for _ in range(exponent - 1):
        out = (out * base).cast("decimal(38,0)")
    return out
