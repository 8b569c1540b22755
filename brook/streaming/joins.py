"""Stream joins: enriching a stream from a table, joining two streams, and idempotent input.

Spark keeps a stream-stream join's unmatched rows in state until watermarks let it drop them; with
no watermark the state grows with the input. Outer joins between a stream and a table are only
defined when the stream's own rows are the ones preserved, so other kinds are rejected here, before
a query starts, with a message that says why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRESERVING = {
    "left": {"inner", "left", "left_outer", "leftouter", "left_semi", "left_anti"},
    "right": {"inner", "right", "right_outer", "rightouter"},
}


def join_stream_static(
    stream: DataFrame, static: DataFrame, on: str | list[str] | Column, how: str = "inner", stream_side: str = "left"
) -> DataFrame:
    """Join each micro-batch of ``stream`` with ``static``.

    ``stream_side`` says which side of the join the stream is on. Inner joins work either way;
    outer joins must preserve the stream's rows (stream on the left with a left join, or on the
    right with a right join).
    """
    if stream_side not in _PRESERVING:
        raise ValueError("stream_side must be 'left' or 'right'")
    if how.lower() not in _PRESERVING[stream_side]:
        raise ValueError(
            f"a {how} join with the stream on the {stream_side} would have to emit unmatched table "
            "rows, which a stream can never know are final"
        )
    if stream_side == "left":
        return stream.join(static, on, how)
    return static.join(stream, on, how)


def join_stream_stream(
    left: DataFrame,
    right: DataFrame,
    condition: Column,
    how: str = "inner",
    left_time: str | None = None,
    right_time: str | None = None,
    delay: str | None = None,
    within: str | None = None,
) -> DataFrame:
    """Join two streams; matches are found whichever side arrives first, across micro-batches.

    With ``left_time``/``right_time`` and ``delay`` both sides get watermarks, and ``within`` adds
    the condition ``|left_time - right_time| <= within`` so that state older than the bound is
    dropped (outer joins need both).
    """
    if delay is not None:
        if left_time is None or right_time is None:
            raise ValueError("watermarks need left_time and right_time")
        left = left.withWatermark(left_time, delay)
        right = right.withWatermark(right_time, delay)
    if within is not None:
        if left_time is None or right_time is None:
            raise ValueError("a time bound needs left_time and right_time")
        bound = F.expr(f"INTERVAL {within}")
        condition = condition & (left[left_time] >= right[right_time] - bound) & (
            left[left_time] <= right[right_time] + bound
        )
    return left.join(right, condition, how)


def drop_redelivered_stream(stream: DataFrame, ids: list[str], time: str, delay: str) -> DataFrame:
    """Keeps the first delivery of each id within the watermark ``delay``; state for an id is
    dropped once the watermark passes, so the state stays bounded on an endless stream."""
    return stream.withWatermark(time, delay).dropDuplicatesWithinWatermark(ids)
