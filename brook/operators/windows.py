"""Event-time windows over traffic: tumbling, sliding and session totals, and top keys per window.

Windows are half-open ``[start, end)`` and aligned to the epoch (whole UTC hours for hourly
windows). The same operators serve batch and streaming inputs, except ``top_per_window`` (ranking
is not allowed on a stream; apply it to each emitted result instead) and ``session_totals``,
whose batch form splits each key's events by time so a hot key is not sessionised in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brook.functions.text import strip_ws


def _timed(df: DataFrame, time: str) -> DataFrame:
    return df.where(F.col(time).isNotNull())


def _window_columns(w: str = "window") -> list:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def tumbling_totals(df: DataFrame, time: str, value: str, size: str) -> DataFrame:
    """``window_start, window_end, total_count``: sum of ``value`` per tumbling window."""
    return (
        _timed(df, time)
        .groupBy(F.window(time, size).alias("window"))
        .agg(F.sum(value).cast("long").alias("total_count"))
        .select(*_window_columns(), "total_count")
    )


def sliding_totals(df: DataFrame, time: str, value: str, size: str, slide: str) -> DataFrame:
    """Like ``tumbling_totals`` with overlapping windows: each row counts in size/slide windows."""
    return (
        _timed(df, time)
        .groupBy(F.window(time, size, slide).alias("window"))
        .agg(F.sum(value).cast("long").alias("total_count"))
        .select(*_window_columns(), "total_count")
    )


def keyed_window_totals(df: DataFrame, key: str, time: str, value: str, size: str) -> DataFrame:
    """``window_start, window_end, <key>, total_count`` per key and tumbling window."""
    return (
        _timed(df, time)
        .groupBy(F.window(time, size).alias("window"), key)
        .agg(F.sum(value).cast("long").alias("total_count"))
        .select(*_window_columns(), key, "total_count")
    )


def top_per_window(totals: DataFrame, key: str, measure: str = "total_count", k: int = 1) -> DataFrame:
    """Rows whose ``measure`` ranks within the top ``k`` of their window, ties kept.

    Null measures never rank. For ``k = 1`` the largest measure per window is aggregated (one row
    per window, so the table is bounded by the time span, not by the data) and broadcast back to
    the totals: no second shuffle and no per-window sort. Larger ``k`` ranks within each window.
    """
    ranked = totals.where(F.col(measure).isNotNull())
    if k == 1:
        best = ranked.groupBy("window_start").agg(F.max(measure).alias("_best"))
        return (
            ranked.join(F.broadcast(best), "window_start")
            .where(F.col(measure) == F.col("_best"))
            .drop("_best")
            .select(*totals.columns)
        )
    ranked = ranked.withColumn(
        "_rank", F.rank().over(Window.partitionBy("window_start").orderBy(F.col(measure).desc()))
    )
    return ranked.where(F.col("_rank") <= k).drop("_rank")


def session_totals(
    df: DataFrame,
    key: str,
    time: str,
    value: str,
    gap: str = "30 minutes",
    split_seconds: int = 3600,
) -> DataFrame:
    """Sessions per key: an event joins the current session when it comes within ``gap`` of the
    previous one (exactly ``gap`` still joins). Returns ``<key>, session_start, session_end
    (last event + gap), events, total_count``.

    Built so that no step holds all of one key's events, or all of its sessions, in one task:

    1. Events are sessionised within ``(key, time slice of split_seconds)`` groups, which spreads
       a busy key over many tasks and yields session fragments.
    2. Within a slice, fragments are already separate sessions; only a slice's first fragment can
       continue the session of the previous non-empty slice's last fragment. So each key is
       chained over one row per slice that carries the slice's few fragments: at most time span /
       slice rows per key, however many events it has. The input is read once.
    3. Each fragment gets its session's start from the chain, and fragments are summed per
       (key, session start) with map-side partial aggregation.
    """
    events = _timed(df, time).where(F.col(key).isNotNull())
    gap_interval = F.expr(f"INTERVAL {gap}")
    events = events.withColumn("_slice", F.floor(F.unix_micros(F.col(time)) / F.lit(split_seconds * 1_000_000)))
    fragments = (
        events.groupBy(key, "_slice", F.session_window(time, gap).alias("_s"))
        .agg(
            F.min(time).alias("first_event"),
            F.max(time).alias("last_event"),
            F.count(F.lit(1)).alias("events"),
            F.sum(value).alias("total"),
        )
        .drop("_s")
    )
    # A slice has at most split_seconds / gap fragments and one, so they fit in an array.
    fragment = F.struct("first_event", "last_event", "events", "total")
    slices = (
        fragments.groupBy(key, "_slice")
        .agg(F.sort_array(F.collect_list(fragment)).alias("_fragments"))
        .withColumns(
            {
                "slice_first": F.element_at("_fragments", 1)["first_event"],
                "slice_last": F.element_at("_fragments", -1)["last_event"],
                "last_fragment_start": F.element_at("_fragments", -1)["first_event"],
            }
        )
    )
    by_slice = Window.partitionBy(key).orderBy("_slice")
    previous_last = F.lag("slice_last").over(by_slice)
    joins = previous_last.isNotNull() & (F.col("slice_first") <= previous_last + gap_interval)
    # The session start of each slice's last fragment: its own start unless the slice is a single
    # fragment continuing the previous slice, in which case it inherits the previous origin.
    own_start = F.when((F.size("_fragments") > 1) | ~F.col("_joins"), F.col("last_fragment_start"))
    starts = (
        slices.withColumn("_joins", joins)
        .withColumn(
            "_origin",
            F.last(own_start, ignorenulls=True).over(by_slice.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn(
            "first_session_start",
            F.when(F.col("_joins"), F.lag("_origin").over(by_slice)).otherwise(F.col("slice_first")),
        )
        .select(key, "slice_first", "first_session_start", F.inline("_fragments"))
        .withColumn(
            "session_start",
            F.when(F.col("first_event") == F.col("slice_first"), F.col("first_session_start")).otherwise(
                F.col("first_event")
            ),
        )
    )
    return starts.groupBy(key, "session_start").agg(
        (F.max("last_event") + gap_interval).alias("session_end"),
        F.sum("events").cast("long").alias("events"),
        F.sum("total").cast("long").alias("total_count"),
    )


def drop_redelivered_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """One row per id; rows sharing an id are copies of one event, so any one is kept."""
    return df.dropDuplicates([id_column])


def daily_ranks(events: DataFrame) -> DataFrame:
    """Domains ranked per UTC day: ``traffic_date, domain, events, total_count, day_rank, previous_total``.

    Copies of an event (same ``id``) count once; domains are compared without case and surrounding white
    space; events without time or domain are skipped. Equal totals share a rank. ``previous_total`` is the
    domain's total of the calendar day before. Only one row per day and domain is ranked.
    """
    totals = (
        drop_redelivered_by_id(events, "id")
        .withColumn("domain", F.lower(strip_ws("domain")))
        .where(F.col("time").isNotNull() & (F.col("domain") != ""))
        .groupBy(F.to_date("time").alias("traffic_date"), "domain")
        .agg(F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_count"))
    )
    by_domain = Window.partitionBy("domain").orderBy("traffic_date")
    day_before = F.lag("traffic_date").over(by_domain) == F.date_sub("traffic_date", 1)
    rank = F.rank().over(Window.partitionBy("traffic_date").orderBy(F.desc("total_count")))
    return totals.withColumn("previous_total", F.when(day_before, F.lag("total_count").over(by_domain))).select(
        "traffic_date", "domain", "events", "total_count", rank.alias("day_rank"), "previous_total"
    )
