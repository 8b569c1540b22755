"""Access-log operators: parsing raw lines, filters, per-key counts, latency and IP statistics.

Two inputs share these operators:

- raw lines, ``ip | [dd/MMM/yyyy:HH:mm:ss] | "METHOD path PROTOCOL" | ... | status``, parsed by
  ``parse_raw_lines`` into ``ip, time, request, status, method``;
- the typed log ``ip, timestamp, method, endpoint, status_code, latency`` (CSV with a declared
  schema, see ``brook.sources.tables.ACCESS_LOG_SCHEMA``).

Every aggregation is a built-in aggregate, so Spark combines map-side before the shuffle. IP lists
are built from pre-aggregated ``(group, ip, hits)`` rows: a hot client collapses to one entry per
group before anything is shuffled, and the long form is available for groups too large for a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.numbers import power_exact
from brook.functions.text import field, first_token, full_match, remove_chars, split_exact, strip_ws
from brook.functions.times import COMMON_LOG, ISO_SECONDS, floor_to, parse_time

RAW_FIELD_SEPARATOR = " | "


# --- raw pipe-separated lines ------------------------------------------------------------------


def parse_raw_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Usable raw log lines as ``ip, time, request, status, method``.

    A line is trimmed of surrounding white space (carriage returns included) and split on the exact
    text ``' | '``. Lines with fewer than four fields (blank, comments, truncated) are dropped. The
    status is the last field, whatever extra fields (bytes, agent) sit before it. Text keeps its
    case; the method is the request up to its first space.
    """
    parts = split_exact(strip_ws(F.col(column)), RAW_FIELD_SEPARATOR)
    fields = lines.select(parts.alias("_f")).where(F.size("_f") >= 4)
    request = remove_chars(field("_f", 2), '"')
    return fields.select(
        field("_f", 0).alias("ip"),
        remove_chars(field("_f", 1), "[]").alias("time"),
        request.alias("request"),
        field("_f", -1).alias("status"),
        first_token(request).alias("method"),
    )


def with_log_time(parsed: DataFrame) -> DataFrame:
    """Adds ``event_time`` parsed from the common-log ``time`` text (null when it does not parse)."""
    return parsed.withColumn("event_time", parse_time("time", COMMON_LOG))


def filter_status(parsed: DataFrame, code: str) -> DataFrame:
    """Lines whose status equals ``code`` exactly."""
    return parsed.where(F.col("status") == code)


def filter_status_class(parsed: DataFrame, digit: str) -> DataFrame:
    """Lines whose status starts with ``digit`` (``'2'`` for successes)."""
    return parsed.where(F.col("status").startswith(digit))


def filter_request(parsed: DataFrame, prefix: str, part: str) -> DataFrame:
    """Lines whose request starts with ``prefix`` and contains ``part`` anywhere (case-sensitive)."""
    return parsed.where(F.col("request").startswith(prefix) & F.col("request").contains(part))


def request_columns(parsed: DataFrame) -> DataFrame:
    return parsed.select("ip", "time", "request", "status")


def requests_by_method(parsed: DataFrame) -> DataFrame:
    """``method, request_count`` for every non-empty method ('get' and 'GET' differ)."""
    return (
        parsed.where(F.col("method") != "")
        .groupBy("method")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )


def requests_by_minute(parsed: DataFrame) -> DataFrame:
    """``hour, minute, request_count`` per minute of the day, pooling all dates."""
    timed = with_log_time(parsed).where(F.col("event_time").isNotNull())
    return timed.groupBy(
        F.hour("event_time").alias("hour"), F.minute("event_time").alias("minute")
    ).agg(F.count(F.lit(1)).alias("request_count"))


def ip_hits_by_status_method(parsed: DataFrame) -> DataFrame:
    """Long form ``status, method, ip, hits``: one row per triple, for groups of any size."""
    return (
        parsed.where(F.col("method") != "")
        .groupBy("status", "method", "ip")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def expand_sorted_hits(value: str, hits: str) -> Column:
    """Aggregate expression: ``value`` repeated ``hits`` times per pre-aggregated row, sorted."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col(hits).alias("n"))))
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))


def ips_by_status_method(parsed: DataFrame) -> DataFrame:
    """``status, method, ips``: every IP of the group once per line, duplicates kept, sorted.

    Built from the long form, so the shuffle carries one row per distinct (status, method, ip).
    """
    return (
        ip_hits_by_status_method(parsed)
        .groupBy("status", "method")
        .agg(expand_sorted_hits("ip", "hits").alias("ips"))
    )


# --- typed (CSV) access log --------------------------------------------------------------------


def with_event_time(log: DataFrame) -> DataFrame:
    """Adds ``event_time`` from the ``timestamp`` text (``yyyy-MM-dd HH:mm:ss``, UTC)."""
    return log.withColumn("event_time", parse_time("timestamp", ISO_SECONDS))


def timed_rows(log: DataFrame) -> DataFrame:
    """Rows whose timestamp parses, with ``event_time``."""
    return with_event_time(log).where(F.col("event_time").isNotNull())


def timed_between(log: DataFrame, since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """``timed_rows`` that may lie in ``[since, until]``, chosen by their text.

    Timestamps have a fixed width, so their texts sort like the times, and a filter on the text reaches
    the scan, which skips files and row groups. Exact limits on ``event_time`` are left to the caller.
    """
    text = F.col("timestamp")
    if since is not None:
        log = log.where(text >= since.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"))
    if until is not None:
        log = log.where(text <= until.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"))
    return timed_rows(log)


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` of all rows, repeats and nulls included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def latency_seconds(log: DataFrame) -> DataFrame:
    """Adds ``latency_seconds = latency / 1000`` as a double."""
    return log.withColumn("latency_seconds", F.col("latency").cast("double") / F.lit(1000.0))


def filter_status_endpoint(log: DataFrame, code: str, endpoint: str) -> DataFrame:
    """Rows whose status and endpoint equal the given texts exactly."""
    return log.where((F.col("status_code") == code) & (F.col("endpoint") == endpoint))


def latency_stats(log: DataFrame) -> DataFrame:
    """``method, endpoint, max_latency, min_latency, mean_latency`` over non-null latencies."""
    return log.groupBy("method", "endpoint").agg(
        F.max("latency").alias("max_latency"),
        F.min("latency").alias("min_latency"),
        F.avg(F.col("latency").cast("double")).alias("mean_latency"),
    )


def daily_power_sums(log: DataFrame) -> DataFrame:
    """Per UTC day, method and endpoint: ``requests`` and exact sums of latency, its squares and cubes.

    Sums of any days add up, and mean, spread and skew follow from them. Rows without a parsed time or
    with a missing or negative latency are skipped.
    """
    sums = {"latency_sum": 1, "square_sum": 2, "cube_sum": 3}
    return (
        timed_rows(log)
        .where(F.col("latency") >= 0)
        .groupBy(F.to_date("event_time").alias("log_date"), "method", "endpoint")
        .agg(F.count(F.lit(1)).alias("requests"), *[F.sum(power_exact("latency", n)).alias(name) for name, n in sums.items()])
    )


def ip_minute_hits(log: DataFrame) -> DataFrame:
    """Long form ``hour, minute, ip, hits`` for rows with a parsed time and an IP."""
    timed = timed_rows(log).where(F.col("ip").isNotNull())
    return timed.groupBy(
        F.hour("event_time").alias("hour"), F.minute("event_time").alias("minute"), "ip"
    ).agg(F.count(F.lit(1)).alias("hits"))


def ips_by_minute(log: DataFrame) -> DataFrame:
    """Per minute of the day: ``ip_list`` (distinct, sorted), ``ip_count`` (rows with an IP,
    not distinct) and ``distinct_ip_count``.

    Pre-aggregates to one row per (hour, minute, ip) so that a busy client is counted map-side.
    """
    per_ip = (
        timed_rows(log)
        .groupBy(F.hour("event_time").alias("hour"), F.minute("event_time").alias("minute"), "ip")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return per_ip.groupBy("hour", "minute").agg(
        F.sort_array(F.collect_list("ip")).alias("ip_list"),
        F.coalesce(F.sum(F.when(F.col("ip").isNotNull(), F.col("hits"))), F.lit(0)).cast("long").alias("ip_count"),
        F.count("ip").alias("distinct_ip_count"),
    )


def approx_distinct_ips_per_minute(log: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per calendar minute: exact ``requests`` and an estimate of distinct IPs from a HyperLogLog sketch.

    A sketch of 14 bits has a relative error of about 0.7 % and stays small while a minute has few IPs."""
    return (
        timed_rows(log)
        .groupBy(floor_to("event_time", "minute").alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.hll_sketch_estimate(F.hll_sketch_agg("ip", F.lit(sketch_bits))).cast("long").alias("approx_distinct_ips"),
        )
    )


def requests_as_of(log: DataFrame, at: dt.datetime) -> DataFrame:
    """Cumulative ``request_count`` per endpoint over rows with a parsed time at or before ``at``."""
    return (
        timed_between(log, until=at)
        .where(F.col("event_time") <= F.lit(at))
        .groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )


def endpoint_counts(log: DataFrame, since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """``endpoint, request_count`` over rows with a parsed time in ``[since, until)``."""
    timed = timed_between(log, since, until)
    if since is not None:
        timed = timed.where(F.col("event_time") >= F.lit(since))
    if until is not None:
        timed = timed.where(F.col("event_time") < F.lit(until))
    return timed.groupBy("endpoint").agg(F.count(F.lit(1)).alias("request_count"))


def merge_counts(view: DataFrame, recent: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Adds a precomputed view and fresh counts: union, then sum per key."""
    return (
        view.select(*keys, measure)
        .unionByName(recent.select(*keys, measure))
        .groupBy(*keys)
        .agg(F.sum(measure).cast("long").alias(measure))
    )


def hourly_error_share(log: DataFrame) -> DataFrame:
    """Per endpoint path (text before '?') and calendar hour: requests, 4xx/5xx errors and share."""
    timed = timed_rows(log)
    status = F.col("status_code")
    is_error = F.coalesce(status.startswith("4") | status.startswith("5"), F.lit(False))
    return (
        timed.groupBy(
            first_token("endpoint", "?").alias("path"),
            floor_to("event_time", "hour").alias("window_start"),
        )
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(is_error, 1)).alias("errors"),
        )
        .withColumn("error_share", F.col("errors").cast("double") / F.col("requests"))
    )


def method_status_counts(log: DataFrame) -> DataFrame:
    """``method, status_code, requests`` for observed pairs with both values present."""
    return (
        log.where(F.col("method").isNotNull() & F.col("status_code").isNotNull())
        .groupBy("method", "status_code")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def method_status_grid(log: DataFrame) -> DataFrame:
    """Every (method, status_code) pair of observed values with its count, zeros included.

    The log is scanned and aggregated once into observed (method, status, count) rows, which are kept in
    the checkpoint folder. Their statuses are then collected to one row, with partial sets in each task,
    and every method explodes that set and looks up its own counts. No log rows are paired.
    """
    counts = method_status_counts(log).checkpoint()
    statuses = counts.agg(F.sort_array(F.collect_set("status_code"))).scalar()
    per_method = counts.groupBy("method").agg(F.map_from_entries(F.collect_list(F.struct("status_code", "requests"))).alias("observed"))
    return per_method.withColumn("status_code", F.explode(statuses)).select(
        "method",
        "status_code",
        F.coalesce(F.col("observed")[F.col("status_code")], F.lit(0)).cast("long").alias("requests"),
    )


# Status texts of the lookup join: a fixed three-row table.
STATUS_TEXTS = [("200", "OK"), ("404", "Not Found"), ("503", "Service Unavailable")]

# Latency bands in milliseconds: name, inclusive lower bound, exclusive upper bound (None: open).
LATENCY_BANDS = [("fast", 0, 100), ("normal", 100, 1000), ("slow", 1000, None)]


def status_lookup(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join of the log to a small ``status_code, status_text`` table, broadcast.

    The lookup is a literal table of a few rows, so broadcasting it is bounded by construction and
    the log is never shuffled.
    """
    return log.join(F.broadcast(lookup), "status_code", "inner").select(*log.columns, "status_text")


def status_lookup_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STATUS_TEXTS, "status_code string, status_text string")


def latency_band_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(LATENCY_BANDS, "band string, lo int, hi int")


def requests_per_band(log: DataFrame, bands: DataFrame) -> DataFrame:
    """``band, requests`` from a range join ``lo <= latency < hi`` against a small band table.

    The band table is literal and tiny, so it is broadcast and the range condition is evaluated by a
    broadcast nested-loop join without shuffling the log. Every band appears, with 0 when empty.
    """
    lat = F.col("latency")
    cond = (lat >= F.col("lo")) & (F.col("hi").isNull() | (lat < F.col("hi")))
    matched = (
        log.select("latency")
        .where(lat.isNotNull())
        .join(F.broadcast(bands), cond, "inner")
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return bands.select("band").join(F.broadcast(matched), "band", "left").select(
        "band", F.coalesce("requests", F.lit(0)).cast("long").alias("requests")
    )


# --- validation --------------------------------------------------------------------------------

INGEST_CHECKS = ["null_ip", "bad_timestamp", "bad_status_code", "bad_latency"]


def ingest_reason(log: DataFrame) -> DataFrame:
    """Adds ``event_time`` and ``reason``: the first failed check, or null for a valid row.

    Checks, in order: ip present; timestamp parses as ``yyyy-MM-dd HH:mm:ss``; status is exactly
    three digits; latency present and not negative.
    """
    timed = with_event_time(log)
    reason = (
        F.when(F.col("ip").isNull(), F.lit("null_ip"))
        .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
        .when(~full_match("status_code", "[0-9]{3}"), F.lit("bad_status_code"))
        .when(F.col("latency").isNull() | (F.col("latency") < 0), F.lit("bad_latency"))
    )
    return timed.withColumn("reason", reason)


def valid_rows(checked: DataFrame) -> DataFrame:
    """Typed rows of the valid part: ``ip, event_time, method, endpoint, status, latency``."""
    return checked.where(F.col("reason").isNull()).select(
        "ip",
        "event_time",
        "method",
        "endpoint",
        F.col("status_code").cast("int").alias("status"),
        "latency",
    )


def quarantined_rows(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Invalid rows with their original columns and the ``reason``."""
    return checked.where(F.col("reason").isNotNull()).select(*columns, "reason")


ACCESS_LOG_COLUMNS = ["ip", "timestamp", "method", "endpoint", "status_code", "latency"]
VALID_COLUMNS = ["ip", "event_time", "method", "endpoint", "status", "latency"]


def ingest_outcomes(checked: DataFrame) -> DataFrame:
    """One row per input row for a single write split by ``outcome`` (``valid`` / ``quarantine``).

    Valid rows carry the typed ``event_time`` and ``status``; quarantined rows carry the original
    ``timestamp`` and ``status_code`` text and their ``reason``. Columns the other outcome needs are
    null, which Parquet stores almost for free, so the log is read and checked only once.
    """
    bad = F.col("reason").isNotNull()
    return checked.select(
        "ip",
        "method",
        "endpoint",
        "latency",
        F.when(~bad, F.col("event_time")).alias("event_time"),
        F.when(~bad, F.col("status_code").cast("int")).alias("status"),
        F.when(bad, F.col("timestamp")).alias("timestamp"),
        F.when(bad, F.col("status_code")).alias("status_code"),
        "reason",
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("valid")).alias("outcome"),
    )


def unified_log(log: DataFrame, lines: DataFrame) -> DataFrame:
    """CSV rows and raw text lines as one log: ``ip, event_time, status_code, latency, line, reason,
    outcome, log_date``.

    ``outcome`` is ``quarantine`` for a line of fewer than four fields, a time that doesn't parse or a
    status that isn't three digits; ``reason`` tells which, and ``line`` keeps the text (of a CSV row, its
    time and status). Text lines have no latency.
    """
    f = split_exact(strip_ws("value"), RAW_FIELD_SEPARATOR)
    typed = with_event_time(log).select(
        "ip", "event_time", "status_code", "latency", F.concat_ws(",", "timestamp", "status_code").alias("line"), F.lit(True).alias("_whole")
    )
    text = lines.select("value", f.alias("_f")).select(
        field("_f", 0).alias("ip"),
        parse_time(remove_chars(field("_f", 1), "[]"), COMMON_LOG).alias("event_time"),
        field("_f", -1).alias("status_code"),
        F.lit(None).cast("int").alias("latency"),
        F.col("value").alias("line"),
        (F.size("_f") >= 4).alias("_whole"),
    )
    reason = (
        F.when(~F.col("_whole"), F.lit("few_fields"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(~full_match("status_code", "[0-9]{3}"), F.lit("bad_status_code"))
    )
    checked = typed.unionByName(text).withColumn("reason", reason)
    bad = F.col("reason").isNotNull()
    return checked.select(
        "ip",
        "event_time",
        "status_code",
        "latency",
        F.when(bad, F.col("line")).alias("line"),
        "reason",
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("valid")).alias("outcome"),
        F.when(~bad, F.to_date("event_time")).alias("log_date"),
    )


def page_transitions(log: DataFrame, gap: str = "30 minutes", slice_seconds: int = 3600) -> DataFrame:
    """``from_path, to_path, transitions, share``: how often a page follows another for the same client.

    The next page is null where a visit ends, that is, without a request within ``gap``. Repeated rows count
    once; rows without ip, endpoint or time are left out; requests of one moment go by their path.

    Requests are ordered within slices of time, which must be as long as ``gap`` at least, so a busy client
    is spread over many tasks. Each slice also gets the first request of the client's next slice.
    """
    timed = log.distinct().withColumn("event_time", parse_time("timestamp")).where("ip is not null and endpoint is not null and event_time is not null")
    at = F.floor(F.unix_seconds("event_time") / slice_seconds).alias("slice")
    requests = timed.select("ip", at, F.struct("event_time", F.substring_index("endpoint", "?", 1).alias("path")).alias("request"), F.lit(True).alias("own"))
    ahead = requests.groupBy("ip", "slice").agg(F.min("request").alias("request")).select("ip", (F.col("slice") - 1).alias("slice"), "request", F.lit(False).alias("own"))
    following = F.lead("request").over(Window.partitionBy("ip", "slice").orderBy("request", F.desc("own")))
    steps = requests.unionByName(ahead).withColumn("following", following).where("own")
    soon = F.col("following.event_time") <= F.col("request.event_time") + F.expr(f"INTERVAL {gap}")
    counts = steps.groupBy(F.col("request.path").alias("from_path"), F.when(soon, F.col("following.path")).alias("to_path")).agg(F.count(F.lit(1)).alias("transitions"))
    totals = counts.groupBy("from_path").agg(F.sum("transitions").alias("total"))
    return counts.join(totals, "from_path").select("from_path", "to_path", "transitions", (F.col("transitions") / F.col("total")).alias("share"))
