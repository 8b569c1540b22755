"""Reports over the typed access log (table ``request_log``).

Each report takes ``(spark, data_dir)`` and returns a DataFrame. Reports that must start from the
raw CSV files take the CSV folder instead (``*_from_csv``). The ``*_SQL`` constants state the same
results in DuckDB SQL over tables registered under their names; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators import access_log as ops
from brook.operators.layout import cached_table, persisted
from brook.operators.windows import session_totals
from brook.session import new_run_dir
from brook.sources.files import scan_csv, sql_query
from brook.sources.tables import ACCESS_LOG_SCHEMA, read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 2, 15, tzinfo=UTC)
RECENT_CUTOFF = dt.datetime(2026, 2, 21, tzinfo=UTC)


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def read_access_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headerless CSV access log with its declared schema."""
    return scan_csv(spark, path, ACCESS_LOG_SCHEMA)


def log_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.row_count(access_log(spark, data_dir))


LOG_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM request_log"


def csv_log_latency_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latency_seconds(access_log(spark, data_dir))


CSV_LOG_LATENCY_SECONDS_SQL = """
SELECT ip, timestamp, method, endpoint, status_code, latency,
       CAST(latency AS DOUBLE) / 1000.0 AS latency_seconds
FROM request_log
"""


def csv_log_bad_request_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_status_endpoint(access_log(spark, data_dir), "400", "/users")


CSV_LOG_BAD_REQUEST_USERS_SQL = """
SELECT ip, timestamp, method, endpoint, status_code, latency FROM request_log
WHERE status_code = '400' AND endpoint = '/users'
"""


def csv_log_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latency_stats(access_log(spark, data_dir))


CSV_LOG_LATENCY_STATS_SQL = """
SELECT method, endpoint, max(latency) AS max_latency, min(latency) AS min_latency,
       avg(CAST(latency AS DOUBLE)) AS mean_latency
FROM request_log GROUP BY method, endpoint
"""


# The same statistics in Spark SQL over a view named ``access_log``.
LATENCY_STATS_SPARK_SQL = """
SELECT method, endpoint, max(latency) AS max_latency, min(latency) AS min_latency,
       avg(CAST(latency AS DOUBLE)) AS mean_latency
FROM access_log GROUP BY method, endpoint
"""


def latency_stats_sql(spark: SparkSession, log: DataFrame) -> DataFrame:
    """``latency_stats`` written as SQL over a temporary view; Catalyst plans both alike."""
    return sql_query(spark, LATENCY_STATS_SPARK_SQL, {"access_log": log})


def minute_ips_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """IP lists and counts per minute of the day, starting from the raw CSV files."""
    return ops.ips_by_minute(read_access_log_csv(spark, csv_path))


def csv_log_minute_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ips_by_minute(access_log(spark, data_dir))


_PARSED_LOG = """
  (SELECT *, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS event_time FROM request_log) AS t
"""

CSV_LOG_MINUTE_IPS_SQL = f"""
SELECT CAST(hour(event_time) AS INTEGER) AS hour, CAST(minute(event_time) AS INTEGER) AS minute,
       list_sort(list_distinct(list(ip) FILTER (WHERE ip IS NOT NULL))) AS ip_list,
       count(ip) AS ip_count, count(DISTINCT ip) AS distinct_ip_count
FROM {_PARSED_LOG}
WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def daily_latency_power_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency sums per day, from which mean, spread and skew of any period follow."""
    return ops.daily_power_sums(access_log(spark, data_dir))


DAILY_LATENCY_POWER_SUMS_SQL = f"""
SELECT CAST(event_time AS DATE) AS log_date, method, endpoint, count(*) AS requests,
       CAST(sum(CAST(latency AS HUGEINT)) AS DECIMAL(38, 0)) AS latency_sum,
       CAST(sum(CAST(latency AS HUGEINT) * latency) AS DECIMAL(38, 0)) AS square_sum,
       CAST(sum(CAST(latency AS HUGEINT) * latency * latency) AS DECIMAL(38, 0)) AS cube_sum
FROM {_PARSED_LOG}
WHERE event_time IS NOT NULL AND latency >= 0 GROUP BY ALL
"""


def ip_minute_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ip_minute_hits(access_log(spark, data_dir))


IP_MINUTE_HITS_SQL = f"""
SELECT CAST(hour(event_time) AS INTEGER) AS hour, CAST(minute(event_time) AS INTEGER) AS minute,
       ip, count(*) AS hits
FROM {_PARSED_LOG}
WHERE event_time IS NOT NULL AND ip IS NOT NULL GROUP BY 1, 2, 3
"""


def approx_distinct_ips_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_ips_per_minute(access_log(spark, data_dir))


def requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.requests_as_of(access_log(spark, data_dir), AS_OF)


REQUESTS_AS_OF_SQL = f"""
SELECT endpoint, count(*) AS request_count FROM {_PARSED_LOG}
WHERE event_time IS NOT NULL AND event_time <= TIMESTAMP '2026-02-15 00:00:00'
GROUP BY endpoint
"""


def batch_plus_recent(spark: SparkSession, log: DataFrame, cutoff: dt.datetime, view_path: str) -> DataFrame:
    """Per-endpoint totals served as a stored batch view up to ``cutoff`` plus newer counts.

    The batch view is computed once and written to ``view_path``; serving reads it back and adds
    counts of rows at or after the cutoff, so only recent data is scanned per request.
    """
    ops.endpoint_counts(log, until=cutoff).write.mode("errorifexists").parquet(view_path)
    view = spark.read.parquet(view_path)
    recent = ops.endpoint_counts(log, since=cutoff)
    return ops.merge_counts(view, recent, ["endpoint"], "request_count")


def endpoint_counts_batch_plus_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    view_path = new_run_dir(spark, "endpoint_batch_view")
    return batch_plus_recent(spark, access_log(spark, data_dir), RECENT_CUTOFF, view_path)


ENDPOINT_COUNTS_SQL = f"""
SELECT endpoint, count(*) AS request_count FROM {_PARSED_LOG}
WHERE event_time IS NOT NULL GROUP BY endpoint
"""


def hourly_error_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_error_share(access_log(spark, data_dir))


HOURLY_ERROR_SHARE_SQL = f"""
SELECT split_part(endpoint, '?', 1) AS path, date_trunc('hour', event_time) AS window_start,
       count(*) AS requests,
       count(*) FILTER (WHERE starts_with(status_code, '4') OR starts_with(status_code, '5')) AS errors,
       CAST(errors AS DOUBLE) / requests AS error_share
FROM {_PARSED_LOG}
WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def method_status_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.method_status_grid(access_log(spark, data_dir))


METHOD_STATUS_GRID_SQL = """
WITH m AS (SELECT DISTINCT method FROM request_log WHERE method IS NOT NULL),
     s AS (SELECT DISTINCT status_code FROM request_log WHERE status_code IS NOT NULL),
     c AS (SELECT method, status_code, count(*) AS n FROM request_log GROUP BY 1, 2)
SELECT m.method, s.status_code, coalesce(c.n, 0) AS requests
FROM m CROSS JOIN s LEFT JOIN c ON c.method = m.method AND c.status_code = s.status_code
"""


def status_lookup_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.status_lookup(access_log(spark, data_dir), ops.status_lookup_table(spark))


STATUS_LOOKUP_SQL = """
SELECT r.ip, r.timestamp, r.method, r.endpoint, r.status_code, r.latency, s.status_text
FROM request_log r JOIN (VALUES ('200', 'OK'), ('404', 'Not Found'), ('503', 'Service Unavailable'))
  AS s(status_code, status_text) ON r.status_code = s.status_code
"""


def latency_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.requests_per_band(access_log(spark, data_dir), ops.latency_band_table(spark))


LATENCY_BAND_SQL = """
WITH b(band, lo, hi) AS (VALUES ('fast', 0, 100), ('normal', 100, 1000), ('slow', 1000, NULL))
SELECT b.band, count(r.latency) AS requests
FROM b LEFT JOIN request_log r ON r.latency >= b.lo AND (b.hi IS NULL OR r.latency < b.hi)
GROUP BY b.band
"""


def ingest(spark: SparkSession, log: DataFrame, out_dir: str) -> DataFrame:
    """Validate the access log into a typed Parquet table and a quarantine with reasons.

    One pass: every row is checked once and written once to ``out_dir``, split by ``outcome``
    (``outcome=valid`` is the typed table, ``outcome=quarantine`` keeps the original six columns
    and the first failed check as ``reason``). No row fails the job; valid plus quarantined rows
    equal the input. Returns the typed table as read back.
    """
    outcomes = ops.ingest_outcomes(ops.ingest_reason(log))
    outcomes.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    return valid_table(spark, out_dir)


def _outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """What ``ingest`` wrote, also when it had no rows."""
    schema = ops.ingest_outcomes(ops.ingest_reason(spark.createDataFrame([], ACCESS_LOG_SCHEMA))).schema
    return spark.read.schema(schema).parquet(out_dir)


def valid_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed rows written by ``ingest``."""
    return _outcomes(spark, out_dir).where(F.col("outcome") == "valid").select(*ops.VALID_COLUMNS)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows ``ingest`` set aside: the original six columns and ``reason``."""
    return (
        _outcomes(spark, out_dir)
        .where(F.col("outcome") == "quarantine")
        .select(*ops.ACCESS_LOG_COLUMNS, "reason")
    )


def ingest_from_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """``ingest`` starting from the headerless CSV files of the access log."""
    return ingest(spark, read_access_log_csv(spark, csv_path), out_dir)


REQUEST_LOG_INGEST_SQL = """
SELECT ip, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS event_time, method, endpoint,
       CAST(status_code AS INTEGER) AS status, latency
FROM request_log
WHERE ip IS NOT NULL AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_full_match(status_code, '[0-9]{3}') AND latency IS NOT NULL AND latency >= 0
"""


def request_log_ip_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Visits per client IP: a session lasts while the IP's requests come within ``gap`` of each
    other. Returns ``ip, session_start, session_end (last request + gap), requests,
    total_latency`` (sum of known latencies). Rows without a parsed time or an IP are skipped.

    A single client (a monitor, a crawler) can send a large share of all requests; the session
    operator splits each IP's requests by time slice, so such a client is spread over many tasks.
    """
    timed = ops.timed_rows(access_log(spark, data_dir)).select("ip", "event_time", "latency")
    sessions = session_totals(timed, "ip", "event_time", "latency", gap)
    return sessions.select(
        "ip",
        "session_start",
        "session_end",
        F.col("events").alias("requests"),
        F.col("total_count").alias("total_latency"),
    )


REQUEST_LOG_IP_SESSIONS_SQL = f"""
WITH e AS (SELECT ip, event_time AS t, latency FROM {_PARSED_LOG} WHERE event_time IS NOT NULL AND ip IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY ip ORDER BY t) IS NULL
                   OR t > lag(t) OVER (PARTITION BY ip ORDER BY t) + INTERVAL 30 MINUTE
            THEN 1 ELSE 0 END AS new_session FROM e),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT ip, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS requests, CAST(sum(latency) AS BIGINT) AS total_latency
FROM s GROUP BY ip, sid
"""


def cached_recounts(spark: SparkSession, log: DataFrame, attempts: int = 3) -> DataFrame:
    """Counts ``log`` ``attempts`` times while it stays cached; the cache is released afterwards."""
    with persisted(log) as cached:
        counts = [(i + 1, cached.count()) for i in range(attempts)]
    return spark.createDataFrame(counts, "attempt int, row_count bigint")


def cached_log_recounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cached_recounts(spark, access_log(spark, data_dir))


CACHED_LOG_RECOUNTS_SQL = """
SELECT CAST(a AS INTEGER) AS attempt, (SELECT count(*) FROM request_log) AS row_count
FROM range(1, 4) t(a)
"""


def bad_request_filter(log: DataFrame) -> DataFrame:
    """Rows with status 400 on endpoint /users, batch or stream."""
    return ops.filter_status_endpoint(log, "400", "/users")


# Over the stored log as view ``daily_log``.
DAILY_REPORT_SPARK_SQL = """
SELECT log_date, count(*) AS requests, count(DISTINCT ip) AS distinct_ips,
       count_if(status_code LIKE '4%') AS client_errors, count_if(status_code LIKE '5%') AS server_errors,
       avg(CAST(latency AS DOUBLE)) FILTER (WHERE latency >= 0) AS mean_latency
FROM daily_log GROUP BY log_date
"""


def store_daily_log(spark: SparkSession, log: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """One typed log from CSV rows and raw text lines, written once to ``out_dir``.

    Valid rows are in ``outcome=valid``, split by ``log_date``; bad ones are in ``outcome=quarantine`` with
    their ``reason`` and text. Rows are dealt by day, busy days over several files. Returns the valid rows.
    """
    both = ops.unified_log(log, lines)
    both.hint("rebalance", "log_date").write.mode("errorifexists").partitionBy("outcome", "log_date").parquet(out_dir)
    return spark.read.schema(both.schema).parquet(out_dir).where(F.col("outcome") == "valid").drop("outcome", "reason", "line")


def access_log_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, visitors, errors and latency per day over the CSV log and the text log together."""
    run = new_run_dir(spark, "access_log_daily_report")
    stored = store_daily_log(spark, access_log(spark, data_dir), read_table(spark, data_dir, "raw_log_lines"), f"{run}/log")
    with cached_table(spark, stored, "daily_log"):
        report = spark.sql(DAILY_REPORT_SPARK_SQL)
        report.write.parquet(f"{run}/report")
    return spark.read.schema(report.schema).parquet(f"{run}/report")


ACCESS_LOG_DAILY_REPORT_SQL = f"""
WITH lines AS (SELECT string_split(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), ' | ') AS f FROM raw_log_lines),
u AS (SELECT ip, event_time, status_code, latency FROM {_PARSED_LOG}
      UNION ALL SELECT f[1], try_strptime(translate(f[2], '[]', ''), '%d/%b/%Y:%H:%M:%S'), f[-1], NULL FROM lines WHERE len(f) >= 4)
SELECT CAST(event_time AS DATE) AS log_date, count(*) AS requests, count(DISTINCT ip) AS distinct_ips,
       count(*) FILTER (WHERE status_code[1] = '4') AS client_errors,
       count(*) FILTER (WHERE status_code[1] = '5') AS server_errors,
       avg(latency) FILTER (WHERE latency >= 0) AS mean_latency
FROM u WHERE event_time IS NOT NULL AND regexp_full_match(status_code, '[0-9]{{3}}') GROUP BY 1
"""

# Latency of the windows that close while the log is read as comma-separated lines, null as empty text.
LATENCY_WINDOWS_SQL = """
WITH f AS (SELECT string_split(concat_ws(',', coalesce(ip, ''), coalesce(timestamp, ''), coalesce(method, ''), coalesce(endpoint, ''),
                  coalesce(status_code, ''), coalesce(CAST(latency AS VARCHAR), '')), ',') AS f FROM request_log),
v AS (SELECT try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS t, f[3] AS method, f[4] AS endpoint, try_cast(f[6] AS INTEGER) AS latency
      FROM f WHERE len(f) = 6 AND t IS NOT NULL AND regexp_full_match(f[6], '([+-]?[0-9]+)?'))
SELECT w AS window_start, w + INTERVAL 5 MINUTE AS window_end, method, endpoint,
       max(latency) AS max_latency, min(latency) AS min_latency, avg(latency) AS mean_latency
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, t) AS w FROM v)
WHERE w + INTERVAL 5 MINUTE <= (SELECT max(t) FROM v) - INTERVAL 10 MINUTE GROUP BY w, method, endpoint
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page of the site follows another, and where visits end."""
    return ops.page_transitions(access_log(spark, data_dir))


PAGE_TRANSITIONS_SQL = """
WITH r AS (SELECT ip, split_part(endpoint, '?', 1) AS p, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS t FROM (SELECT DISTINCT * FROM request_log)),
n AS (SELECT p, t, lead(p) OVER w AS np, lead(t) OVER w AS nt FROM r WHERE ip IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL
      WINDOW w AS (PARTITION BY ip ORDER BY t, encode(p))),
c AS (SELECT p AS from_path, CASE WHEN nt <= t + INTERVAL 30 MINUTE THEN np END AS to_path, count(*) AS transitions FROM n GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_path) AS share FROM c
"""
