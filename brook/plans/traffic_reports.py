"""Event-time reports over domain traffic (table ``traffic_events``).

Redelivered rows (same id) count again unless a report says otherwise; rows without a time are
skipped. Windows are half-open and aligned to whole UTC hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.operators import windows
from brook.sources.files import scan_json
from brook.sources.tables import TRAFFIC_SCHEMA, read_table


def traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_events")


def traffic_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.tumbling_totals(traffic(spark, data_dir), "time", "count", "1 hour")


def traffic_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.sliding_totals(traffic(spark, data_dir), "time", "count", "2 hours", "1 hour")


def domain_hourly_totals(df: DataFrame) -> DataFrame:
    """Total count per domain (as written, null its own group) and hour."""
    return windows.keyed_window_totals(df, "domain", "time", "count", "1 hour")


def top_domain_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = domain_hourly_totals(traffic(spark, data_dir).where("domain IS NOT NULL"))
    return windows.top_per_window(totals, "domain", "total_count", 1)


def traffic_domain_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.session_totals(traffic(spark, data_dir), "domain", "time", "count", "30 minutes")


def traffic_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.drop_redelivered_by_id(traffic(spark, data_dir), "id")


_HOUR = "time_bucket(INTERVAL 1 HOUR, timezone('UTC', time))"

TRAFFIC_HOURLY_TOTALS_SQL = f"""
SELECT {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end,
       CAST(sum(count) AS BIGINT) AS total_count
FROM traffic_events WHERE time IS NOT NULL GROUP BY 1, 2
"""

TRAFFIC_SLIDING_TOTALS_SQL = f"""
SELECT w AS window_start, w + INTERVAL 2 HOUR AS window_end, CAST(sum(count) AS BIGINT) AS total_count
FROM (SELECT {_HOUR} AS w, count FROM traffic_events WHERE time IS NOT NULL
      UNION ALL
      SELECT {_HOUR} - INTERVAL 1 HOUR AS w, count FROM traffic_events WHERE time IS NOT NULL)
GROUP BY 1, 2
"""

TOP_DOMAIN_PER_HOUR_SQL = f"""
WITH t AS (
  SELECT {_HOUR} AS window_start, domain, CAST(sum(count) AS BIGINT) AS total_count
  FROM traffic_events WHERE time IS NOT NULL AND domain IS NOT NULL GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, domain, total_count FROM t
WHERE total_count = (SELECT max(total_count) FROM t t2 WHERE t2.window_start = t.window_start)
"""

TRAFFIC_DOMAIN_SESSIONS_SQL = """
WITH e AS (
  SELECT domain, timezone('UTC', time) AS t, count FROM traffic_events
  WHERE time IS NOT NULL AND domain IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY domain ORDER BY t) IS NULL
                   OR t > lag(t) OVER (PARTITION BY domain ORDER BY t) + INTERVAL 30 MINUTE
            THEN 1 ELSE 0 END AS new_session FROM e),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY domain ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT domain, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, CAST(sum(count) AS BIGINT) AS total_count
FROM s GROUP BY domain, sid
"""

TRAFFIC_DROP_REDELIVERED_SQL = """
SELECT id, any_value(domain) AS domain, any_value(count) AS count, any_value(timezone('UTC', time)) AS time
FROM traffic_events GROUP BY id
"""

DOMAIN_HOURLY_TOTALS_SQL = f"""
SELECT {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end, domain,
       CAST(sum(count) AS BIGINT) AS total_count
FROM traffic_events WHERE time IS NOT NULL GROUP BY 1, 2, 3
"""


def daily_ranks_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Domains of each day by traffic, with their totals of the day before, from JSON-lines files."""
    return windows.daily_ranks(scan_json(spark, path, TRAFFIC_SCHEMA))


TRAFFIC_DOMAIN_DAILY_REPORT_SQL = r"""
WITH e AS (SELECT DISTINCT ON (id) lower(regexp_replace(domain, '^\s+|\s+$', '', 'g')) AS domain, "count" AS n, time FROM traffic_events),
t AS (SELECT CAST(time AS DATE) AS traffic_date, domain, count(*) AS events, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_count
      FROM e WHERE time IS NOT NULL AND domain <> '' GROUP BY 1, 2)
SELECT t.*, CAST(rank() OVER (PARTITION BY t.traffic_date ORDER BY t.total_count DESC) AS INTEGER) AS day_rank, p.total_count AS previous_total
FROM t LEFT JOIN t p ON p.domain = t.domain AND p.traffic_date = t.traffic_date - 1
"""
