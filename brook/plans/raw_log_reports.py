"""Reports over raw pipe-separated access-log lines (table ``raw_log_lines``, or text files).

Lines are parsed once by ``brook.operators.access_log.parse_raw_lines``; unusable lines (blank,
comments, truncated) are skipped, never failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.operators import access_log as ops
from brook.sources.files import scan_text
from brook.sources.tables import read_table


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_raw_lines(read_table(spark, data_dir, "raw_log_lines"))


def method_counts_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Requests per method, reading the log as text lines from ``path``."""
    return ops.requests_by_method(ops.parse_raw_lines(scan_text(spark, path)))


def raw_log_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.requests_by_method(raw_lines(spark, data_dir))


def raw_log_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.request_columns(ops.filter_status(raw_lines(spark, data_dir), "404"))


def raw_log_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.request_columns(ops.filter_status_class(raw_lines(spark, data_dir), "2"))


def raw_log_post_playbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.request_columns(ops.filter_request(raw_lines(spark, data_dir), "POST", "/playbooks"))


def raw_log_requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.requests_by_minute(raw_lines(spark, data_dir))


def raw_log_ips_by_status_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ips_by_status_method(raw_lines(spark, data_dir))


def raw_log_ip_hits_by_status_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ip_hits_by_status_method(raw_lines(spark, data_dir))


# The parse in DuckDB SQL: trim, split on ' | ', keep lines with at least four fields.
_PARSED_LINES = r"""
(SELECT f[1] AS ip, replace(replace(f[2], '[', ''), ']', '') AS time,
        replace(f[3], '"', '') AS request, f[len(f)] AS status,
        split_part(replace(f[3], '"', ''), ' ', 1) AS method
 FROM (SELECT string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' | ') AS f FROM raw_log_lines)
 WHERE len(f) >= 4) AS p
"""

RAW_LOG_METHOD_COUNTS_SQL = f"""
SELECT method, count(*) AS request_count FROM {_PARSED_LINES} WHERE method <> '' GROUP BY method
"""

RAW_LOG_NOT_FOUND_SQL = f"SELECT ip, time, request, status FROM {_PARSED_LINES} WHERE status = '404'"

RAW_LOG_SUCCESS_SQL = f"SELECT ip, time, request, status FROM {_PARSED_LINES} WHERE starts_with(status, '2')"

RAW_LOG_POST_PLAYBOOKS_SQL = f"""
SELECT ip, time, request, status FROM {_PARSED_LINES}
WHERE starts_with(request, 'POST') AND contains(request, '/playbooks')
"""

RAW_LOG_REQUESTS_PER_MINUTE_SQL = f"""
SELECT CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute, count(*) AS request_count
FROM (SELECT try_strptime(time, '%d/%b/%Y:%H:%M:%S') AS t FROM {_PARSED_LINES})
WHERE t IS NOT NULL GROUP BY 1, 2
"""

RAW_LOG_IPS_BY_STATUS_METHOD_SQL = f"""
SELECT status, method, list_sort(list(ip)) AS ips FROM {_PARSED_LINES}
WHERE method <> '' GROUP BY status, method
"""

RAW_LOG_IP_HITS_SQL = f"""
SELECT status, method, ip, count(*) AS hits FROM {_PARSED_LINES}
WHERE method <> '' GROUP BY status, method, ip
"""
