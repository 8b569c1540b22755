"""Rewrites of the access log with a chosen file layout, and partition profiles.

Each rewrite writes a fresh Parquet folder under the shared folder and returns its rows as read
back; ``brook.operators.layout.file_profile`` reports rows per written file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.operators import layout
from brook.session import new_run_dir
from brook.sources.tables import read_table

FILES = 16
PROFILE_PARTITIONS = 16


def _rewrite(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = new_run_dir(spark, job)
    layout.write_parquet(df, path)
    return spark.read.parquet(path)


def request_log_even_files(spark: SparkSession, data_dir: str, files: int = FILES) -> DataFrame:
    """Exactly ``files`` files of nearly equal row counts (round-robin partitioning)."""
    log = read_table(spark, data_dir, "request_log")
    return _rewrite(spark, layout.repartition_even(log, files), "request_log_even")


def request_log_files_by_endpoint(spark: SparkSession, data_dir: str, files: int = FILES) -> DataFrame:
    """At most ``files`` files; all rows of one endpoint (null included) in one file."""
    log = read_table(spark, data_dir, "request_log")
    return _rewrite(spark, layout.repartition_by_key(log, files, "endpoint"), "request_log_by_endpoint")


def request_log_balanced_files(spark: SparkSession, data_dir: str, files: int = FILES) -> DataFrame:
    """``files`` files of nearly equal size; all rows of one endpoint (null included) in one of them."""
    log, path = read_table(spark, data_dir, "request_log"), new_run_dir(spark, "request_log_balanced")
    layout.with_balanced_file(log, "endpoint", files).repartition("file").write.partitionBy("file").parquet(path)
    return spark.read.schema(log.schema).parquet(path).select(log.columns)


def request_log_range_files(spark: SparkSession, data_dir: str, files: int = FILES) -> DataFrame:
    """At most ``files`` files holding non-overlapping ranges of the timestamp text."""
    log = read_table(spark, data_dir, "request_log")
    return _rewrite(spark, layout.repartition_by_range(log, files, "timestamp"), "request_log_ranges")


def engine_partition_profile(spark: SparkSession, data_dir: str, partitions: int = PROFILE_PARTITIONS) -> DataFrame:
    """Rows per engine partition after hash partitioning the access log by IP: a hot client shows
    up as one outsized partition."""
    log = read_table(spark, data_dir, "request_log")
    return layout.hash_partition_profile(log, partitions, "ip")


REQUEST_LOG_ROWS_SQL = "SELECT ip, timestamp, method, endpoint, status_code, latency FROM request_log"
