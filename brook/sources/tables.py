"""Named Parquet tables in a data folder, and the declared schemas of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Access log as written by the web tier: headerless CSV, latency in milliseconds.
ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("latency", T.IntegerType()),
    ]
)

# Domain traffic events, one JSON object per line.
TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("time", T.TimestampType()),
    ]
)

AUTHOR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("book_id", T.LongType()),
    ]
)

BOOK_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("year", T.LongType()),
    ]
)

# Archived topic records: the Kafka record shape with partition and offset renamed.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
