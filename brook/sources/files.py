"""Batch readers and writers for text, CSV, JSON and catalog tables.

Readers take a declared schema wherever the format allows it: inference costs an extra pass over
the input and gives types that drift with the data. ``scan_csv_inferred`` exists for inputs whose
producers publish no schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options that keep text exactly as written: no trimming of spaces, and null written as \N
# (as Hive and MySQL text exports do) so that an empty text field stays distinct from null.
CSV_EXACT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a ``value`` column."""
    return spark.read.text(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """CSV with a declared schema; malformed fields become null instead of failing the job."""
    return (
        spark.read.schema(schema)
        .options(header=str(header).lower(), mode="PERMISSIVE", **CSV_EXACT_OPTIONS)
        .csv(path)
    )


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line and inferred column types (one extra pass over the input)."""
    return spark.read.options(header="true", inferSchema="true", **CSV_EXACT_OPTIONS).csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; the schema is inferred when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_pairs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``key,value`` text files where an empty value means missing (read as null)."""
    return scan_csv(spark, path, schema)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str) -> DataFrame:
    """A small literal table, such as a lookup or a band definition."""
    return spark.createDataFrame(list(rows), schema)


def range_table(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Integers 0..n-1 in an ``id`` column, generated on the executors."""
    return spark.range(0, n, 1, partitions)


def sql_query(spark: SparkSession, sql: str, views: Mapping[str, DataFrame]) -> DataFrame:
    """Register ``views`` as temporary views and run ``sql`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write CSV that reads back to the same values (spaces kept, '' distinct from null)."""
    df.write.mode(mode).options(header=str(header).lower(), **CSV_EXACT_OPTIONS).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a JSON-lines folder."""
    df.write.mode(mode).json(path)


def write_bucketed(
    df: DataFrame,
    table: str,
    key: str,
    buckets: int,
    path: str,
) -> None:
    """Overwrite catalog table ``table`` stored at ``path``, hashed into ``buckets`` on ``key``.

    Rows are first shuffled on the bucket key so that each task writes one file per bucket, and
    sorted within buckets so that later joins on ``key`` need neither an exchange nor much sorting.
    """
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .option("path", path)
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(table)
    )


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table, keeping its bucketing for the planner."""
    return spark.table(table)
