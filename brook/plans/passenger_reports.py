"""Reports over the passenger manifest (table ``passengers``, or its CSV export)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brook.operators import layout, passengers as ops
from brook.session import new_run_dir
from brook.sources.files import scan_csv_inferred
from brook.sources.tables import read_table

MAX_FILES = 5

log = logging.getLogger(__name__)


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def first_class_adults(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.first_class_adults(passengers(spark, data_dir))


def passenger_survival_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each passenger was to survive, judged by the other passengers."""
    return ops.survival_chances(passengers(spark, data_dir))


def cohort_means_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Mean fare of male passengers per survival flag and class, from a CSV with a header line
    (column types inferred)."""
    return ops.male_fare_means(scan_csv_inferred(spark, csv_path))


def passenger_cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.male_fare_means(passengers(spark, data_dir))


def coalesced_write(spark: SparkSession, df: DataFrame, path: str, max_files: int = MAX_FILES) -> tuple[DataFrame, int]:
    """Writes ``df`` as a Parquet folder of at most ``max_files`` files and returns the written
    rows as read back and their number, which is counted while they are written. Only these rows are
    shuffled, so that the scan and its filters keep all their tasks."""
    written = Observation()
    counted = layout.repartition_even(df, max_files).observe(written, F.count(F.lit(1)).alias("rows"))
    layout.write_parquet(counted, path)
    return spark.read.schema(df.schema).parquet(path), written.get["rows"]


def passengers_coalesced_write(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_run_dir(spark, "first_class_adults")
    rows, count = coalesced_write(spark, first_class_adults(spark, data_dir), path)
    log.info("wrote %d rows to %s", count, path)
    return rows


FIRST_CLASS_ADULTS_SQL = "SELECT passenger_id, survived FROM passengers WHERE pclass = 1 AND age >= 20"

PASSENGER_COHORT_MEANS_SQL = """
SELECT survived, pclass, avg(fare) AS mean_fare FROM passengers WHERE sex = 'male' GROUP BY survived, pclass
"""
