"""Data layout: partitioning, file layout, caching, partition profiles and global sequence numbers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def repartition_even(df: DataFrame, n: int) -> DataFrame:
    """Round-robin into ``n`` partitions of nearly equal row counts."""
    return df.repartition(n)


def repartition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition into ``n`` partitions: equal keys (null included) share a partition."""
    return df.repartition(n, *keys)


def repartition_by_range(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Range-partition into at most ``n`` partitions with sampled bounds; nulls sort first."""
    return df.repartitionByRange(n, *keys)


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` partitions without a shuffle (upstream tasks are merged)."""
    return df.coalesce(n)


def sort_by(df: DataFrame, *columns: str, descending: bool = False) -> DataFrame:
    """Global sort on ``columns`` (range-partitioned, then sorted within partitions)."""
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in columns]
    return df.orderBy(*cols)


def first_rows(df: DataFrame, n: int, *order: str) -> DataFrame:
    """The first ``n`` rows in ``order``; a top-k, so only ``n`` rows per task are kept and merged."""
    return df.orderBy(*order).limit(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per Spark partition of ``df``: ``partition_id, rows, share``, to expose skew.

    Counted on the executors; only one row per partition reaches the driver.
    """
    return _shares(df, F.spark_partition_id())


def hash_partition_profile(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """The profile that ``df`` would have in ``n`` hash partitions by ``keys``, without moving its rows.

    Spark deals a row by the same hash, so counts per hash value, added up within each task first, are enough.
    """
    return _shares(df, F.pmod(F.hash(*keys), F.lit(n)))


def _shares(df: DataFrame, partition: Column) -> DataFrame:
    counts = df.groupBy(partition.alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))  # over one row per partition
    return counts.withColumn("share", F.col("rows") / total)


def file_profile(df: DataFrame) -> DataFrame:
    """Rows per file of a file-backed DataFrame: ``file, rows``."""
    return df.groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("rows"))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keeps ``df`` cached for the ``with`` block and releases it afterwards."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def cached_table(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Registers ``df`` as view ``name``, caches it eagerly with CACHE TABLE, uncaches on exit."""
    df.createOrReplaceTempView(name)
    spark.sql(f"CACHE TABLE {name}")
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"UNCACHE TABLE IF EXISTS {name}")


_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its lower 33 bits


def with_sequence(df: DataFrame, order: list[str], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 0-based position of each row in the total order ``order``.

    Distributed like ``zipWithIndex``: rows are range-partitioned and sorted on ``order``, each
    row takes its position within its partition, and a prefix sum over per-partition row counts
    (one small row per partition, broadcast) shifts the positions. No step gathers the rows into
    one task. ``order`` must be a total order (unique keys) for positions to be repeatable.

    The sorted rows are read twice (for the counts and for the positions). Range bounds come from
    a random sample, so the sorted data is checkpointed once to the shared checkpoint folder and
    both reads see the same partitions; the checkpoint also cuts the lineage.
    """
    session = df.sparkSession
    n = partitions or max(
        int(session.conf.get("spark.sql.shuffle.partitions")), session.sparkContext.defaultParallelism
    )
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    local = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, subset=["_start"])
    return (
        local.join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + F.col("_pos"))
        .drop("_part", "_pos", "_start")
    )


def with_balanced_file(df: DataFrame, key: str, files: int, name: str = "file") -> DataFrame:
    """Adds ``name``, from 0 to ``files - 1``: all rows of one ``key`` in one file, and files of nearly equal size.

    Keys are lined up and the line is cut into equal numbers of rows, so a file differs from the average by
    no more than the largest key has. Running totals are taken within groups of keys and over the few
    groups, so the keys are never in one task.
    """
    group = F.pmod(F.xxhash64("_key"), F.lit(1024))
    sizes = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_group", group)
    groups = sizes.groupBy("_group").agg(F.sum("_rows").alias("_group_rows"))
    line = Window.orderBy("_group")
    groups = groups.select("_group", (F.sum("_group_rows").over(line) - F.col("_group_rows")).alias("_before"), F.sum("_group_rows").over(Window.partitionBy(F.lit(0))).alias("_total"))
    within = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_key")) - F.col("_rows")
    placed = sizes.withColumn("_within", within).join(F.broadcast(groups), "_group")
    placed = placed.select("_key", F.floor((F.col("_before") + F.col("_within")) * files / F.col("_total")).cast("int").alias(name))
    return df.join(placed, df[key].eqNullSafe(placed["_key"])).drop("_key")
