"""Running streams to completion, and sinks that survive replays and restarts.

Every stream keeps its progress in a checkpoint folder. Running it again with the same
checkpoint resumes after the last committed micro-batch, so a job can be stopped and restarted
without losing or repeating input. ``run_available`` processes whatever has arrived and stops,
which is how scheduled (rather than always-on) streaming jobs run.

Sinks:

- append-mode results go to a Parquet file sink, which commits each batch exactly once;
- complete-mode results (whole tables) go through ``snapshot_writer``: each micro-batch writes
  its table to ``batch_id=<n>``, and a replayed batch rewrites only its own folder;
- update-mode results go through ``write_updates``: each batch writes its changed rows to its
  own ``batch_id=<n>`` folder, and ``latest_updates`` keeps the newest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import IntegerType, StructType


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` on all input available now (in as many micro-batches as the source's
    per-trigger limits allow), wait for it to finish and return the finished query."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_sink(
    df: DataFrame,
    fmt: str,
    mode: str,
    checkpoint: str,
    every: str | None = None,
    options: dict[str, str] | None = None,
    path: str | None = None,
) -> StreamingQuery:
    """Start a long-running stream into ``fmt`` (``parquet``, ``console``, ``kafka``...) with output
    ``mode`` and a micro-batch every ``every`` (e.g. ``'2 seconds'``)."""
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if every:
        writer = writer.trigger(processingTime=every)
    return writer.start(path) if path else writer.start()


def read_written(spark: SparkSession, path: str, schema: StructType, batches: bool = False, fmt: str = "parquet") -> DataFrame:
    """What a job has written to the folder ``path``; no rows while nothing has arrived.

    With ``batches`` the rows lie in a folder for each micro-batch and get its ``batch_id``.
    """
    if batches:
        schema = StructType([*schema.fields]).add("batch_id", IntegerType())
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_to_parquet(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append every new row once to the Parquet folder ``path``."""
    return run_available(df.writeStream.format("parquet").outputMode("append").option("path", path), checkpoint)


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def snapshot_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function writing each micro-batch's result table to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def per_batch_json_writer(
    out_dir: str,
    reports: dict[str, Callable[[DataFrame], DataFrame]],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
):
    """``foreachBatch`` function running batch ``reports`` on each micro-batch on its own.

    Each report is written as JSON lines to ``<out_dir>/<name>/batch_id=<n>``. ``prepare`` runs
    once per batch and is cached while the reports read it; empty batches write nothing, and a
    replayed batch replaces only its own folders. Nothing is carried between batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        prepared = (prepare(batch) if prepare else batch).persist()
        try:
            if prepared.isEmpty():
                return
            for name, report in reports.items():
                report(prepared).write.mode("overwrite").json(batch_folder(f"{out_dir}/{name}", batch_id))
        finally:
            prepared.unpersist()

    return write


def write_complete(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Run a complete-mode aggregate, writing the whole result table on every trigger."""
    writer = df.writeStream.outputMode("complete").foreachBatch(snapshot_writer(path))
    return run_available(writer, checkpoint)


def latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table written by the newest micro-batch of a snapshot sink."""
    snapshots = read_written(spark, path, schema, batches=True)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def write_updates(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Run an update-mode aggregate, keeping each batch's changed rows in its own folder."""
    writer = df.writeStream.outputMode("update").foreachBatch(snapshot_writer(path))
    return run_available(writer, checkpoint)


def latest_updates(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The newest emitted row per key of an update log."""
    updates = read_written(spark, path, schema, batches=True)
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return updates.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).drop(
        "_newest", "batch_id"
    )
