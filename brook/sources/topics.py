"""Message topics: a live Kafka cluster or a Parquet archive of its records.

A source or target is either ``kafka://host:port[,host:port]`` or the path of a Parquet archive
holding ``topic, part_id, msg_offset, key, value, ts`` (the Kafka record shape with partition and
offset renamed, which are SQL keywords). Jobs read and write both the same way, so a pipeline can
be replayed from an archive exactly as it ran against the cluster.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators.layout import with_sequence
from brook.sources.tables import TOPIC_RECORD_SCHEMA

KAFKA_PREFIX = "kafka://"
ARCHIVE_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("part_id"),
        F.col("offset").alias("msg_offset"),
        "key",
        "value",
        F.col("timestamp").alias("ts"),
    )


def read_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    start: str = "earliest",
    stream: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Records of ``topic`` from a Kafka cluster or an archive, as a batch or a stream.

    ``start`` applies to a first run only: a restarted stream resumes from its checkpoint. An
    archive stream always starts at its earliest files.
    """
    if source.startswith(KAFKA_PREFIX):
        reader = spark.readStream if stream else spark.read
        return _kafka_records(
            reader.format("kafka")
            .option("kafka.bootstrap.servers", source[len(KAFKA_PREFIX):])
            .option("subscribe", topic)
            .option("startingOffsets", start)
            .load()
        )
    if start != "earliest":
        raise ValueError("an archive is read from its earliest records")
    if stream:
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        records = reader.parquet(source)
    else:
        records = spark.read.parquet(source)
    return records.where(F.col("topic") == topic)


def assign_offsets(records: DataFrame, order: list[str]) -> DataFrame:
    """Dense offsets 0, 1, 2, ... per ``part_id`` in the order ``order`` (distributed prefix sums)."""
    numbered = with_sequence(records, ["part_id", *order], "_seq")
    firsts = numbered.groupBy("part_id").agg(F.min("_seq").alias("_first"))
    return (
        numbered.join(F.broadcast(firsts), "part_id")
        .withColumn("msg_offset", F.col("_seq") - F.col("_first"))
        .drop("_seq", "_first")
    )


def next_offsets(spark: SparkSession, archive: str, topic: str) -> dict[int, int]:
    """The offset after the last one of each partition that ``topic`` has in the archive."""
    try:
        records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(archive)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    last = records.where(F.col("topic") == topic).groupBy("part_id").agg(F.max("msg_offset").alias("last"))
    return {r.part_id: r.last + 1 for r in last.collect()}


def first_offset(firsts: dict[int, int]) -> Column:
    """The entry of a row's ``part_id`` in ``firsts``, 0 without one."""
    if not firsts:
        return F.lit(0)
    return F.coalesce(F.create_map(*[F.lit(x) for pair in firsts.items() for x in pair])[F.col("part_id")], F.lit(0))


def write_topic(
    records: DataFrame, target: str, topic: str, partitions: int, order: list[str], keyless: bool = False, time: str | None = None
) -> dict[int, int]:
    """Publish ``key, value`` records to ``topic``.

    To Kafka, the producer picks partitions (key hash, or spreading keyless records). To an
    archive, keyed records go to ``pmod(xxhash64(key), partitions)`` and keyless ones round-robin
    in the order ``order``; offsets are dense per partition and ``ts`` is the column ``time``, or the publish time without one. With
    ``keyless=True`` (every key null) a record's round-robin position gives both its partition and
    its offset, so the records are numbered once. Offsets go on after those that the archive has;
    returned is the first new one of each partition that had any.
    """
    if target.startswith(KAFKA_PREFIX):
        (
            records.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target[len(KAFKA_PREFIX):])
            .option("topic", topic)
            .save()
        )
        return {}
    firsts = next_offsets(records.sparkSession, target, topic)
    with_seq = with_sequence(records.withColumn("ts", F.col(time) if time else F.current_timestamp()), order, "_seq")
    if keyless:
        archived = with_seq.select(
            F.pmod(F.col("_seq"), F.lit(partitions)).cast("int").alias("part_id"),
            F.expr(f"_seq div {int(partitions)}").alias("msg_offset"),
            "key",
            "value",
            "ts",
        )
    else:
        part = F.when(
            F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(partitions))
        ).otherwise(F.pmod(F.col("_seq"), F.lit(partitions)))
        placed = with_seq.withColumn("part_id", part.cast("int"))
        archived = assign_offsets(placed, ["_seq"])
    archived.select(
        F.lit(topic).alias("topic"),
        "part_id",
        (F.col("msg_offset") + first_offset(firsts)).alias("msg_offset"),
        "key",
        "value",
        "ts",
    ).write.mode("append").parquet(target)
    return firsts
