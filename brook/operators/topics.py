"""Topic records: decoding, keyed and keyless partition assignment, markers, lag and redelivery.

Records have the message-topic shape ``topic, part_id, msg_offset, key, value, ts`` (a Kafka
record with partition and offset renamed). Offsets are dense and rising within a partition.
Per-partition questions (markers, lag, redelivery) are answered with aggregates keyed by
partition, never by gathering a partition's records into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brook.functions.book_message import with_book
from brook.operators.joins import join_ranges
from brook.operators.layout import with_sequence

DECODED_COLUMNS = ["part_id", "msg_offset", "key", "value", "ts"]
MARKER = "SHUTDOWN"


def records_of(records: DataFrame, topic: str) -> DataFrame:
    return records.where(F.col("topic") == topic)


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (a null key stays null) beside partition, offset and time."""
    return records.select(
        "part_id",
        "msg_offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "ts",
    )


def to_keyed_records(df: DataFrame, key: F.Column, value: F.Column, partitions: int) -> DataFrame:
    """UTF-8 ``key`` and ``value`` bytes with ``part_no``: a hash of the key, so equal keys share
    a partition (as a keyed producer does)."""
    key_bytes = F.encode(key.cast("string"), "UTF-8")
    return df.select(
        key_bytes.alias("key"),
        F.encode(value.cast("string"), "UTF-8").alias("value"),
    ).withColumn("part_no", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))


def spread_records(df: DataFrame, order: list[str], partitions: int) -> DataFrame:
    """Round-robin partition numbers for keyless records in the order ``order``.

    ``part_no = seq mod partitions`` where ``seq`` is the row's position in that order (a
    distributed prefix sum, see ``with_sequence``), so partition sizes differ by at most one.
    """
    return with_sequence(df, order, "_seq").withColumn(
        "part_no", F.pmod(F.col("_seq"), F.lit(partitions)).cast("int")
    )


def records_until_marker(records: DataFrame, marker: str = MARKER) -> DataFrame:
    """Records of each partition up to and including its first ``marker`` value.

    The marker offset per partition is the lowest offset holding the marker (one small row per
    partition); a partition without a marker keeps every record. Partitions are cut independently.
    """
    markers = (
        records.where(F.col("value") == marker)
        .groupBy("part_id")
        .agg(F.min("msg_offset").alias("_marker_offset"))
    )
    # One row per topic partition, so broadcasting is bounded by the partition count; joining
    # without it would shuffle every record of a partition into a single task.
    joined = records.join(F.broadcast(markers), "part_id", "left")
    return joined.where(
        F.col("_marker_offset").isNull() | (F.col("msg_offset") <= F.col("_marker_offset"))
    ).drop("_marker_offset")


def drop_redelivered(records: DataFrame) -> DataFrame:
    """Keep the first delivery of each (partition, key, value): a record is a redelivery when a
    lower offset in its partition carries equal key and value bytes (two null keys are equal).

    A grouped minimum over the byte values: copies are combined map-side, and a hot key only adds
    rows to its own aggregate.
    """
    firsts = records.groupBy("part_id", "key", "value").agg(
        F.min(F.struct("msg_offset", "ts")).alias("_first")
    )
    return firsts.select("part_id", F.col("_first.msg_offset").alias("msg_offset"), "key", "value", F.col("_first.ts").alias("ts"))


def latest_commits(positions: DataFrame) -> DataFrame:
    """Latest committed offset per group, topic and partition (greatest time, then offset)."""
    return positions.groupBy("group_id", "topic", "part_id").agg(
        F.max(F.struct("committed_at", "committed_offset"))["committed_offset"].alias("committed_offset")
    )


def log_end_offsets(records: DataFrame) -> DataFrame:
    """``topic, part_id, log_end_offset`` = highest offset + 1."""
    return records.groupBy("topic", "part_id").agg((F.max("msg_offset") + 1).alias("log_end_offset"))


def consumer_lag(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Lag of every consumer group on every partition of its topic.

    Groups are the (group_id, topic) pairs of ``positions``; partitions are those the topic has in
    ``records``. ``lag = log_end_offset - committed_offset``, or the log end when the group has
    never committed on the partition.
    """
    groups = positions.select("group_id", "topic").distinct()
    ends = log_end_offsets(records)  # one row per topic partition
    return (
        groups.join(F.broadcast(ends), "topic")
        .join(latest_commits(positions), ["group_id", "topic", "part_id"], "left")
        .select(
            "group_id",
            "topic",
            "part_id",
            "log_end_offset",
            "committed_offset",
            (F.col("log_end_offset") - F.coalesce("committed_offset", F.lit(0))).alias("lag"),
        )
    )


def topic_partition_profile(records: DataFrame) -> DataFrame:
    """Per topic partition: records, keyed records, first and last offset, share of the topic."""
    per_part = records.groupBy("topic", "part_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("key").alias("keyed"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    topic_rows = F.sum("records").over(Window.partitionBy("topic"))
    return per_part.withColumn("share", F.col("records") / topic_rows)


def decode_book_records(records: DataFrame) -> DataFrame:
    """Book messages decoded from record values; adds the seven fields and ``valid``."""
    return with_book(records)


def memo_words(records: DataFrame) -> DataFrame:
    """Tokens of each UTF-8 value split on every single space; empty tokens kept, nothing trimmed."""
    text = F.col("value").cast("string")
    return records.select(
        "part_id", "msg_offset", F.posexplode(F.split(text, " ", -1)).alias("position", "word")
    ).withColumn("position", F.col("position").cast("int"))


def reading_times(positions: DataFrame) -> DataFrame:
    """``group_id, topic, part_id, low, high, read_at``: when a group had read the offsets from low to high.

    That is the earliest of its commits beyond them; repeated and lower later commits change nothing.
    """
    part = ["group_id", "topic", "part_id"]
    commits = positions.groupBy(*part, F.col("committed_offset").alias("high")).agg(F.min("committed_at").alias("at"))
    by_offset = Window.partitionBy(*part).orderBy("high")
    beyond = by_offset.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return commits.select(*part, F.coalesce(F.lag("high").over(by_offset), F.lit(0)).alias("low"), "high", F.min("at").over(beyond).alias("read_at"))


def consumer_delays(records: DataFrame, positions: DataFrame, width: int = 1000) -> DataFrame:
    """Per consumer group and day of the records: how many there are, how many are unread, and how long the rest waited.

    A wait below 0, from clocks that differ, counts as 0. Records meet the group's commits by ranges of
    ``width`` offsets, so a large partition is spread over many tasks.
    """
    groups = positions.select("group_id", "topic").distinct()
    asked = records.select("topic", "part_id", "msg_offset", "ts").join(groups, "topic")
    read = join_ranges(asked, reading_times(positions), "msg_offset", "low", "high", width, on=["group_id", "topic", "part_id"], how="left")
    wait = F.when(F.col("read_at").isNotNull(), F.greatest(F.unix_micros("read_at") - F.unix_micros("ts"), F.lit(0)))
    return read.groupBy("group_id", "topic", F.to_date("ts").alias("record_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("read_at").isNull()).alias("unread"),
        (F.sum(wait.cast("decimal(20,0)")).cast("double") / F.count(wait) / 1_000_000).alias("mean_wait_seconds"),
        (F.max(wait) / 1_000_000).alias("max_wait_seconds"),
    )
