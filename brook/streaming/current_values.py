"""The current value of each key of a topic, in a stored table that is updated as records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.sources.topics import read_topic
from brook.streaming import runner
from brook.streaming.merged_table import MergedTable

#: A record is a redelivered copy if the same key and value stand at most so many offsets before it.
COPY_OFFSETS = 200
#: Parts of the table. A small batch changes at most one part for each of its keys.
PARTS = 256

CURRENT = "part_id int, key string, value string, msg_offset long, ts timestamp, updates long"
SEEN = "part_id int, key string, value string, msg_offset long"


def new_records(records: DataFrame, seen: DataFrame, distance: int = COPY_OFFSETS) -> tuple[DataFrame, DataFrame]:
    """``records`` without redelivered copies, and the last offset of each key and value.

    ``seen`` holds such offsets of earlier records. Offsets are cut into blocks of ``distance``: within a
    block only the first record of a key and value can be new, and whether it is depends on the last one
    of the block before. So however often a value repeats, only one row per block is shuffled.
    """
    key = ["part_id", "key", "value"]
    every = records.select(*key, "msg_offset", "ts", F.lit(True).alias("arrived")).unionByName(
        seen.select(*key, "msg_offset", F.lit(None).cast("timestamp").alias("ts"), F.lit(False).alias("arrived"))
    )
    block = F.floor(F.col("msg_offset") / distance).alias("block")
    blocks = every.groupBy(*key, block).agg(F.min(F.struct("msg_offset", "arrived", "ts")).alias("first"), F.max("msg_offset").alias("last"))
    before = blocks.select(*[F.col(c).alias(f"_{c}") for c in key], (F.col("block") + 1).alias("_block"), F.col("last").alias("_last"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key] + [F.col("block") == F.col("_block")]
    copy = F.coalesce(F.col("first.msg_offset") - F.col("_last") <= distance, F.lit(False))
    new = blocks.join(before, same, "left").where(F.col("first.arrived") & ~copy).select(*key, "first.msg_offset", "first.ts")
    return new, blocks.groupBy(*key).agg(F.max("last").alias("msg_offset"))


def current_values_writer(folder: str):
    """``foreachBatch`` function that merges the keyed records of each batch into the table in ``folder``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        current, seen = MergedTable(batch.sparkSession, f"{folder}/current", CURRENT), MergedTable(batch.sparkSession, f"{folder}/seen", SEEN)
        keyed = batch.where("key is not null").select("part_id", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "msg_offset", "ts").persist()
        try:
            ends = {str(r.part_id): r.last for r in keyed.groupBy("part_id").agg(F.max("msg_offset").alias("last")).collect()}
            new, last = new_records(keyed, seen.read(set(ends), before=batch_id))
            # Only values of the last few offsets can have copies among the records to come.
            end = F.create_map(*[F.lit(x) for pair in ends.items() for x in pair])[F.col("part")] if ends else F.lit(0)
            recent = last.withColumn("part", F.col("part_id").cast("string")).where(F.col("msg_offset") > end - COPY_OFFSETS)
            part = F.pmod(F.xxhash64("part_id", "key"), F.lit(PARTS)).cast("string")
            changes = new.withColumn("updates", F.lit(1).cast("long")).withColumn("part", part).persist()
            changed = {r.part for r in changes.select("part").distinct().collect()}
            rows = current.read(changed, before=batch_id).unionByName(changes)
            newest = F.max(F.struct("msg_offset", "value", "ts")).alias("newest")
            merged = rows.groupBy("part", "part_id", "key").agg(newest, F.sum("updates").alias("updates"))
            current.write(merged.select("part", "part_id", "key", "newest.value", "newest.msg_offset", "newest.ts", "updates"), batch_id)
            seen.write(recent, batch_id)
            changes.unpersist()
        finally:
            keyed.unpersist()

    return write


def current_values_stream(spark: SparkSession, source: str, topic: str, checkpoint: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """``part_id, key, value, msg_offset, ts, updates``: the newest record of each partition and key of
    ``topic``, and how many records have set it.

    Reads from the earliest offset and goes on where it stopped. Records without a key and redelivered
    copies change nothing. A batch rewrites only the parts of the table that hold its keys.
    """
    records = read_topic(spark, source, topic, "earliest", stream=True, files_per_batch=files_per_batch)
    runner.run_available(records.writeStream.foreachBatch(current_values_writer(folder)), checkpoint)
    return MergedTable(spark, f"{folder}/current", CURRENT).read().drop("part")


CURRENT_VALUES_SQL = """
WITH r AS (SELECT part_id, decode(key) AS key, decode(value) AS value, msg_offset, ts FROM topic_messages WHERE topic = 'demo' AND key IS NOT NULL),
o AS (SELECT *, lag(msg_offset) OVER (PARTITION BY part_id, key, value ORDER BY msg_offset) AS before FROM r)
SELECT part_id, key, arg_max(struct_pack(v := value), msg_offset).v AS value, max(msg_offset) AS msg_offset, arg_max(ts, msg_offset) AS ts, count(*) AS updates
FROM o WHERE before IS NULL OR msg_offset - before > 200 GROUP BY part_id, key
"""
