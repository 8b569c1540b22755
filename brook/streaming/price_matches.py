"""Listings of one book in both feeds, matched while the messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.text import last_token, strip_ws
from brook.operators.topics import decode_book_records
from brook.sources.topics import read_topic
from brook.streaming import runner
from brook.streaming.joins import join_stream_stream


def listings(records: DataFrame, source: str, prefix: str) -> DataFrame:
    """Priced books of one ``source`` with an ISBN-13, their columns named with ``prefix``; payloads that don't decode are left out."""
    books = decode_book_records(records).where("valid").select("part_id", "msg_offset", "price", "source", last_token(strip_ws("isbn"), " ").alias("isbn13"), "ts")
    found = books.where((F.col("source") == source) & (F.col("isbn13") != "") & (F.col("price") > 0))
    return found.select(*[F.col(c).alias(f"{prefix}_{c}") for c in ("isbn13", "part_id", "msg_offset", "price", "ts")])


def price_matches(a_records: DataFrame, b_records: DataFrame, within: str = "24 hours", delay: str = "10 minutes") -> DataFrame:
    """Pairs of a ``feed_a`` and a ``feed_b`` listing of one ISBN-13 whose times differ by ``within`` at most.

    Either may arrive first. A listing leaves the state when no record that is up to ``delay`` late can
    match it any more, so the state holds about ``within`` of the stream however long it runs.
    """
    a, b = listings(a_records, "feed_a", "a"), listings(b_records, "feed_b", "b")
    pairs = join_stream_stream(a, b, F.col("a_isbn13") == F.col("b_isbn13"), left_time="a_ts", right_time="b_ts", delay=delay, within=within)
    return pairs.select(
        F.col("a_isbn13").alias("isbn13"), "a_part_id", "a_msg_offset", "b_part_id", "b_msg_offset", "a_price", "b_price", (F.col("b_price") - F.col("a_price")).alias("price_gap")
    )


def price_matches_stream(spark: SparkSession, source: str, checkpoint: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Appends each such pair of the book topic once to ``sink``."""
    a, b = (read_topic(spark, source, "book", "earliest", stream=True, files_per_batch=files_per_batch) for _ in "ab")
    pairs = price_matches(a, b)
    runner.append_to_parquet(pairs, sink, checkpoint)
    return runner.read_written(spark, sink, pairs.schema)
