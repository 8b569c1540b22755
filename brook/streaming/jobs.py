"""Streaming jobs over arriving files and topics.

Each job reads a landing folder (or a topic), applies the same operators as the batch reports,
writes a checkpointed sink and returns the sink's current result as a batch DataFrame. Running a
job again with the same checkpoint resumes where it stopped: only new files are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType, TimestampType

from brook.operators import access_log, quotes, windows
from brook.functions.text import field, full_match, split_exact
from brook.functions.times import parse_time
from brook.operators.topics import decode_book_records
from brook.plans.book_reports import authors_books, price_stats, publish_feeds, responses
from brook.session import new_run_dir
from brook.sources.files import CSV_EXACT_OPTIONS
from brook.sources.tables import ACCESS_LOG_SCHEMA, AUTHOR_SCHEMA, BOOK_SCHEMA, TRAFFIC_SCHEMA
from brook.sources.topics import read_topic
from brook.streaming import runner


def stream_csv(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Headerless CSV files as they arrive in ``path``, with a declared schema."""
    reader = spark.readStream.schema(schema).options(header="false", mode="PERMISSIVE", **CSV_EXACT_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(path)


def stream_json(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """JSON-lines files as they arrive in ``path``, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(path)


def stream_lines(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files as they arrive in ``path`` (a ``value`` column, like a socket source)."""
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


# --- access log ----------------------------------------------------------------------------------


def bad_request_users_stream(spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Appends each CSV log row with status 400 on /users exactly once to ``sink``."""
    rows = access_log.filter_status_endpoint(stream_csv(spark, landing, ACCESS_LOG_SCHEMA, files_per_batch), "400", "/users")
    runner.append_to_parquet(rows, sink, checkpoint)
    return runner.read_written(spark, sink, ACCESS_LOG_SCHEMA)


def latency_stats_stream(spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Latency statistics per method and endpoint, the whole table re-emitted on each trigger."""
    stats = access_log.latency_stats(stream_csv(spark, landing, ACCESS_LOG_SCHEMA, files_per_batch))
    runner.write_complete(stats, sink, checkpoint)
    return runner.latest_snapshot(spark, sink, stats.schema)


def raw_method_counts_stream(spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Requests per method over raw log lines as they arrive, emitted complete."""
    counts = access_log.requests_by_method(access_log.parse_raw_lines(stream_lines(spark, landing, files_per_batch)))
    runner.write_complete(counts, sink, checkpoint)
    return runner.latest_snapshot(spark, sink, counts.schema)


def latency_windows(lines: DataFrame, size: str = "5 minutes", delay: str = "10 minutes") -> DataFrame:
    """Latency per method and endpoint of each ``size`` window over comma-separated log lines.

    Lines with other than six fields, a time that doesn't parse or a latency that is neither empty nor a
    whole number are skipped. A window closes ``delay`` after its end, by the time of the valid lines.
    """
    f = split_exact("value", ",")
    parsed = lines.select(F.inline(F.array(F.struct(f.alias("_f"))))).select(
        parse_time(field("_f", 1)).alias("event_time"),
        field("_f", 2).alias("method"),
        field("_f", 3).alias("endpoint"),
        field("_f", 5).alias("_latency"),
        F.size("_f").alias("_fields"),
    )
    latency = F.when(full_match("_latency", "[+-]?[0-9]+"), F.col("_latency").try_cast("int")).alias("latency")
    valid = (F.col("_fields") == 6) & F.col("event_time").isNotNull() & ((F.col("_latency") == "") | latency.isNotNull())
    stats = (
        parsed.where(valid)
        .select("event_time", "method", "endpoint", latency)
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", size).alias("w"), "method", "endpoint")
        .agg(F.max("latency").alias("max_latency"), F.min("latency").alias("min_latency"), F.avg(F.col("latency").cast("double")).alias("mean_latency"))
    )
    return stats.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *stats.columns[1:])


def closed_latency_windows_stream(spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Appends the latency of each closed five-minute window once, from log lines that have arrived."""
    stats = latency_windows(stream_lines(spark, landing, files_per_batch))
    runner.append_to_parquet(stats, sink, checkpoint)
    return runner.read_written(spark, sink, stats.schema)


def watch_latency_windows(spark: SparkSession, landing: str, checkpoint: str, sink: str, every: str = "2 seconds") -> StreamingQuery:
    """The same, left running with a micro-batch ``every`` two seconds until the query is stopped."""
    return runner.start_sink(latency_windows(stream_lines(spark, landing)), "parquet", "append", checkpoint, every, path=sink)


# --- traffic -------------------------------------------------------------------------------------


def domain_hourly_totals_stream(spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Running totals per domain and hour, emitted complete and sorted by total."""
    events = stream_json(spark, landing, TRAFFIC_SCHEMA, files_per_batch)
    totals = windows.keyed_window_totals(events, "domain", "time", "count", "1 hour").orderBy("total_count")
    runner.write_complete(totals, sink, checkpoint)
    return runner.latest_snapshot(spark, sink, totals.schema).orderBy("total_count")


def top_domain_per_hour_stream(spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Busiest domain(s) per hour over arriving JSON traffic files, ties kept.

    Ranking is not allowed on a streaming aggregate, so the running totals are kept in complete
    mode and each trigger ranks the emitted table (one row per domain and hour) before writing it.
    """
    events = stream_json(spark, landing, TRAFFIC_SCHEMA, files_per_batch).where(F.col("domain").isNotNull())
    totals = windows.keyed_window_totals(events, "domain", "time", "count", "1 hour")
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        runner.snapshot_writer(sink, lambda t: windows.top_per_window(t, "domain"))
    )
    runner.run_available(writer, checkpoint)
    top = windows.top_per_window(spark.createDataFrame([], totals.schema), "domain")
    return runner.latest_snapshot(spark, sink, top.schema)


def watermarked_totals_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    sink: str,
    size: str = "5 minutes",
    delay: str = "10 minutes",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Traffic totals per ``size`` window in update mode with a ``delay`` watermark.

    A row is dropped once its window has closed (its end is at or before the watermark, which
    trails the latest event time seen by ``delay``); state of closed windows is evicted. Returns
    the last emitted total of every window.
    """
    events = stream_json(spark, landing, TRAFFIC_SCHEMA, files_per_batch).where(F.col("time").isNotNull())
    totals = (
        events.withWatermark("time", delay)
        .groupBy(F.window("time", size).alias("w"))
        .agg(F.sum("count").cast("long").alias("total_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_count")
    )
    runner.write_updates(totals, sink, checkpoint)
    return runner.latest_updates(spark, sink, totals.schema, ["window_start"])


# --- catalogue -----------------------------------------------------------------------------------


def closed_hour_totals_stream(
    spark: SparkSession, landing: str, checkpoint: str, sink: str, delay: str = "10 minutes", files_per_batch: int | None = None
) -> DataFrame:
    """Appends each domain's total of an hour once, when the hour has closed.

    An hour has closed when its end is at or before the latest event time less ``delay``; its state is
    then dropped, so state holds a few hours however long the stream runs."""
    events = stream_json(spark, landing, TRAFFIC_SCHEMA, files_per_batch).where(F.col("time").isNotNull())
    totals = (
        events.withWatermark("time", delay)
        .groupBy(F.window("time", "1 hour").alias("w"), "domain")
        .agg(F.sum("count").cast("long").alias("total_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "domain", "total_count")
    )
    runner.append_to_parquet(totals, sink, checkpoint)
    return runner.read_written(spark, sink, totals.schema)


def author_enrich_stream(spark: SparkSession, authors_landing: str, books: DataFrame, checkpoint: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Each arriving author row once, with its book's name and year from the static catalogue
    (null when the author matches no book). The static side is on the right of a left join,
    the only outer join Spark allows between a stream on the left and a table."""
    authors = stream_json(spark, authors_landing, AUTHOR_SCHEMA, files_per_batch)
    enriched = authors_books(authors, books, "left")
    runner.append_to_parquet(enriched, sink, checkpoint)
    return runner.read_written(spark, sink, enriched.schema)


def author_book_join_stream(
    spark: SparkSession, authors_landing: str, books_landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None
) -> DataFrame:
    """Inner join of two arriving JSON streams; each match is appended once, whichever side
    arrives first. Both sides stay in state (no event time bounds the match)."""
    authors = stream_json(spark, authors_landing, AUTHOR_SCHEMA, files_per_batch)
    books = stream_json(spark, books_landing, BOOK_SCHEMA, files_per_batch)
    matches = authors_books(authors, books, "inner")
    runner.append_to_parquet(matches, sink, checkpoint)
    return runner.read_written(spark, sink, matches.schema)


# --- quotes --------------------------------------------------------------------------------------


def quote_batch_writer(out_dir: str):
    """``foreachBatch`` function: per micro-batch, quote counts per ticker and volume per date,
    each written as JSON lines to ``<out_dir>/<report>/batch_id=<n>``."""
    return runner.per_batch_json_writer(
        out_dir,
        {"quotes_per_ticker": quotes.quotes_per_ticker, "volume_per_date": quotes.volume_per_date},
        prepare=quotes.parse_quotes,
    )


def quote_batches_stream(spark: SparkSession, landing: str, checkpoint: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Summarises each micro-batch of quote lines on its own (nothing carried over) and returns
    ``batch_id, ticker, quote_count`` over all written batches."""
    lines = stream_lines(spark, landing, files_per_batch)
    runner.run_available(lines.writeStream.foreachBatch(quote_batch_writer(out_dir)), checkpoint)
    schema = StructType().add("ticker", StringType()).add("quote_count", LongType()).add("batch_id", LongType())
    return runner.read_written(spark, f"{out_dir}/quotes_per_ticker", schema, fmt="json").select("batch_id", "ticker", "quote_count")


def quote_volume_batches_stream(
    spark: SparkSession, landing: str, checkpoint: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """The same summaries; returns the traded volume: ``batch_id, date, total_volume``."""
    quote_batches_stream(spark, landing, checkpoint, out_dir, files_per_batch)
    schema = StructType().add("date", DateType()).add("total_volume", LongType()).add("batch_id", LongType())
    return runner.read_written(spark, f"{out_dir}/volume_per_date", schema, fmt="json").select("batch_id", "date", "total_volume")


# --- topics --------------------------------------------------------------------------------------


def archive_topic_stream(spark: SparkSession, source: str, topic: str, checkpoint: str, archive: str, files_per_batch: int | None = None) -> DataFrame:
    """Copies ``topic`` from its earliest records into a Parquet archive, every record once.

    Restarting with the same checkpoint resumes after the last committed position."""
    records = read_topic(spark, source, topic, "earliest", stream=True, files_per_batch=files_per_batch)
    runner.append_to_parquet(records, archive, checkpoint)
    return runner.read_written(spark, archive, records.schema)


_MARKERS = StructType().add("part_id", IntegerType()).add("marker_offset", LongType())
_TEXT_RECORDS = StructType().add("part_id", IntegerType()).add("msg_offset", LongType()).add("key", StringType()).add("value", StringType()).add("ts", TimestampType())


def marker_cut_writer(out_dir: str, marker: str):
    """``foreachBatch`` function cutting each partition after its first ``marker`` record.

    Markers found so far live in ``<out_dir>/markers/batch_id=<n>`` (one row per partition and
    batch); a batch keeps records at or below the lowest marker of their partition seen in any
    earlier batch or this one. Outputs and markers are keyed by batch id, so a replayed batch
    reproduces exactly what it wrote before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = batch.select(
            "part_id", "msg_offset", F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"), "ts",
        )
        found = decoded.where(F.col("value") == marker).groupBy("part_id").agg(
            F.min("msg_offset").alias("marker_offset")
        )
        found.write.mode("overwrite").parquet(runner.batch_folder(f"{out_dir}/markers", batch_id))
        markers = (
            spark.read.parquet(f"{out_dir}/markers")
            .where(F.col("batch_id") <= batch_id)
            .groupBy("part_id")
            .agg(F.min("marker_offset").alias("marker_offset"))
        )
        kept = decoded.join(F.broadcast(markers), "part_id", "left").where(
            F.col("marker_offset").isNull() | (F.col("msg_offset") <= F.col("marker_offset"))
        ).drop("marker_offset")
        kept.write.mode("overwrite").parquet(runner.batch_folder(f"{out_dir}/records", batch_id))

    return write


def saved_markers(spark: SparkSession, out_dir: str) -> dict[int, int]:
    """The offset of the first marker of each partition that earlier runs have found finished."""
    found = runner.read_written(spark, f"{out_dir}/markers", _MARKERS)
    return {r.part_id: r.first for r in found.groupBy("part_id").agg(F.min("marker_offset").alias("first")).collect()}


def records_until_marker_stream(
    spark: SparkSession, source: str, topic: str, checkpoint: str, out_dir: str, marker: str = "SHUTDOWN", files_per_batch: int | None = None
) -> DataFrame:
    """Consumes each partition of ``topic`` up to and including its first ``marker``; resumable.

    After a restart, what lies behind a marker found before is left out by the scan of an archive.
    """
    records = read_topic(spark, source, topic, "earliest", stream=True, files_per_batch=files_per_batch)
    for part_id, offset in saved_markers(spark, out_dir).items():
        records = records.where((F.col("part_id") != part_id) | (F.col("msg_offset") <= offset))
    runner.run_available(records.writeStream.foreachBatch(marker_cut_writer(out_dir, marker)), checkpoint)
    return runner.read_written(spark, f"{out_dir}/records", _TEXT_RECORDS)


def book_price_stats_stream(
    spark: SparkSession, source: str, checkpoint: str, sink: str, size: str = "1 minute", files_per_batch: int | None = None
) -> DataFrame:
    """Decodes the book topic and keeps max, min and mean price per source and processing-time
    window of ``size``, emitted complete. Undecodable payloads are skipped."""
    records = read_topic(spark, source, "book", "earliest", stream=True, files_per_batch=files_per_batch)
    books = decode_book_records(records).where("valid").withColumn("processed_at", F.current_timestamp())
    stats = price_stats(books, F.col("processed_at"), size)
    runner.write_complete(stats, sink, checkpoint)
    return runner.latest_snapshot(spark, sink, stats.schema)


def closed_minute_prices_stream(
    spark: SparkSession, source: str, checkpoint: str, sink: str, delay: str = "10 minutes", files_per_batch: int | None = None
) -> DataFrame:
    """Appends max, min and mean price per source and minute of record time once the minute has closed.

    A minute has closed when its end is at or before the latest time of a decoded record less ``delay``;
    its state is then dropped. Undecodable payloads are skipped."""
    records = read_topic(spark, source, "book", "earliest", stream=True, files_per_batch=files_per_batch)
    stats = price_stats(decode_book_records(records).where("valid").withWatermark("ts", delay), F.col("ts"))
    runner.append_to_parquet(stats, sink, checkpoint)
    return runner.read_written(spark, sink, stats.schema)


def chars_per_processing_window_stream(
    spark: SparkSession, source: str, topic: str, checkpoint: str, sink: str, size: str = "5 seconds", files_per_batch: int | None = None
) -> DataFrame:
    """Total characters of text records per processing-time window of ``size``, emitted complete."""
    records = read_topic(spark, source, topic, "earliest", stream=True, files_per_batch=files_per_batch)
    lines = records.select(F.col("value").cast("string").alias("value"), F.current_timestamp().alias("processed_at"))
    totals = (
        lines.groupBy(F.window("processed_at", size).alias("w"))
        .agg(F.sum(F.length("value")).cast("long").alias("total_chars"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_chars")
    )
    runner.write_complete(totals, sink, checkpoint)
    return runner.latest_snapshot(spark, sink, totals.schema)


def record_minute_prices_stream(spark: SparkSession, source: str, checkpoint: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Max, min and mean price per source and minute of record time, emitted complete: no record is too late."""
    records = read_topic(spark, source, "book", "earliest", stream=True, files_per_batch=files_per_batch)
    stats = price_stats(decode_book_records(records).where("valid"), F.col("ts"))
    runner.write_complete(stats, sink, checkpoint)
    return runner.latest_snapshot(spark, sink, stats.schema)


def book_price_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """From stored search responses to book messages on a topic, and from there to prices per source and minute."""
    run = new_run_dir(spark, "book_price_monitor")
    publish_feeds(spark, responses(spark, data_dir), f"{run}/topic", f"{run}/feeds")
    return record_minute_prices_stream(spark, f"{run}/topic", f"{run}/checkpoint", f"{run}/sink")
