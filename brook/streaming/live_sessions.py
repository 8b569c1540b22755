"""Sessions of traffic as they end, from a feed that delivers some events twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.text import strip_ws
from brook.sources.tables import TRAFFIC_SCHEMA
from brook.streaming import runner
from brook.streaming.jobs import stream_json
from brook.streaming.joins import drop_redelivered_stream


def closed_sessions(events: DataFrame, gap: str = "30 minutes", delay: str = "10 minutes") -> DataFrame:
    """``domain, session_start, session_end, events, total_count`` of each session of a domain once it has closed.

    Domains are trimmed and put in lower case; events without one, or without a time, are skipped. A
    session ends ``gap`` after its last event, and closes when the latest event lies ``delay`` beyond that.
    State holds open sessions and the ids of the last ``delay`` only.
    """
    domain = F.lower(strip_ws("domain")).alias("domain")
    clean = events.select("id", domain, "count", "time").where(F.col("time").isNotNull() & (F.col("domain") != ""))
    once = drop_redelivered_stream(clean, ["id"], "time", delay)
    sessions = once.groupBy("domain", F.session_window("time", gap).alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("count").cast("long").alias("total_count")
    )
    return sessions.select("domain", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"), "events", "total_count")


def closed_sessions_stream(spark: SparkSession, landing: str, checkpoint: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Appends each closed session of the JSON traffic files in ``landing`` once to ``sink``."""
    sessions = closed_sessions(stream_json(spark, landing, TRAFFIC_SCHEMA, files_per_batch))
    runner.append_to_parquet(sessions, sink, checkpoint)
    return runner.read_written(spark, sink, sessions.schema)


CLOSED_SESSIONS_SQL = r"""
WITH e AS (SELECT DISTINCT ON (id) lower(regexp_replace(domain, '^\s+|\s+$', '', 'g')) AS domain, "count" AS n, time FROM traffic_events),
c AS (SELECT * FROM e WHERE time IS NOT NULL AND domain <> ''),
s AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY domain ORDER BY time) > INTERVAL 30 MINUTE, true) AS starts FROM c),
g AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY domain ORDER BY time) AS session FROM s)
SELECT domain, min(time) AS session_start, max(time) + INTERVAL 30 MINUTE AS session_end, count(*) AS events, CAST(sum(n) AS BIGINT) AS total_count
FROM g GROUP BY domain, session HAVING max(time) + INTERVAL 30 MINUTE <= (SELECT max(time) FROM c) - INTERVAL 10 MINUTE
"""
