"""Requests per endpoint up to any instant, from a stored view that each run brings up to date.

The view holds two tables with a part for each day. ``counts`` has the day's requests per endpoint and
second. ``openings`` has every endpoint's requests of all days before. So an instant needs one part of
each. A run reads the log files that are new, and rewrites the counts of the days they touch and the
openings of the days after those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.times import parse_time
from brook.sources.tables import ACCESS_LOG_SCHEMA
from brook.streaming import runner
from brook.streaming.jobs import stream_csv
from brook.streaming.merged_table import MergedTable

COUNTS = "endpoint string, at timestamp, requests long"
OPENINGS = "endpoint string, requests long"


class EndpointTotalsView:
    """The view stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.counts, self.openings = MergedTable(spark, f"{folder}/counts", COUNTS), MergedTable(spark, f"{folder}/openings", OPENINGS)

    def add(self, log: DataFrame, batch_id: int) -> None:
        """Merge log rows into the view; rows whose time is null or doesn't parse are skipped."""
        at = parse_time("timestamp").alias("at")
        new = log.select("endpoint", at).where("at is not null").groupBy("endpoint", "at").agg(F.count(F.lit(1)).alias("requests"))
        new = new.withColumn("part", F.date_format("at", "yyyy-MM-dd")).persist()
        try:
            days = {r.part for r in new.select("part").distinct().collect()}
            if not days:
                return
            merged = self.counts.read(days, before=batch_id).unionByName(new)
            self.counts.write(merged.groupBy("part", "endpoint", "at").agg(F.sum("requests").alias("requests")), batch_id)
            self._write_openings(min(days), batch_id)
        finally:
            new.unpersist()

    def _write_openings(self, changed: str, batch_id: int) -> None:
        """Openings of every day after the first ``changed`` one, up to the day after the last one with requests."""
        known = set(self.counts.newest(before=batch_id + 1))
        after = dt.date.fromisoformat(max(known)) + dt.timedelta(days=1)
        totals = self.counts.read({d for d in known if d >= changed}, before=batch_id + 1).groupBy("endpoint", "part").agg(F.sum("requests").alias("requests"))
        # What came before the first changed day is known from that day's own opening, or from the last one.
        opened = [d for d in self.openings.newest(before=batch_id) if d <= changed]
        earlier = self.openings.read({max(opened)} if opened else set(), before=batch_id).withColumn("part", F.date_format(F.date_sub(F.lit(changed).cast("date"), 1), "yyyy-MM-dd"))
        by_day = Window.partitionBy("endpoint").orderBy("day")
        running = earlier.unionByName(totals).select(
            "endpoint", F.col("part").cast("date").alias("day"), F.sum("requests").over(Window.partitionBy("endpoint").orderBy("part")).alias("requests")
        )
        until = F.coalesce(F.lead("day").over(by_day), F.lit(after))
        openings = running.withColumn("until", until).select("endpoint", "requests", F.explode(F.sequence(F.date_add("day", 1), "until")).alias("day")).where(F.col("day") > F.lit(changed).cast("date"))
        self.openings.write(openings.select("endpoint", "requests", F.date_format("day", "yyyy-MM-dd").alias("part")), batch_id)

    def as_of(self, instants: list[dt.datetime]) -> DataFrame:
        """``as_of, endpoint, request_count``: requests at or before each instant (UTC), where there are any."""
        openings, counts = self.openings.newest(), self.counts.newest()
        wanted = []
        for instant in instants:
            day = instant.date().isoformat()
            # Without an opening of its own, a day opens like the last one before it that has one.
            opening = max((d for d in openings if d <= day), default=None)
            wanted.append((instant.replace(tzinfo=dt.timezone.utc), opening, day if day in counts else None))
        asked = F.broadcast(self.spark.createDataFrame(wanted, "as_of timestamp, opening string, day string"))
        before = self.openings.read({w[1] for w in wanted if w[1]}).join(asked, F.col("part") == F.col("opening")).select("as_of", "endpoint", "requests")
        own = self.counts.read({w[2] for w in wanted if w[2]}).join(asked, (F.col("part") == F.col("day")) & (F.col("at") <= F.col("as_of")))
        return before.unionByName(own.select("as_of", "endpoint", "requests")).groupBy("as_of", "endpoint").agg(F.sum("requests").alias("request_count"))


def update_totals_view(spark: SparkSession, landing: str, checkpoint: str, folder: str, files_per_batch: int | None = None) -> EndpointTotalsView:
    """Bring the view in ``folder`` up to date with the CSV log files that have arrived in ``landing``.

    Files read by an earlier run aren't opened again. A run that failed is repeated by the next one.
    """
    log = stream_csv(spark, landing, ACCESS_LOG_SCHEMA, files_per_batch)
    writer = log.writeStream.foreachBatch(lambda batch, batch_id: EndpointTotalsView(batch.sparkSession, folder).add(batch, batch_id))
    runner.run_available(writer, checkpoint)
    return EndpointTotalsView(spark, folder)


def rebuild_totals_view(spark: SparkSession, log: DataFrame, folder: str) -> EndpointTotalsView:
    """The view of a whole log, made anew in the unused folder ``folder``."""
    view = EndpointTotalsView(spark, folder)
    view.add(log, 0)
    return view


#: Each endpoint's requests up to noon of every day of February 2026.
NOON_TOTALS_SQL = """
WITH l AS (SELECT endpoint, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS t FROM request_log),
i AS (SELECT unnest(generate_series(TIMESTAMP '2026-02-01 12:00:00', TIMESTAMP '2026-02-28 12:00:00', INTERVAL 1 DAY)) AS as_of)
SELECT as_of, endpoint, count(*) AS request_count FROM i JOIN l ON t <= as_of GROUP BY as_of, endpoint
"""
