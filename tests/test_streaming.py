"""Streaming jobs replayed from ordered files: late data, output modes, restarts and per-batch output.

Every input row below is made up for the tests. Files are given increasing modification times so
that a source reading one file per micro-batch sees them in the intended order.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from brook.operators import access_log, quotes
from brook.streaming import jobs


class Landing:
    """A folder that receives one file per call, each newer than the last."""

    def __init__(self, path):
        self.path = str(path)
        os.makedirs(self.path, exist_ok=True)
        self.n = 0
        self.clock = 1_700_000_000

    def _stamp(self, name):
        self.n += 1
        os.utime(name, (self.clock + self.n, self.clock + self.n))

    def text(self, lines):
        name = os.path.join(self.path, f"part-{self.n:04d}.txt")
        with open(name, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
        self._stamp(name)

    def json(self, rows):
        self.text([json.dumps(r, ensure_ascii=False) for r in rows])

    def parquet(self, table: pa.Table):
        name = os.path.join(self.path, f"part-{self.n:04d}.parquet")
        pq.write_table(table, name)
        self._stamp(name)


# The late-data trace: one event per micro-batch, 5-minute windows, a 10-minute watermark.
TRACE = ["09:08", "08:59", "08:45", "08:54", "08:55", "09:19", "09:11", "09:07", "09:04"]


def test_watermark_trace(spark, tmp_path):
    landing = Landing(tmp_path / "events")
    for i, hm in enumerate(TRACE):
        landing.json([{"id": str(i), "domain": "d", "count": 1, "time": f"2026-02-01T{hm}:00Z"}])
    sink = str(tmp_path / "sink")
    final = jobs.watermarked_totals_stream(spark, landing.path, str(tmp_path / "ck"), sink, files_per_batch=1)
    updates = spark.read.parquet(sink)
    emitted = sorted(
        (r.batch_id, r.window_start.strftime("%H:%M"), r.total_count) for r in updates.collect()
    )
    assert emitted == [
        (0, "09:05", 1),
        (1, "08:55", 1),
        (4, "08:55", 2),
        (5, "09:15", 1),
        (6, "09:10", 1),
        (7, "09:05", 2),
    ]
    latest = {r.window_start.strftime("%H:%M"): r.total_count for r in final.collect()}
    assert latest == {"09:05": 2, "08:55": 2, "09:15": 1, "09:10": 1}


def _log_lines(rows):
    def cell(v):
        if v is None:
            return "\\N"
        return '""' if v == "" else str(v)

    return [",".join(cell(v) for v in row) for row in rows]


LOG_ROWS = [
    ("10.0.0.1", "2026-02-01 10:00:00", "GET", "/users", "400", 10),
    ("10.0.0.1", "2026-02-01 10:00:00", "GET", "/users", "400", 10),
    ("10.0.0.2", "", "POST", "/users", "400", None),
    ("10.0.0.3", "2026-02-01 10:00:02", "GET", "/users/", "400", 7),
    (None, "2026-02-01 10:00:03", None, "/users", "200", -1),
]


def test_stream_equals_batch_across_restart(spark, tmp_path):
    landing = Landing(tmp_path / "log")
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    stats_ck, stats_sink = str(tmp_path / "ck2"), str(tmp_path / "sink2")
    landing.text(_log_lines(LOG_ROWS[:2]))
    first = jobs.bad_request_users_stream(spark, landing.path, ck, sink)
    assert first.count() == 2
    jobs.latency_stats_stream(spark, landing.path, stats_ck, stats_sink)
    landing.text(_log_lines(LOG_ROWS[2:]))
    landing.text(_log_lines(LOG_ROWS[:1]))
    rows = jobs.bad_request_users_stream(spark, landing.path, ck, sink)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [LOG_ROWS[0], LOG_ROWS[1], LOG_ROWS[2], LOG_ROWS[0]], key=str
    )
    streamed = jobs.latency_stats_stream(spark, landing.path, stats_ck, stats_sink)
    batch = access_log.latency_stats(
        spark.createDataFrame(LOG_ROWS + LOG_ROWS[:1], "ip string, timestamp string, method string, "
                              "endpoint string, status_code string, latency int")
    )
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def _topic_table(rows):
    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    return pa.table(
        {
            "topic": pa.array([r[0] for r in rows], pa.string()),
            "part_id": pa.array([r[1] for r in rows], pa.int32()),
            "msg_offset": pa.array([r[2] for r in rows], pa.int64()),
            "key": pa.array([None if r[3] is None else r[3].encode() for r in rows], pa.binary()),
            "value": pa.array([r[4].encode() for r in rows], pa.binary()),
            "ts": pa.array([base + dt.timedelta(seconds=r[2]) for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )


def test_marker_cut_survives_restart(spark, tmp_path):
    landing = Landing(tmp_path / "topic")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    landing.parquet(_topic_table([("demo", 0, 0, "id_1", "value 1"), ("demo", 0, 1, None, "SHUTDOWN"),
                                  ("demo", 1, 0, None, "value 2")]))
    landing.parquet(_topic_table([("demo", 0, 2, "id_2", "value 2"), ("demo", 1, 1, None, "value 3")]))
    first = jobs.records_until_marker_stream(spark, landing.path, "demo", ck, out)
    assert sorted((r.part_id, r.msg_offset) for r in first.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    landing.parquet(_topic_table([("demo", 0, 3, None, "SHUTDOWN"), ("demo", 1, 2, None, "SHUTDOWN"),
                                  ("demo", 1, 3, "id_9", "value 9"), ("other", 0, 0, None, "x")]))
    final = jobs.records_until_marker_stream(spark, landing.path, "demo", ck, out)
    assert sorted((r.part_id, r.msg_offset) for r in final.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2)]


def test_archive_resume_copies_each_record_once(spark, tmp_path):
    landing = Landing(tmp_path / "topic")
    ck, archive = str(tmp_path / "ck"), str(tmp_path / "archive")
    landing.parquet(_topic_table([("book", 0, 0, None, "a"), ("book", 0, 1, None, "a"), ("demo", 0, 0, None, "x")]))
    assert jobs.archive_topic_stream(spark, landing.path, "book", ck, archive).count() == 2
    assert jobs.archive_topic_stream(spark, landing.path, "book", ck, archive).count() == 2
    landing.parquet(_topic_table([("book", 1, 0, None, "b")]))
    rows = jobs.archive_topic_stream(spark, landing.path, "book", ck, archive)
    assert sorted((r.part_id, r.msg_offset) for r in rows.collect()) == [(0, 0), (0, 1), (1, 0)]


QUOTE_FILES = [
    ["Ticker,Date,Open,High,Low,Close,Adj Close,Volume", "XAAAB,2025.1.2,1,2,1,2,2,100\r",
     "XAAAC,2025.1.2,1,2,1,2,2,200"],
    ["Ticker,Date,Open,High,Low,Close,Adj Close,Volume", ""],
    ["Ticker,Date,Open,High,Low,Close,Adj Close,Volume", "XAAAB,2025.1.3,1,2,1,2,2,300", "XAAAB,2025.1.3,1"],
]


def test_quote_batches_sum_to_whole_table(spark, tmp_path):
    landing = Landing(tmp_path / "quotes")
    for lines in QUOTE_FILES:
        landing.text(lines)
    out = str(tmp_path / "out")
    per_batch = jobs.quote_batches_stream(spark, landing.path, str(tmp_path / "ck"), out, files_per_batch=1)
    rows = sorted((r.batch_id, r.ticker, r.quote_count) for r in per_batch.collect())
    assert rows == [(0, "XAAAB", 1), (0, "XAAAC", 1), (2, "XAAAB", 1)]  # the empty batch wrote nothing
    whole = quotes.quotes_per_ticker(quotes.parse_quotes(
        spark.createDataFrame([(line,) for f in QUOTE_FILES for line in f], "value string")))
    summed = per_batch.groupBy("ticker").agg(F.sum("quote_count").alias("quote_count"))
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, whole.collect()))
    volumes = spark.read.json(f"{out}/volume_per_date").collect()
    assert sorted((r.batch_id, r.total_volume) for r in volumes) == [(0, 300), (2, 300)]


def test_stream_joins(spark, tmp_path):
    authors = Landing(tmp_path / "authors")
    books = Landing(tmp_path / "books")
    authors.json([{"id": 1, "name": "Dan", "book_id": 10}, {"id": 2, "name": "Ja", "book_id": -1}])
    books.json([{"id": 11, "name": "Orbit", "year": 1999}])
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    assert jobs.author_book_join_stream(spark, authors.path, books.path, ck, sink).count() == 0
    books.json([{"id": 10, "name": "Echo", "year": None}])
    authors.json([{"id": 3, "name": "Tor", "book_id": 11}, {"id": 4, "name": "Nobody", "book_id": None}])
    joined = jobs.author_book_join_stream(spark, authors.path, books.path, ck, sink)
    assert sorted((r.author_id, r.book_name) for r in joined.collect()) == [(1, "Echo"), (3, "Orbit")]
    static = spark.createDataFrame([(10, "Echo", 2001)], "id long, name string, year long")
    enriched = jobs.author_enrich_stream(spark, authors.path, static, str(tmp_path / "ck2"), str(tmp_path / "sink2"))
    assert sorted((r.author_id, r.book_id, r.book_name) for r in enriched.collect()) == [
        (1, 10, "Echo"), (2, -1, None), (3, 11, None), (4, None, None)
    ]


def test_stream_join_rules_and_redelivery(spark, tmp_path):
    import pytest

    from brook.sources.tables import TRAFFIC_SCHEMA
    from brook.streaming import joins, runner

    events = Landing(tmp_path / "events")
    events.json([{"id": "1", "domain": "a", "count": 1, "time": "2026-02-01T10:00:00Z"},
                 {"id": "1", "domain": "a", "count": 1, "time": "2026-02-01T10:00:00Z"},
                 {"id": "2", "domain": "b", "count": 2, "time": "2026-02-01T10:01:00Z"}])
    events.json([{"id": "2", "domain": "b", "count": 2, "time": "2026-02-01T10:01:00Z"},
                 {"id": "3", "domain": "a", "count": 3, "time": "2026-02-01T10:02:00Z"}])
    stream = jobs.stream_json(spark, events.path, TRAFFIC_SCHEMA)
    static = spark.createDataFrame([("a", "Alpha")], "domain string, label string")
    with pytest.raises(ValueError):
        joins.join_stream_static(stream, static, "domain", "full")
    with pytest.raises(ValueError):
        joins.join_stream_static(stream, static, "domain", "left", stream_side="right")
    enriched = joins.join_stream_static(stream, static, "domain", "left")
    sink = str(tmp_path / "enriched")
    runner.append_to_parquet(enriched, sink, str(tmp_path / "ck1"))
    assert spark.read.parquet(sink).where("label = 'Alpha'").count() == 3

    unique = joins.drop_redelivered_stream(stream, ["id"], "time", "1 hour")
    sink2 = str(tmp_path / "unique")
    runner.append_to_parquet(unique, sink2, str(tmp_path / "ck2"))
    assert sorted(r.id for r in spark.read.parquet(sink2).collect()) == ["1", "2", "3"]

    clicks = jobs.stream_json(spark, events.path, TRAFFIC_SCHEMA).select(
        F.col("id").alias("cid"), F.col("time").alias("ctime"))
    views = jobs.stream_json(spark, events.path, TRAFFIC_SCHEMA).select(
        F.col("domain").alias("vdomain"), F.col("id").alias("vid"), F.col("time").alias("vtime"))
    bounded = joins.join_stream_stream(
        clicks, views, F.col("cid") == F.col("vid"), left_time="ctime", right_time="vtime",
        delay="10 minutes", within="5 minutes")
    sink3 = str(tmp_path / "bounded")
    runner.append_to_parquet(bounded, sink3, str(tmp_path / "ck3"))
    pairs = sorted((r.cid, r.vid) for r in spark.read.parquet(sink3).collect())
    assert pairs == sorted([("1", "1")] * 4 + [("2", "2")] * 4 + [("3", "3")])


def test_all_waiting_files_are_one_batch_by_default(spark, tmp_path):
    landing = Landing(tmp_path / "quotes")
    for _ in range(20):
        landing.text(QUOTE_FILES[0])
    found = jobs.quote_volume_batches_stream(spark, landing.path, str(tmp_path / "ck"), str(tmp_path / "out")).collect()
    assert [(r.batch_id, r.total_volume) for r in found] == [(0, 20 * 300)]


def test_each_closed_hour_is_appended_once(spark, tmp_path):
    landing = Landing(tmp_path / "events")
    run = (spark, landing.path, str(tmp_path / "ck"), str(tmp_path / "sink"))
    for times, expected in ((["08:05", "08:50", "09:05"], []), (["09:20", "10:09"], [("08", 2)]), (["10:10"], [("08", 2), ("09", 2)])):
        landing.json([{"id": t, "domain": "d", "count": 1, "time": f"2026-02-01T{t}:00Z"} for t in times])
        found = jobs.closed_hour_totals_stream(*run)
        assert sorted((r.window_start.strftime("%H"), r.total_count) for r in found.collect()) == expected


def test_latency_windows_close_while_left_running(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    lines = ["1,2026-02-01 00:01:00,GET,/a,200,-1", "1,2026-02-01 00:04:59,GET,/a,200,", "1,2026-02-01 00:02:00,GET,/a,200,x", "short,line"]
    (landing / "a.txt").write_text("\n".join([*lines, "1,2026-02-01 00:15:00,,/b,200,7"]))
    query = jobs.watch_latency_windows(spark, str(landing), str(tmp_path / "checkpoint"), str(tmp_path / "sink"), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    found = spark.read.parquet(str(tmp_path / "sink")).select("method", "endpoint", "max_latency", "min_latency", "mean_latency").collect()
    assert [tuple(r) for r in found] == [("GET", "/a", -1, -1, -1.0)]
