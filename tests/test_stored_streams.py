"""Streams with bounded state and the stored tables they keep up to date. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brook.functions.book_message import encode_book
from brook.sources.tables import TOPIC_RECORD_SCHEMA
from brook.streaming import jobs, runner
from brook.streaming.current_values import CURRENT, current_values_stream
from brook.streaming.live_sessions import closed_sessions_stream
from brook.streaming.merged_table import MergedTable
from brook.streaming.price_matches import price_matches, price_matches_stream
from brook.streaming.totals_view import rebuild_totals_view, update_totals_view
from brook.sources.topics import read_topic
from tests.test_streaming import Landing

DAY = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
TOPIC = pa.schema([("topic", pa.string()), ("part_id", pa.int32()), ("msg_offset", pa.int64()), ("key", pa.binary()), ("value", pa.binary()), ("ts", pa.timestamp("us", tz="UTC"))])


def topic_file(rows):
    return pa.Table.from_pylist([dict(zip(TOPIC.names, r, strict=True)) for r in rows], schema=TOPIC)


@pytest.fixture(scope="module")
def book_payloads(spark):
    """Encoded messages by source and ISBN text; every price is 10 for feed_a and 12 for feed_b."""
    rows = [(source, isbn, price) for source, price in (("feed_a", 10), ("feed_b", 12)) for isbn in ("1 978", " 978 ", "979", "")]
    df = spark.createDataFrame(rows, "source string, isbn string, price int")
    none = F.lit(None).cast("string")
    payload = encode_book({"title": F.lit("t"), "author": none, "publisher": none, "publication_date": none})
    return {(r.source, r.isbn): bytes(r.payload) for r in df.select("source", "isbn", payload.alias("payload")).collect()}


def test_price_matches_equal_a_batch_join_and_leave_the_state(spark, tmp_path, book_payloads):
    draw, rows = random.Random(4), []
    for hour in range(0, 24 * 12, 3):
        source, isbn = draw.choice([*book_payloads])
        rows.append(("book", 0, len(rows), None, book_payloads[source, isbn], DAY + dt.timedelta(hours=hour)))
    rows += [("book", 0, len(rows), None, b"\x0a\x7fcut", rows[-1][-1]), ("book", 0, len(rows) + 1, None, None, rows[-1][-1])]
    of = {payload: (source, isbn.strip().split(" ")[-1]) for (source, isbn), payload in book_payloads.items()}
    known = [(r[2], *of[r[4]], r[5]) for r in rows if of.get(r[4], ("", ""))[1]]
    expected = sorted((a[2], a[0], b[0], 2) for a in known for b in known if a[1] == "feed_a" and b[1] == "feed_b" and a[2] == b[2] and abs(a[3] - b[3]) <= dt.timedelta(hours=24))
    landing, found = Landing(tmp_path / "topic"), None
    for at in range(0, len(rows), 10):
        landing.parquet(topic_file(rows[at : at + 10]))
        if at in (30, 90):  # stopped and started again
            found = price_matches_stream(spark, landing.path, str(tmp_path / "ck"), str(tmp_path / "sink"), files_per_batch=1)
    assert sorted((r.isbn13, r.a_msg_offset, r.b_msg_offset, r.price_gap) for r in found.collect()) == expected
    assert len(expected) > 20

    sides = [read_topic(spark, landing.path, "book", stream=True, files_per_batch=1) for _ in "ab"]
    query = runner.run_available(price_matches(*sides).writeStream.format("noop"), str(tmp_path / "ck2"))
    kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert max(kept) < 30 < len(known)  # a day and what arrives in one batch, not the whole stream


def test_sessions_are_appended_once_when_closed(spark, tmp_path):
    def event(id_, minute, domain="a.example", count=1):
        return {"id": id_, "domain": domain, "count": count, "time": (DAY + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ")}

    landing = Landing(tmp_path / "landing")
    run = (spark, landing.path, str(tmp_path / "ck"), str(tmp_path / "sink"))

    def sessions():
        return sorted((r.domain, int((r.session_start.replace(tzinfo=dt.timezone.utc) - DAY).total_seconds() // 60), r.events, r.total_count) for r in closed_sessions_stream(*run).collect())

    landing.json([event("1", 0), event("1", 0), event("2", 30, " A.example\t", None), event("3", 10, "b.example", None), {"id": "4", "domain": "c", "count": 1, "time": None}, event("5", 31, "  ")])
    assert sessions() == []
    landing.json([event("2", 30, " A.example\t", None), event("6", 61)])
    assert sessions() == [("b.example", 10, 1, None)]
    landing.json([event("7", 100, "b.example")])
    assert sessions() == [("a.example", 0, 2, 1), ("b.example", 10, 1, None)]
    landing.json([event("8", 300, "c.example")])
    assert sessions() == [("a.example", 0, 2, 1), ("a.example", 61, 1, 1), ("b.example", 10, 1, None), ("b.example", 100, 1, 1)]


def test_current_values(spark, tmp_path):
    draw = random.Random(6)
    rows = [("demo", part, offset, draw.choice([None, b"a", b"b", b"c"]), draw.choice([None, b"x", b"y", *[b"z%d" % i for i in range(40)]]), DAY + dt.timedelta(seconds=offset)) for offset in range(900) for part in range(2)]
    rows += [("demo", 5, offset, b"k", value, DAY) for offset, value in [(0, b"old"), (1, b"new"), (200, b"old"), (402, b"old"), (603, b"old")]]
    rows.sort(key=lambda r: (r[2], r[1]))
    expected, seen = {}, {}
    for _, part, offset, key, value, ts in rows:
        if key is None:
            continue
        before = seen.get((part, key, value))
        seen[part, key, value] = offset
        if before is None or offset - before > 200:
            expected[part, key] = (value, offset, expected.get((part, key), (0, 0, 0))[2] + 1)
    landing = Landing(tmp_path / "topic")
    run = (spark, landing.path, "demo", str(tmp_path / "ck"), str(tmp_path / "table"))
    for at in range(0, len(rows), 450):
        landing.parquet(topic_file(rows[at : at + 450]))
        if at:
            found = current_values_stream(*run, files_per_batch=1)
    got = {(r.part_id, r.key.encode()): (None if r.value is None else r.value.encode(), r.msg_offset, r.updates) for r in found.collect()}
    assert got == expected and got[5, b"k"] == (b"old", 603, 4)

    table = MergedTable(spark, f"{tmp_path}/table/current", CURRENT)
    before = table.newest()
    landing.parquet(topic_file([("demo", 5, 900, b"k", b"newest", DAY)]))
    assert current_values_stream(*run).where("value = 'newest' and updates = 5").count() == 1
    after = table.newest()
    assert sum(after[part] != before[part] for part in before) == 1  # one key: one part of the table


def log_lines(rows):
    return [f"1.1.1.1,{time},GET,{endpoint},200,5" for time, endpoint in rows]


def test_totals_view(spark, tmp_path):
    draw = random.Random(8)
    rows = [(f"2026-02-{draw.choice([3, 4, 7, 8]):02d} {draw.randrange(24):02d}:00:00", draw.choice(["/a", "/A", "\\N", "/b?x=1"])) for _ in range(150)]
    late = [("2026-02-01 10:00:00", "/late"), ("2026-02-05 12:00:00", "/a"), ("2026-02-12 00:00:00", "/a"), ("N/A", "/a"), ("2026-02-05 12:00:01", "/a")]
    instants = [dt.datetime(2026, 1, 31, 23)] + [dt.datetime(2026, 2, day, 12) for day in range(1, 15)]
    landing = Landing(tmp_path / "landing")
    view = None
    for part in (rows[:60], rows[60:], late):
        landing.text(log_lines(part))
        view = update_totals_view(spark, landing.path, str(tmp_path / "ck"), str(tmp_path / "view"))
    expected = {}
    for instant in instants:
        for time, endpoint in rows + late:
            if time != "N/A" and time <= instant.isoformat(sep=" "):
                key = instant, None if endpoint == "\\N" else endpoint
                expected[key] = expected.get(key, 0) + 1

    def totals(of):
        return {(r.as_of.replace(tzinfo=None), r.endpoint): r.request_count for r in of.as_of(instants).collect()}

    assert totals(view) == expected
    log = spark.read.schema("ip string, timestamp string, method string, endpoint string").option("nullValue", "\\N").csv(landing.path)
    assert totals(rebuild_totals_view(spark, log, str(tmp_path / "rebuilt"))) == expected
    # A batch that is repeated after a failure starts from what was there before it.
    view.add(spark.createDataFrame(late, "timestamp string, endpoint string"), 2)
    assert totals(view) == expected
    # An instant needs the files of one day, not those of the whole log.
    files = view.counts.read({"2026-02-05"}).inputFiles()
    assert files and len(view.counts.newest()) == 7
    assert {f.split("/part=")[1].split("/")[0] for f in view.counts.read({"2026-02-05"}).select(F.input_file_name()).distinct().toPandas().iloc[:, 0]} == {"2026-02-05"}


def test_streams_start_on_empty_folders(spark, tmp_path):
    empty = tmp_path / "landing"
    empty.mkdir()
    n = iter(range(100))

    def paths():
        return str(tmp_path / f"ck{next(n)}"), str(tmp_path / f"sink{next(n)}")

    landing = str(empty)
    books = spark.createDataFrame([], "id long, name string, year long")
    found = [
        job(spark, landing, *paths())
        for job in (
            jobs.bad_request_users_stream, jobs.latency_stats_stream, jobs.raw_method_counts_stream, jobs.closed_latency_windows_stream, jobs.domain_hourly_totals_stream,
            jobs.top_domain_per_hour_stream, jobs.watermarked_totals_stream, jobs.closed_hour_totals_stream, jobs.quote_batches_stream, jobs.quote_volume_batches_stream,
            jobs.book_price_stats_stream, jobs.closed_minute_prices_stream, jobs.record_minute_prices_stream, closed_sessions_stream, price_matches_stream,
        )
    ]
    found.append(jobs.author_enrich_stream(spark, landing, books, *paths()))
    found.append(jobs.author_book_join_stream(spark, landing, landing, *paths()))
    found += [job(spark, landing, "demo", *paths()) for job in (jobs.archive_topic_stream, jobs.records_until_marker_stream, jobs.chars_per_processing_window_stream, current_values_stream)]
    found.append(update_totals_view(spark, landing, *paths()).as_of([dt.datetime(2026, 2, 1)]))
    assert [df.count() for df in found] == [0] * len(found)
    assert os.listdir(landing) == [] and TOPIC_RECORD_SCHEMA.names == found[-5].columns
