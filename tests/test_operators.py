"""Operators on small hand-built inputs with odd rows: nulls, repeats, junk and boundary values.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.functions.book_message import encode_book
from brook.operators import access_log, feeds, layout, quotes, topics, windows
from tests.plain_book import decode_book_bytes


def ts(text: str) -> dt.datetime:
    """A UTC wall-clock time; the sessions run in UTC, so collected timestamps compare equal."""
    return dt.datetime.fromisoformat(text)


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


RAW = [
    '  10.0.0.1 | [01/Feb/2026:00:08:10] | "GET /events/1 HTTP/1.1" | 200\r',
    '10.0.0.2 | [01/Feb/2026:00:08:59] | "post /playbooks/run HTTP/1.1" | 512 | "agent ü" | 201',
    '10.0.0.2 | [01/Feb/2026:00:08:59] | "post /playbooks/run HTTP/1.1" | 512 | "agent ü" | 201',
    "# log rotated 01/Feb/2026:07:40:23",
    "",
    '10.0.2.153 | [01/Feb/2026:09:22:13] | "GET /lists/45',
    '10.0.0.3 | [31/Feb/2026:01:00:00] | "POST /x/playbooks HTTP/1.1" | 404',
    '10.0.0.4 | [02/Feb/2026:00:08:00] | "" | 200',
    '10.0.0.1 | [03/Feb/2026:00:08:30] | "GET /events/2 HTTP/1.1" | 2001',
]


def test_parse_raw_lines(spark):
    parsed = access_log.parse_raw_lines(lines(spark, RAW)).collect()
    assert len(parsed) == 6
    first = parsed[0]
    assert (first.ip, first.time, first.request, first.status, first.method) == (
        "10.0.0.1", "01/Feb/2026:00:08:10", "GET /events/1 HTTP/1.1", "200", "GET"
    )
    assert parsed[1].status == "201" and parsed[1].method == "post"
    assert parsed[4].method == "" and parsed[4].request == ""


def test_raw_line_reports(spark):
    parsed = access_log.parse_raw_lines(lines(spark, RAW))
    counts = {r.method: r.request_count for r in access_log.requests_by_method(parsed).collect()}
    assert counts == {"GET": 2, "post": 2, "POST": 1}
    assert [r.ip for r in access_log.filter_status(parsed, "404").collect()] == ["10.0.0.3"]
    assert access_log.filter_status_class(parsed, "2").count() == 5
    assert access_log.filter_request(parsed, "POST", "/playbooks").count() == 1
    per_minute = {(r.hour, r.minute): r.request_count for r in access_log.requests_by_minute(parsed).collect()}
    assert per_minute == {(0, 8): 5}  # 31/Feb does not parse
    ips = {(r.status, r.method): r.ips for r in access_log.ips_by_status_method(parsed).collect()}
    assert ips[("201", "post")] == ["10.0.0.2", "10.0.0.2"]
    assert ("200", "") not in ips


LOG_SCHEMA = "ip string, timestamp string, method string, endpoint string, status_code string, latency int"

LOG = [
    ("10.0.0.1", "2026-02-01 10:00:00", "GET", "/users", "400", 10),
    ("10.0.0.1", "2026-02-01 10:00:00", "GET", "/users", "400", 10),
    (None, "2026-02-01 10:00:30", "GET", "/users/", "200", -1),
    ("10.0.0.2", "N/A", "POST", "/users?page=1", "503", None),
    ("10.0.0.3", "", "get", None, "-", 5000),
    ("10.0.0.2", "2026-02-02 10:00:59", None, "/a?b", None, 100),
    ("10.0.0.4", "2026-02-30 10:00:00", "GET", "/a", "404", 0),
]


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(LOG, LOG_SCHEMA)


def test_minute_ips_and_long_form(log):
    rows = {(r.hour, r.minute): r for r in access_log.ips_by_minute(log).collect()}
    assert set(rows) == {(10, 0)}
    r = rows[(10, 0)]
    assert r.ip_list == ["10.0.0.1", "10.0.0.2"]
    assert (r.ip_count, r.distinct_ip_count) == (3, 2)
    hits = {r.ip: r.hits for r in access_log.ip_minute_hits(log).collect()}
    assert hits == {"10.0.0.1": 2, "10.0.0.2": 1}


def test_latency_stats_and_seconds(log):
    stats = {(r.method, r.endpoint): r for r in access_log.latency_stats(log).collect()}
    assert stats[("GET", "/users")].mean_latency == 10.0
    assert stats[("POST", "/users?page=1")].max_latency is None
    assert stats[(None, "/a?b")].min_latency == 100
    secs = [r.latency_seconds for r in access_log.latency_seconds(log).collect()]
    assert secs[2] == -0.001 and secs[3] is None


def test_error_share_and_as_of(log):
    share = {(r.path, r.window_start): r for r in access_log.hourly_error_share(log).collect()}
    r = share[("/users", ts("2026-02-01 10:00:00"))]
    assert (r.requests, r.errors, r.error_share) == (2, 2, 1.0)
    assert share[("/users/", ts("2026-02-01 10:00:00"))].errors == 0
    assert ("/a", ts("2026-02-02 10:00:00")) in share
    as_of = {r.endpoint: r.request_count for r in access_log.requests_as_of(log, ts("2026-02-01 10:00:00")).collect()}
    assert as_of == {"/users": 2}


def test_batch_view_plus_recent_equals_single_count(spark, log, tmp_path):
    from brook.plans.access_log_reports import batch_plus_recent

    merged = batch_plus_recent(spark, log, ts("2026-02-02 00:00:00"), str(tmp_path / "view"))
    single = access_log.endpoint_counts(log)
    assert sorted(merged.collect()) == sorted(single.collect())


def test_grid_bands_lookup(spark, log):
    grid = {(r.method, r.status_code): r.requests for r in access_log.method_status_grid(log).collect()}
    assert len(grid) == 3 * 5
    assert grid[("GET", "400")] == 2 and grid[("get", "400")] == 0
    bands = {r.band: r.requests for r in access_log.requests_per_band(log, access_log.latency_band_table(spark)).collect()}
    assert bands == {"fast": 3, "normal": 1, "slow": 1}
    looked = access_log.status_lookup(log, access_log.status_lookup_table(spark)).collect()
    assert sorted(r.status_text for r in looked) == ["Not Found", "OK", "Service Unavailable"]


def test_ingest_reasons(log):
    checked = {r.reason for r in access_log.ingest_reason(log).collect()}
    assert checked == {None, "null_ip", "bad_timestamp", "bad_status_code"}
    valid = access_log.valid_rows(access_log.ingest_reason(log)).collect()
    assert len(valid) == 2 and valid[0].status == 400


QUOTES = [
    "Ticker,Date,Open,High,Low,Close,Adj Close,Volume",
    "XAAAB,2025.1.3,1.5,2,1,1.75,1.7,150000000\r",
    "XAAAB,2025.1.3,1.5,2,1,1.75,1.7,150000000\r",
    "  Ticker,Date,Open,High,Low,Close,Adj Close,Volume  ",
    "",
    "XAAAC,2025.1.3,30.4861297",
    "XAAAD,2025.2.30,1,1,1,1,1,5",
    "XAAAE,2025.12.10,1,1,1,1,1,null",
    "XAAAF,2025.3.4,,,,,,",
    ",2025.3.4,1,1,1,1,1,5",
    "XAAAG,2025.3.4,1e2,1,1,1,1,100000000",
]


def test_quote_classification(spark):
    kinds = [r.kind for r in quotes.classify_quote_lines(lines(spark, QUOTES)).collect()]
    assert kinds == [
        "header", "valid", "valid", "header", "empty", "field_count",
        "bad_value", "bad_value", "bad_value", "bad_value", "valid",
    ]
    parsed = quotes.parse_quotes(lines(spark, QUOTES))
    first = parsed.first()
    assert first.date == dt.date(2025, 1, 3) and first.volume == 150000000 and first.adj_close == 1.7
    assert quotes.filter_volume(parsed, 100_000_000).count() == 2
    per_date = {r.date: r.total_volume for r in quotes.volume_per_date(parsed).collect()}
    assert per_date[dt.date(2025, 1, 3)] == 300000000
    malformed = quotes.malformed_quote_lines(lines(spark, QUOTES)).collect()
    assert [r.reason for r in malformed] == ["field_count", "bad_value", "bad_value", "bad_value", "bad_value"]


RESPONSES = [
    (1, "documents", '{"documents": [{"title": "A", "authors": ["x", "y"], "publisher": null, '
     '"isbn": "890 979123", "price": -1, "datetime": "2008-06-13T00:00:00.000+09:00"}, '
     '{"title": "B", "authors": [], "isbn": " 979555", "price": 1200}], "meta": {}}'),
    (2, "documents", '{"documents": [{"title": "C", "authors": ["z"], "isbn": "979'),
    (3, "items", '{"items": [{"title": "<b>A</b>", "author": "x^y", "isbn": "979123", '
     '"discount": "1000", "pubdate": "20080613"}, {"title": "D", "discount": "품절"}, '
     '{"title": "E", "discount": ""}]}'),
    (4, "items", '{"items": []}'),
]


def test_feeds(spark):
    responses = spark.createDataFrame(RESPONSES, "response_id bigint, feed string, body string")
    docs = feeds.normalize_documents_feed(responses).collect()
    assert [(r.response_id, r.item_index, r.author, r.price) for r in docs] == [(1, 0, "x,y", -1), (1, 1, "", 1200)]
    assert docs[0].publisher is None and docs[0].source == "feed_a"
    items = feeds.normalize_items_feed(responses).collect()
    assert [(r.title, r.price) for r in items] == [("<b>A</b>", 1000), ("D", None), ("E", None)]
    rejected = [r.response_id for r in feeds.rejected_responses(responses, "documents").collect()]
    assert rejected == [2]
    compared = {r.isbn13: r for r in feeds.isbn_price_comparison(feeds.normalized_books(responses)).collect()}
    assert compared["979123"].price_gap is None  # documents price -1 is ignored
    assert compared["979123"].items_min_price == 1000
    assert compared["979555"].documents_min_price == 1200


def test_negative_price_uses_ten_byte_varint(spark):
    df = spark.createDataFrame([("t", -5)], "title string, price int")
    payload = df.select(encode_book({"title": F.col("title"), "price": F.col("price"),
                                     "author": F.lit(None), "publisher": F.lit(""), "isbn": F.lit(None),
                                     "publication_date": F.lit(None), "source": F.lit(None)}).alias("p")).first().p
    assert bytes(payload) == b"\n\x01t(\xfb\xff\xff\xff\xff\xff\xff\xff\xff\x01"
    assert decode_book_bytes(bytes(payload))["price"] == -5
    assert decode_book_bytes(b"\n\x05ab") is None  # length runs past the end
    assert decode_book_bytes(b"") == {"title": "", "author": "", "publisher": "", "isbn": "", "price": 0,
                                      "publication_date": "", "source": ""}


def test_decoded_books_match_a_plain_reader(spark):
    rng = random.Random(5)
    whole = [  # made up for the test: fields in any order, repeated, unknown, of other kinds, and long ones
        b"\n\x01t(\xfb\xff\xff\xff\xff\xff\xff\xff\xff\x01", b"\x3a\x02ab\x28\x96\x01\x0a\x03\xc3\xa9x\x0a\x01z",
        b"\x0a\xac\x02" + b"q" * 300 + b"\x22\x04isbn", b"\x41" + b"12345678" + b"\x4d1234" + b"\x12\x01a" * 12 + b"\x28\x07",
        b"\x08\x05\x2a\x02hi\x28\xff\xff\xff\xff\x0f", b"\x0a\x00\x28\x00", b"\x42\x02\xff\xfe",
        b"\x0a\x01t\x12\x80\x01" + b"a" * 128 + b"\x28\xb0\xea\x01\x3a\x05items", b"\x0a\x80\x80\x01" + b"long" * 4096 + b"\x28\xff\xff\xff\x07",
    ]
    broken = [b"\n\x05ab", b"\x0a\x02\xff\xfe", b"\x00\x01", b"\x0b\x01", b"\x28", b"\x28" + b"\xff" * 11, b"\x41123", b"\x0a" + b"\xff" * 9 + b"\x01"]
    changed = []
    for _ in range(600):
        body = bytearray(rng.choice([b'', *whole[:-1]]) + rng.choice(whole[:-1]))
        for _ in range(rng.randint(0, 2)):
            body[rng.randrange(len(body))] = rng.choice([0, 1, 2, 10, 40, 127, 128, 200, 255])
        changed.append(bytes(body[: rng.randint(1, len(body))]))
    payloads = [None, b"", *whole, *broken, *changed]
    rows = topics.decode_book_records(spark.createDataFrame([*enumerate(payloads)], "n int, value binary"))
    assert "Python" not in rows._jdf.queryExecution().toString()
    found = {r.n: r.asDict() for r in rows.collect()}
    assert [found[i]["valid"] for i in range(2 + len(whole) + len(broken))] == [False] + [True] * (1 + len(whole)) + [False] * len(broken)
    for i, payload in enumerate(payloads):
        expected = decode_book_bytes(payload)
        assert found[i]["valid"] == (expected is not None), payload
        assert {k: found[i][k] for k in found[i] if k not in ("n", "value", "valid")} == (expected or dict.fromkeys(decode_book_bytes(b""))), payload


RECORD_SCHEMA = "topic string, part_id int, msg_offset bigint, key binary, value binary, ts timestamp"


def records(spark, rows):
    base = ts("2026-02-01 00:00:00")
    return spark.createDataFrame(
        [("demo", p, o, k.encode() if k is not None else None, v.encode(), base + dt.timedelta(seconds=o)) for p, o, k, v in rows],
        RECORD_SCHEMA,
    )


DEMO = [
    (0, 0, "id_1", "value 1"), (0, 1, None, "SHUTDOWN"), (0, 2, "id_1", "value 1"), (0, 3, None, "SHUTDOWN"),
    (1, 0, None, "value 2"), (1, 1, None, "value 2"), (1, 2, "id_2", "value 3"),
    (2, 0, "id_3", "shutdown"),
]


def test_markers_redelivery_and_lag(spark):
    recs = records(spark, DEMO)
    cut = sorted((r.part_id, r.msg_offset) for r in topics.records_until_marker(topics.decode_records(recs)).collect())
    assert cut == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2), (2, 0)]
    kept = sorted((r.part_id, r.msg_offset) for r in topics.drop_redelivered(recs).collect())
    assert kept == [(0, 0), (0, 1), (1, 0), (1, 2), (2, 0)]
    positions = spark.createDataFrame(
        [("g", "demo", 0, 2, ts("2026-02-02 00:00:00")), ("g", "demo", 0, 3, ts("2026-02-01 00:00:00")),
         ("g", "demo", 1, 1, ts("2026-02-02 00:00:00")), ("g", "demo", 1, 2, ts("2026-02-02 00:00:00"))],
        "group_id string, topic string, part_id int, committed_offset bigint, committed_at timestamp",
    )
    lag = {r.part_id: (r.log_end_offset, r.committed_offset, r.lag) for r in topics.consumer_lag(recs, positions).collect()}
    assert lag == {0: (4, 2, 2), 1: (3, 2, 1), 2: (1, None, 1)}


def test_memo_words_keep_empty_tokens(spark):
    recs = records(spark, [(0, 0, None, "a  b"), (0, 1, None, ""), (0, 2, None, " 기록 ")])
    words = [(r.msg_offset, r.position, r.word) for r in topics.memo_words(recs).collect()]
    assert words == [(0, 0, "a"), (0, 1, ""), (0, 2, "b"), (1, 0, ""), (2, 0, ""), (2, 1, "기록"), (2, 2, "")]


def brute_sessions(events, gap):
    out = []
    by_key = {}
    for key, t, c in events:
        by_key.setdefault(key, []).append((t, c))
    for key, evs in by_key.items():
        evs.sort(key=lambda e: e[0])
        start = last = None
        n = 0
        total = None
        for t, c in evs:
            if last is not None and t <= last + gap:
                last = t
            else:
                if start is not None:
                    out.append((key, start, last + gap, n, total))
                start = last = t
                n = 0
                total = None
            n += 1
            if c is not None:
                total = (total or 0) + c
        out.append((key, start, last + gap, n, total))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    base = ts("2026-02-01 00:00:00")
    gap = dt.timedelta(minutes=30)
    events = []
    for _ in range(400):  # one hot key with dense traffic, crossing many time slices
        events.append(("hot", base + dt.timedelta(seconds=rng.randint(0, 20 * 3600)), rng.choice([1, 2, None])))
    for key in ("a", "b"):
        for _ in range(40):
            events.append((key, base + dt.timedelta(minutes=rng.randint(0, 3000)), rng.randint(0, 9)))
    # exactly one gap apart joins; a microsecond more splits
    events += [("edge", base, 1), ("edge", base + gap, 1), ("edge", base + 2 * gap + dt.timedelta(microseconds=1), 1)]
    df = spark.createDataFrame(events + [(None, base, 1), ("a", None, 1)], "domain string, time timestamp, count int")
    got = sorted(
        (r.domain, r.session_start, r.session_end, r.events, r.total_count)
        for r in windows.session_totals(df, "domain", "time", "count", "30 minutes", split_seconds=1800).collect()
    )
    assert got == brute_sessions(events, gap)
    edge = [g for g in got if g[0] == "edge"]
    assert [e[3] for e in edge] == [2, 1]


def test_top_per_window_keeps_ties(spark):
    base = ts("2026-02-01 10:00:00")
    df = spark.createDataFrame(
        [("a", base, 5), ("b", base, 5), ("c", base, 1), ("d", base + dt.timedelta(hours=1), None),
         ("e", base + dt.timedelta(hours=1), 2)],
        "domain string, time timestamp, count int",
    )
    totals = windows.keyed_window_totals(df, "domain", "time", "count", "1 hour")
    top = sorted((r.window_start, r.domain) for r in windows.top_per_window(totals, "domain").collect())
    assert top == [(base, "a"), (base, "b"), (base + dt.timedelta(hours=1), "e")]


def test_sliding_windows_count_each_row_twice(spark):
    base = ts("2026-02-01 10:30:00")
    df = spark.createDataFrame([(base, 3), (None, 4)], "time timestamp, count int")
    rows = sorted((r.window_start, r.total_count) for r in windows.sliding_totals(df, "time", "count", "2 hours", "1 hour").collect())
    assert rows == [(ts("2026-02-01 09:00:00"), 3), (ts("2026-02-01 10:00:00"), 3)]


def test_with_sequence_numbers_rows_in_order(spark):
    rng = random.Random(3)
    keys = rng.sample(range(100000), 3000)
    df = spark.createDataFrame([(k, k % 7) for k in keys], "k long, m int").repartition(13)
    numbered = layout.with_sequence(df, ["m", "k"], "seq", partitions=5).collect()
    expected = {key: i for i, key in enumerate(sorted(keys, key=lambda k: (k % 7, k)))}
    assert {r.k: r.seq for r in numbered} == expected
    spread = topics.spread_records(df, ["k"], 3).groupBy("part_no").count().collect()
    sizes = [r["count"] for r in spread]
    assert max(sizes) - min(sizes) <= 1


def test_hash_partition_profile_is_that_of_real_partitions(spark):
    df = spark.createDataFrame([(None if i % 7 == 0 else f"10.0.0.{i % 23}",) for i in range(500)], "ip string")
    counted = layout.hash_partition_profile(df, 16, "ip")
    assert sorted(counted.collect()) == sorted(layout.partition_profile(layout.repartition_by_key(df, 16, "ip")).collect())
    assert layout.hash_partition_profile(df.limit(0), 16, "ip").count() == 0


def test_partition_profile_and_persist(spark):
    df = spark.range(0, 1000).withColumn("k", F.col("id") % 3)
    profile = layout.partition_profile(layout.repartition_by_key(df, 4, "k")).collect()
    assert sum(r.rows for r in profile) == 1000
    with layout.persisted(df) as cached:
        assert cached.is_cached
    assert not df.is_cached
    with layout.cached_table(spark, df, "cached_numbers") as table:
        assert spark.catalog.isCached("cached_numbers") and table.count() == 1000
    assert not spark.catalog.isCached("cached_numbers")


def test_schema_of_text_helpers(spark):
    from brook.functions.text import digits_to_int, full_match, strip_ws

    df = spark.createDataFrame([(" \t x \r",), ("12",), ("1 2",), (None,)], T.StructType([T.StructField("s", T.StringType())]))
    rows = df.select(strip_ws("s").alias("t"), digits_to_int("s").alias("n"), full_match("s", "[0-9]+").alias("m")).collect()
    assert [r.t for r in rows] == ["x", "12", "1 2", None]
    assert [r.n for r in rows] == [None, 12, None, None]
    assert [r.m for r in rows] == [False, True, False, False]


def test_delimited_lines_and_exact_powers(spark):
    from brook.functions.numbers import power_exact
    from brook.functions.text import parse_delimited

    df = lines(spark, ["10.0.0.1,2026-02-01 10:00:00,GET,/users,400,12", "a,b", "x,,GET,/u,200,abc"])
    fields = [("ip", "string"), ("timestamp", "string"), ("method", "string"), ("endpoint", "string"),
              ("status_code", "string"), ("latency", "int")]
    rows = df.select(*parse_delimited("value", fields)).collect()
    assert rows[0].latency == 12 and rows[0].endpoint == "/users"
    assert rows[1].method is None and rows[2].timestamp == "" and rows[2].latency is None
    cubes = spark.range(9_999_998, 10_000_000).select(power_exact("id", 3).alias("c")).collect()
    assert [int(r.c) for r in cubes] == [n ** 3 for n in (9_999_998, 9_999_999)]


def test_latency_stats_as_sql(spark, log):
    from brook.plans.access_log_reports import latency_stats_sql

    by_sql = sorted(map(tuple, latency_stats_sql(spark, log).collect()), key=str)
    by_api = sorted(map(tuple, access_log.latency_stats(log).collect()), key=str)
    assert by_sql == by_api


def test_sort_helpers(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "n int, s string")
    assert [r.n for r in layout.sort_by(df, "n").collect()] == [1, 2, 3]
    assert [r.n for r in layout.sort_by(df, "n", descending=True).collect()] == [3, 2, 1]
    assert [r.s for r in layout.first_rows(df, 2, "n").collect()] == ["a", "b"]


def test_ingest_writes_typed_rows_and_quarantine_once(spark, log, tmp_path):
    from brook.plans.access_log_reports import ingest, quarantine_table

    out = str(tmp_path / "ingest")
    valid = ingest(spark, log, out)
    assert valid.columns == ["ip", "event_time", "method", "endpoint", "status", "latency"]
    assert sorted((r.ip, r.status) for r in valid.collect()) == [("10.0.0.1", 400), ("10.0.0.1", 400)]
    held = sorted(((r.reason, r.timestamp, r.status_code) for r in quarantine_table(spark, out).collect()), key=str)
    assert held == sorted([
        ("null_ip", "2026-02-01 10:00:30", "200"), ("bad_timestamp", "N/A", "503"), ("bad_timestamp", "", "-"),
        ("bad_status_code", "2026-02-02 10:00:59", None), ("bad_timestamp", "2026-02-30 10:00:00", "404"),
    ], key=str)
    assert valid.count() + len(held) == log.count()


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_sessions_chain_across_many_slices(spark, seed):
    """Sessions that span several slices, single-event slices inside a chain, and sparse keys."""
    rng = random.Random(seed)
    base = ts("2026-02-01 00:00:00")
    gap = dt.timedelta(minutes=30)
    events = []
    t = base
    for _ in range(300):  # a chain of events mostly within the gap, sometimes breaking
        t = t + dt.timedelta(minutes=rng.choice([1, 5, 20, 29, 30, 31, 45, 90]))
        events.append(("chain", t, rng.choice([1, None])))
    for _ in range(60):
        events.append(("sparse", base + dt.timedelta(hours=rng.randint(0, 500)), 2))
    df = spark.createDataFrame(events, "domain string, time timestamp, count int")
    for split in (600, 1800, 3600, 7200):
        got = sorted(
            (r.domain, r.session_start, r.session_end, r.events, r.total_count)
            for r in windows.session_totals(df, "domain", "time", "count", "30 minutes", split_seconds=split).collect()
        )
        assert got == brute_sessions(events, gap), split


def test_top_k_per_window_by_rank(spark):
    base = ts("2026-02-01 10:00:00")
    df = spark.createDataFrame(
        [("a", base, 5), ("b", base, 5), ("c", base, 3), ("d", base, 1)], "domain string, time timestamp, count int"
    )
    totals = windows.keyed_window_totals(df, "domain", "time", "count", "1 hour")
    assert sorted(r.domain for r in windows.top_per_window(totals, "domain", k=2).collect()) == ["a", "b"]
    assert sorted(r.domain for r in windows.top_per_window(totals, "domain", k=3).collect()) == ["a", "b", "c"]


def test_archive_offsets_are_dense_per_partition(spark, tmp_path):
    from brook.sources.topics import read_topic, write_topic

    rows = [(i, None if i % 3 else f"k{i % 4}".encode(), f"v{i}".encode()) for i in range(40)]
    df = spark.createDataFrame(rows, "n long, key binary, value binary")
    for keyless, data in ((False, df), (True, df.where("key IS NULL"))):
        target = str(tmp_path / f"archive_{keyless}")
        write_topic(data, target, "t", 3, ["n"], keyless=keyless)
        got = read_topic(spark, target, "t").collect()
        assert len(got) == data.count()
        by_part = {}
        for r in got:
            by_part.setdefault(r.part_id, []).append(r.msg_offset)
        for offsets in by_part.values():
            assert sorted(offsets) == list(range(len(offsets)))
        keyed_parts = {}
        for r in got:
            if r.key is not None:
                keyed_parts.setdefault(bytes(r.key), set()).add(r.part_id)
        assert all(len(p) == 1 for p in keyed_parts.values())


def test_quote_parse_sets_aside_malformed_lines_in_one_write(spark, tmp_path):
    from brook.plans.quote_reports import parse_with_quarantine, quarantined_lines

    out = str(tmp_path / "quotes")
    valid = parse_with_quarantine(spark, lines(spark, QUOTES), out)
    assert valid.count() == 3 and valid.columns == quotes.QUOTE_COLUMNS
    held = sorted((r.reason, r.line) for r in quarantined_lines(spark, out).collect())
    assert [r[0] for r in held] == ["bad_value"] * 4 + ["field_count"]
    assert ("field_count", "XAAAC,2025.1.3,30.4861297") in held


def test_feed_parsed_once_into_books_and_rejects(spark, tmp_path):
    from brook.plans.book_reports import flatten_feed, rejected_bodies

    responses = spark.createDataFrame(RESPONSES, "response_id bigint, feed string, body string")
    for feed, normalize in (("documents", feeds.normalize_documents_feed), ("items", feeds.normalize_items_feed)):
        out = str(tmp_path / feed)
        books = flatten_feed(spark, responses, feed, out)
        assert books.columns == feeds.BOOK_ROW_COLUMNS
        assert sorted(map(tuple, books.collect()), key=str) == sorted(map(tuple, normalize(responses).collect()), key=str)
        rejected = sorted(r.response_id for r in rejected_bodies(spark, out).collect())
        assert rejected == ([2] if feed == "documents" else [])


def test_first_rows_of_a_join_with_repeated_ids(spark, tmp_path):
    from brook.plans.member_reports import members_first_rows

    names = [(1, "a"), (1, "b"), (2, None), (3, "c"), (5, "e"), (7, "g")] + [(i, f"n{i}") for i in range(10, 40)]
    visits = [(1, 10), (1, None), (1, 12), (3, 30), (4, 40), (7, 70)] + [(i, i) for i in range(12, 40, 2)]
    folder = tmp_path / "members"
    spark.createDataFrame(names, "user_id long, name string").write.parquet(str(folder / "member_names.parquet"))
    spark.createDataFrame(visits, "user_id long, visits int").write.parquet(str(folder / "member_visits.parquet"))
    joined = sorted(
        ((n_id, name, v) for n_id, name in names for v_id, v in visits if n_id == v_id),
        key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2] is not None, r[2] or 0),
    )
    for n in (1, 5, 20):
        got = [tuple(r) for r in members_first_rows(spark, str(folder), n).collect()]
        assert got == joined[:n]


def test_join_helpers(spark):
    from brook.operators import joins

    big = spark.range(0, 2000).withColumn("k", F.col("id") % 10)
    small = spark.createDataFrame([(i, f"name{i}") for i in range(10)], "k long, name string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(joins.broadcast_if_small(small, 10), "k")
        plain = big.join(joins.broadcast_if_small(small, 5), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
        assert hinted.count() == plain.count() == 2000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    ranges = spark.createDataFrame([("low", 0, 1000), ("high", 1000, 5000)], "band string, lo long, hi long")
    banded = joins.join_nested_loop(big, ranges, (F.col("id") >= F.col("lo")) & (F.col("id") < F.col("hi")))
    assert {r.band: r["count"] for r in banded.groupBy("band").count().collect()} == {"low": 1000, "high": 1000}
    renamed = small.withColumnRenamed("k", "book_id")
    assert joins.join_on_columns(big, renamed, "k", "book_id").count() == 2000
    with pytest.raises(ValueError):
        joins.join_keyed(big, small, "k", "cross")


def test_bodies_are_valid_json_or_set_aside_and_odd_fields_keep_their_book(spark, tmp_path):
    from brook.plans.book_reports import flatten_feed, rejected_bodies

    bodies = [  # made up for the test
        '{"documents":[{"title":"a","price":"10"},{"title":"b","price":10.0},{"title":"c","price":10.5},{"title":"d","price":99999999999}]}',
        '{"documents":[{"title":"e","authors":"one","price":3}]}',
        "{'documents':[]}", '{"documents":[]} garbage', '{"documents":[', "", "{},{}",
    ]
    responses = spark.createDataFrame([(i, "documents", b) for i, b in enumerate(bodies)], "response_id bigint, feed string, body string")
    books = flatten_feed(spark, responses, "documents", str(tmp_path / "some"))
    assert sorted((r.title, r.price) for r in books.collect()) == [("a", 10), ("b", 10), ("c", None), ("d", None), ("e", 3)]
    assert {r.response_id for r in rejected_bodies(spark, str(tmp_path / "some")).collect()} == {2, 3, 4, 5, 6}
    assert flatten_feed(spark, responses.limit(0), "documents", str(tmp_path / "none")).count() == 0


def test_offsets_go_on_when_a_topic_is_published_again(spark, tmp_path):
    from brook.plans.book_reports import publish_feeds

    responses = spark.createDataFrame(RESPONSES, "response_id bigint, feed string, body string").withColumn("fetched_at", F.current_timestamp())
    target = str(tmp_path / "topic")
    first, second = (publish_feeds(spark, responses, target, str(tmp_path / f"work{i}")).count() for i in range(2))
    archived = spark.read.parquet(target)
    assert first == second == archived.count() / 2
    assert archived.select("part_id", "msg_offset").distinct().count() == 2 * first


def test_empty_inputs_give_empty_outcomes(spark, tmp_path):
    from brook.plans import access_log_reports, quote_reports
    from brook.sources.tables import ACCESS_LOG_SCHEMA

    assert quote_reports.parse_with_quarantine(spark, lines(spark, ["", " "]), str(tmp_path / "q")).count() == 0
    assert access_log_reports.ingest(spark, spark.createDataFrame([], ACCESS_LOG_SCHEMA), str(tmp_path / "l")).count() == 0


def test_member_files_are_reconciled(spark, tmp_path):
    from brook.plans.member_reports import reconcile_member_files

    (tmp_path / "names").write_text("1,ann\n1,ann\n2,\n3,a, b\n3,a\n4,dee\nnot an id\n")
    (tmp_path / "visits").write_text("1,5\n2,7\n3,1\n3,\n5,\n5,\n6,1\n6,2\n")
    found = reconcile_member_files(spark, str(tmp_path / "names"), str(tmp_path / "visits"))
    assert {tuple(r) for r in found.collect()} == {
        (2, "name_missing"), (3, "names_differ"), (4, "no_visits_row"), (5, "no_names_row"),
        (5, "visits_missing"), (6, "no_names_row"), (6, "visits_differ"),
    }


def test_domains_are_ranked_per_day(spark):
    rows = [("a", " X.com", 5, "2026-02-01 10:00:00"), ("a", " X.com", 5, "2026-02-01 10:00:00"), ("b", "y.com", 5, "2026-02-01 11:00:00"),
            ("c", "x.COM", None, "2026-02-02 00:00:00"), ("d", "y.com", 9, "2026-02-03 00:00:00"), ("e", " ", 1, "2026-02-03 00:00:00")]
    events = spark.createDataFrame(rows, "id string, domain string, count int, time string").withColumn("time", F.to_timestamp("time"))
    found = {(r.traffic_date.day, r.domain, r.events, r.total_count, r.day_rank, r.previous_total) for r in windows.daily_ranks(events).collect()}
    assert found == {(1, "x.com", 1, 5, 1, None), (1, "y.com", 1, 5, 1, None), (2, "x.com", 1, 0, 1, 5), (3, "y.com", 1, 9, 1, None)}


def test_catching_up_twice_reads_nothing_again(spark, small_dir, tmp_path):
    from brook.plans import book_reports

    records = book_reports.book_records(spark, small_dir)
    none = spark.createDataFrame([], "group_id string, topic string, part_id int, committed_offset long, committed_at timestamp")
    stats = book_reports.catch_up_price_stats(spark, records, none, "g", str(tmp_path / "first"))
    decoded = book_reports.decoded_books(records)
    assert {(r.source, r.records) for r in stats.collect()} == {(r.source, r["count"]) for r in decoded.groupBy("source").count().collect()}
    positions = spark.read.parquet(str(tmp_path / "first" / "positions"))
    assert book_reports.catch_up_price_stats(spark, records, positions, "g", str(tmp_path / "second")).count() == 0


def test_sessions_read_their_input_once(spark, small_dir, capsys):
    from brook.plans.traffic_reports import traffic_domain_sessions

    traffic_domain_sessions(spark, small_dir).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_time_limits_reach_the_scan(spark, small_dir, capsys):
    from brook.plans.access_log_reports import requests_as_of

    requests_as_of(spark, small_dir).explain("formatted")
    assert "LessThanOrEqual(timestamp,2026-02-15 00:00:00)" in capsys.readouterr().out
