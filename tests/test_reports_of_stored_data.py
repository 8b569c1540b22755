"""Range joins, the search index, page transitions of busy clients and survival chances. All rows are made up for the tests."""

from __future__ import annotations

import contextlib
import io
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from brook.operators import access_log, passengers
from brook.operators.joins import join_full_salted, join_ranges
from brook.operators.layout import with_balanced_file
from brook.plans import book_reports, passenger_reports


def test_many_ranges_meet_points_without_a_nested_loop(spark):
    n = 100_000
    bands = spark.range(n).select(F.col("id").alias("band"), (F.col("id") * 7).alias("low"), (F.col("id") * 7 + 7).alias("high"))
    points = spark.range(0, n * 8, 5).select(F.col("id").alias("x"))
    found = join_ranges(points, bands, "x", "low", "high", width=50)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert "Join" in plan.getvalue() and "NestedLoop" not in plan.getvalue()
    assert found.agg(F.count("*"), F.sum(F.when(F.floor(F.col("x") / 7) == F.col("band"), 0).otherwise(1))).first()[:] == (n * 7 // 5, 0)
    left = join_ranges(points, bands, "x", "low", "high", width=50, how="left")
    assert left.count() == points.count() and left.where("band is null").count() == points.count() - n * 7 // 5


def test_ranges_of_any_width_and_keys(spark):
    draw = random.Random(1)
    ranges = [(draw.choice("ab"), low, low + draw.choice([0, 1, 9, 10, 300])) for low in range(-50, 400, 13)]
    points = [(draw.choice("abc"), x) for x in range(-60, 420, 7)]
    found = join_ranges(spark.createDataFrame(points, "k string, x int"), spark.createDataFrame(ranges, "k string, low int, high int"), "x", "low", "high", width=10, on=["k"])
    assert found.columns == ["k", "x", "low", "high"]
    assert sorted(map(tuple, found.collect())) == sorted((k, x, low, high) for k, x in points for own, low, high in ranges if k == own and low <= x < high)


def test_a_word_is_looked_up_in_one_folder(spark, sf_dir, tmp_path):
    whole = book_reports.book_search_index(spark, sf_dir)
    path = str(tmp_path / "index")
    book_reports.store_search_index(whole, path)
    word = whole.orderBy(F.desc("books_with_word")).first()["word"]
    entries = book_reports.read_search_index(spark, path, word.upper())
    assert sorted(map(tuple, entries.collect())) == sorted(map(tuple, whole.where(F.col("word") == word).collect()))
    assert entries.select(F.regexp_extract(F.input_file_name(), "shard=([0-9]+)", 1)).distinct().count() == 1
    assert book_reports.read_search_index(spark, path, "no such word").count() == 0


def test_page_transitions_over_slices(spark):
    """Visits that go on from one hour to the next, end at its edge, or skip hours."""
    times = ["09:59:59", "10:00:00", "10:29:59", "10:59:59", "11:29:59", "11:30:00", "12:00:01", "15:00:00"]
    rows = [("c", f"2026-02-01 {t}", f"/{i}?q") for i, t in enumerate(times)] + [("c", "2026-02-01 15:00:00", "/7?q")]
    rows += [("c", "2026-02-01 16:00:00", "/b"), ("c", "2026-02-01 16:00:00", "/a"), (None, "2026-02-01 16:00:00", "/a"), ("c", "-", "/a"), ("c", "2026-02-01 16:00:01", None)]
    found = access_log.page_transitions(spark.createDataFrame(rows, "ip string, timestamp string, endpoint string"))
    steps = {(r.from_path, r.to_path) for r in found.collect()}
    assert steps == {("/0", "/1"), ("/1", "/2"), ("/2", "/3"), ("/3", "/4"), ("/4", "/5"), ("/5", None), ("/6", None), ("/7", None), ("/a", "/b"), ("/b", None)}


def test_own_outcome_leaves_a_chance_as_it_was(spark, sf_dir):
    table = passenger_reports.passengers(spark, sf_dir)
    chances = {r.passenger_id: r.survival_chance for r in passengers.survival_chances(table).collect()}
    for one in list(chances)[:3]:
        changed = table.withColumn("survived", F.when(F.col("passenger_id") == one, 1 - F.col("survived")).otherwise(F.col("survived")))
        assert passengers.survival_chances(changed).where(F.col("passenger_id") == one).first().survival_chance == chances[one]
    rows, cells = table.collect(), defaultdict(lambda: [0, 0])
    assert len(chances) == len(rows) and all(0 < p < 1 for p in chances.values())
    for r in rows:
        cells[r.sex, r.pclass][r.survived] += 1
    plain = -sum(n * math.log(n / sum(c)) for c in cells.values() for n in c if n) / len(rows)
    loss = -sum(math.log(chances[r.passenger_id] if r.survived else 1 - chances[r.passenger_id]) for r in rows) / len(rows)
    assert loss <= 0.01 + 1.05 * plain


def test_full_join_deals_hot_keys_over_tasks(spark):
    draw = random.Random(5)
    left = [(i, draw.choice([1, 1, 1, None, None, 2, 3, 4, 99])) for i in range(900)] + [(1000, 5)]
    right = [(1, "a"), (1, "b"), (2, "c"), (6, "d"), (None, "e"), (4, "f"), (5, "g")]
    a, b = spark.createDataFrame(left, "i int, k int"), spark.createDataFrame(right, "id int, name string")
    expected = sorted(map(str, map(tuple, a.join(b, a["k"] == b["id"], "full").collect())))
    for hot_rows in (1, 50, 10_000):
        joined = join_full_salted(a, b, "k", "id", hot_rows, salts=8)
        assert joined.columns == ["i", "k", "id", "name"]
        assert sorted(map(str, map(tuple, joined.collect()))) == expected


def test_balanced_files_keep_keys_whole(spark):
    draw = random.Random(7)
    keys = [None] * 300 + [f"k{int(draw.paretovariate(0.7)) % 500}" for _ in range(5000)]
    placed = with_balanced_file(spark.createDataFrame([(k,) for k in keys], "k string"), "k", 8)
    largest = max(keys.count(k) for k in set(keys))
    assert placed.count() == len(keys)
    assert placed.groupBy("k").agg(F.count_distinct("file").alias("n")).where("n > 1").count() == 0
    sizes = {r.file: r["count"] for r in placed.groupBy("file").count().collect()}
    assert set(sizes) <= set(range(8)) and max(abs(sizes.get(f, 0) - len(keys) / 8) for f in range(8)) <= largest
