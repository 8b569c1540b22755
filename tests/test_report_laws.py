"""Reports without a fixed SQL answer, checked against brute-force versions and their laws."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from brook.operators import layout
from brook.plans import (
    access_log_reports as al,
    book_reports as bk,
    layout_reports as lay,
    member_reports as mem,
    passenger_reports as ps,
    quote_reports as qt,
    topic_reports as tp,
    traffic_reports as tr,
)
from tests.plain_book import decode_book_bytes
from brook.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def law_dir(request):
    """The laws hold on the regular tables and on the small copy with nulls and repeats."""
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_approx_distinct_ips_within_bound(spark, law_dir):
    approx = al.approx_distinct_ips_per_minute(spark, law_dir)
    exact = (
        al.access_log(spark, law_dir)
        .withColumn("t", F.try_to_timestamp("timestamp", F.lit("yyyy-MM-dd HH:mm:ss")))
        .where("t IS NOT NULL")
        .groupBy(F.date_trunc("minute", "t").alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("ip").alias("exact"))
    )
    rows = approx.join(exact, "minute_start", "full").collect()
    assert rows
    for r in rows:
        assert r.requests == r.n
        assert abs(r.approx_distinct_ips - r.exact) <= max(1, 0.05 * r.exact)


def test_encoded_payloads_decode_to_their_rows(spark, law_dir):
    from brook.operators import feeds

    books = feeds.normalized_books(bk.responses(spark, law_dir))
    encoded = books.withColumn("payload", F.col("title")).drop("payload").join(
        bk.book_message_encode(spark, law_dir), ["response_id", "item_index", "source"]
    )
    rows = encoded.collect()
    assert len(rows) == books.count()
    for r in rows:
        decoded = decode_book_bytes(bytes(r.payload))
        for name in ("title", "author", "publisher", "isbn", "publication_date", "source"):
            assert decoded[name] == (r[name] or "")
        assert decoded["price"] == (r.price or 0)


def test_encoding_matches_protobuf_library(spark, sf_dir):
    protobuf = pytest.importorskip("google.protobuf")
    assert protobuf
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="book_test.proto", package="booktest", syntax="proto3")
    msg = fdp.message_type.add(name="Book")
    string_type = descriptor_pb2.FieldDescriptorProto.TYPE_STRING
    int_type = descriptor_pb2.FieldDescriptorProto.TYPE_INT32
    for number, name in enumerate(["title", "author", "publisher", "isbn", "price", "publication_date", "source"], 1):
        msg.field.add(name=name, number=number, type=int_type if name == "price" else string_type, label=1)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    book_class = message_factory.GetMessageClass(pool.FindMessageTypeByName("booktest.Book"))

    from brook.operators import feeds

    books = feeds.normalized_books(bk.responses(spark, sf_dir)).withColumn(
        "payload", F.col("title")
    ).drop("payload")
    joined = books.join(bk.book_message_encode(spark, sf_dir), ["response_id", "item_index", "source"]).collect()
    for r in joined:
        m = book_class()
        for name in ("title", "author", "publisher", "isbn", "publication_date", "source"):
            if r[name]:
                setattr(m, name, r[name])
        if r.price:
            m.price = r.price
        assert m.SerializeToString() == bytes(r.payload)

    # and the decoder agrees with the library on every archived record, valid or not
    for rec in bk.book_records(spark, sf_dir).select("value").collect():
        mine = decode_book_bytes(None if rec.value is None else bytes(rec.value))
        try:
            parsed = book_class()
            parsed.ParseFromString(bytes(rec.value))
            theirs = {f: getattr(parsed, f) for f in ("title", "author", "publisher", "isbn", "price", "publication_date", "source")}
        except Exception:
            theirs = None
        assert mine == theirs


def test_published_values_are_the_encoded_payloads(spark, law_dir):
    published = bk.book_feed_publish(spark, law_dir)
    assert published.where("topic <> 'book' OR key IS NOT NULL").count() == 0
    values = collections.Counter(bytes(r.value) for r in published.select("value").collect())
    payloads = collections.Counter(bytes(r.payload) for r in bk.book_message_encode(spark, law_dir).collect())
    assert values == payloads


def test_decoded_books_match_record_by_record(spark, law_dir):
    decoded = {(r.part_id, r.msg_offset): r for r in bk.book_message_decode(spark, law_dir).collect()}
    expected = {}
    for rec in bk.book_records(spark, law_dir).collect():
        d = decode_book_bytes(None if rec.value is None else bytes(rec.value))
        if d is not None:
            expected[(rec.part_id, rec.msg_offset)] = d
    assert set(decoded) == set(expected)
    for key, d in expected.items():
        assert decoded[key].asDict() == {"part_id": key[0], "msg_offset": key[1], **d}


def test_price_stats_by_minute_brute_force(spark, law_dir):
    got = {(r.source, r.window_start): r for r in bk.book_price_stats_by_record_minute(spark, law_dir).collect()}
    groups = collections.defaultdict(list)
    for rec in bk.book_records(spark, law_dir).collect():
        d = decode_book_bytes(None if rec.value is None else bytes(rec.value))
        if d is not None:
            groups[(d["source"], rec.ts.replace(second=0, microsecond=0))].append(d["price"])
    assert set(got) == set(groups)
    for key, prices in groups.items():
        r = got[key]
        assert (r.max_price, r.min_price) == (max(prices), min(prices))
        assert r.mean_price == pytest.approx(sum(prices) / len(prices))
        assert (r.window_end - r.window_start).total_seconds() == 60


def test_keyed_records_share_partitions(spark, law_dir):
    recs = mem.keyed_records(spark, law_dir)
    visits = read_table(spark, law_dir, "member_visits")
    assert recs.count() == visits.count()
    assert recs.groupBy("key").agg(F.countDistinct("part_no").alias("n")).where("n > 1").count() == 0
    assert recs.where("part_no < 0 OR part_no > 2").count() == 0
    sample = recs.where(F.col("value").isNotNull()).first()
    assert bytes(sample.key).decode().startswith("id_")
    assert bytes(sample.value).decode().isdigit()
    assert recs.where("value IS NULL").count() == visits.where("visits IS NULL").count()


def test_even_files(spark, law_dir):
    rows = lay.request_log_even_files(spark, law_dir)
    sizes = [r.rows for r in layout.file_profile(rows).collect()]
    assert len(sizes) == 16
    mean = sum(sizes) / 16
    assert all(abs(s - mean) <= 0.01 * mean for s in sizes)
    assert sum(sizes) == read_table(spark, law_dir, "request_log").count()


def test_files_by_endpoint(spark, law_dir):
    rows = lay.request_log_files_by_endpoint(spark, law_dir).withColumn("file", F.input_file_name())
    assert rows.select("file").distinct().count() <= 16
    per_endpoint = rows.groupBy("endpoint").agg(F.countDistinct("file").alias("files"))
    assert per_endpoint.where("files > 1").count() == 0


def test_range_files_do_not_overlap(spark, law_dir):
    rows = lay.request_log_range_files(spark, law_dir).withColumn("file", F.input_file_name())
    ranges = (
        rows.where("timestamp IS NOT NULL")
        .groupBy("file")
        .agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
        .orderBy("lo")
        .collect()
    )
    assert rows.select("file").distinct().count() <= 16
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo
    assert rows.where("timestamp IS NULL").select("file").distinct().count() <= 1


def test_coalesced_write_has_at_most_five_files(spark, law_dir):
    rows = ps.passengers_coalesced_write(spark, law_dir)
    assert rows.select(F.input_file_name()).distinct().count() <= 5
    assert rows.count() == ps.first_class_adults(spark, law_dir).count()


def test_partition_profile_counts_every_row_once(spark, law_dir):
    profile = lay.engine_partition_profile(spark, law_dir).collect()
    assert sum(r.rows for r in profile) == read_table(spark, law_dir, "request_log").count()
    assert sum(r.share for r in profile) == pytest.approx(1.0)


def test_cached_recounts_release_the_cache(spark, sf_dir):
    log = al.access_log(spark, sf_dir)
    rows = al.cached_recounts(spark, log).collect()
    assert [r.attempt for r in rows] == [1, 2, 3]
    assert len({r.row_count for r in rows}) == 1
    assert not log.is_cached


def test_bucketed_join_has_no_exchange(spark, sf_dir):
    """With broadcasting off (large tables), the stored buckets line up and nothing is shuffled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = mem.member_join_bucketed(spark, sf_dir)
        plan = plan_text(joined)
        assert joined.count() == mem.member_join_inner(spark, sf_dir).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan
    assert "Bucketed: true" in plan


def test_copartitioned_join_shuffles_each_side_once(spark, sf_dir):
    """The join reuses the ten-part split of both sides: no exchange beyond the two splits."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = mem.member_join_copartitioned(spark, sf_dir)
        plan = plan_text(joined)
        assert joined.rdd.getNumPartitions() == 10
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(user_id#") == 2
    assert plan.count("Exchange") == 2


def test_lookup_and_band_joins_broadcast(spark, sf_dir):
    assert "BroadcastHashJoin" in plan_text(al.status_lookup_broadcast(spark, sf_dir))
    assert "BroadcastNestedLoopJoin" in plan_text(al.latency_band_join(spark, sf_dir))


def test_filters_reach_the_scan(spark, sf_dir):
    df = al.csv_log_bad_request_users(spark, sf_dir)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(status_code), IsNotNull(endpoint), EqualTo(status_code,400), EqualTo(endpoint,/users)]" in plan


def test_redelivery_removal_is_idempotent(spark, law_dir):
    once = tp.drop_redelivered_records(spark, law_dir)
    from brook.operators import topics

    again_input = once.select(
        "part_id", "msg_offset", F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), "ts"
    )
    twice = topics.decode_records(topics.drop_redelivered(again_input))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    ids = tr.traffic_drop_redelivered(spark, law_dir)
    assert ids.count() == ids.select("id").distinct().count()


def test_quote_lines_add_up(spark, law_dir):
    from brook.operators import quotes

    kinds = {r.kind: r["count"] for r in quotes.classify_quote_lines(qt.quote_lines(spark, law_dir)).groupBy("kind").count().collect()}
    assert sum(kinds.values()) == qt.quote_lines(spark, law_dir).count()
    assert kinds["valid"] == qt.quote_parse(spark, law_dir).count()
    assert kinds.get("field_count", 0) + kinds.get("bad_value", 0) == qt.quote_malformed_lines(spark, law_dir).count()


def test_forced_join_strategies(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        smj = plan_text(mem.member_join_sort_merge(spark, sf_dir))
        shj = plan_text(mem.member_join_shuffle_hash(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in smj and "BroadcastHashJoin" not in smj
    assert "ShuffledHashJoin" in shj and "SortMergeJoin" not in shj
