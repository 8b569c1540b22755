"""Joins of member names (``member_names``) with visit counts (``member_visits``) on ``user_id``.

All rows take part, repeats included: every pair of matching rows is one output row. Names and
visits are returned as given (null, empty or padded names kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators import joins
from brook.operators.topics import to_keyed_records
from brook.session import new_run_dir
from brook.sources.files import scan_text, write_bucketed
from brook.sources.tables import read_table

MEMBER_COLUMNS = ["user_id", "name", "visits"]
BUCKETS = 8
COPARTITIONS = 10
FIRST_ROWS = 20
TOPIC_PARTITIONS = 3


def members(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    names = read_table(spark, data_dir, "member_names").select("user_id", "name")
    visits = read_table(spark, data_dir, "member_visits").select("user_id", "visits")
    return names, visits


def _member_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    names, visits = members(spark, data_dir)
    return joins.join_keyed(names, visits, "user_id", how).select(*MEMBER_COLUMNS)


def member_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return _member_join(spark, data_dir, "inner")


def member_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return _member_join(spark, data_dir, "left")


def member_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    return _member_join(spark, data_dir, "right")


def member_join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _member_join(spark, data_dir, "full")


def member_join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join forced to a sort-merge join: both sides shuffled on user_id and merged in key
    order, the strategy for two inputs too large to broadcast."""
    names, visits = members(spark, data_dir)
    return joins.join_sort_merge(names, visits, "user_id").select(*MEMBER_COLUMNS)


def member_join_shuffle_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join forced to a shuffled hash join: both sides shuffled on user_id, the visits side
    built into a hash table per partition (no sort)."""
    names, visits = members(spark, data_dir)
    return joins.join_shuffle_hash(names, visits, "user_id").select(*MEMBER_COLUMNS)


def visits_for_name(spark: SparkSession, data_dir: str, name: str = "Dan") -> DataFrame:
    """Inner-join rows whose name equals ``name`` exactly (no trimming, case-sensitive).

    The name filter runs before the join, so only matching name rows are shuffled.
    """
    names, visits = members(spark, data_dir)
    return joins.join_inner(names.where(F.col("name") == name), visits, "user_id").select(*MEMBER_COLUMNS)


def members_first_rows(spark: SparkSession, data_dir: str, n: int = FIRST_ROWS) -> DataFrame:
    """First ``n`` inner-join rows ordered by user_id, name, visits (nulls first).

    Every matched id yields at least one row, so the first ``n`` rows come from the ``n``
    smallest ids present on both sides. Those ids are found from the distinct ids alone (a top-k
    over a join of ids, at most ``n`` rows), both sides are cut to them with a broadcast semi-join,
    and only then joined and ordered, so the full join, which repeated ids multiply, is never built.
    """
    names, visits = members(spark, data_dir)
    matched = names.select("user_id").distinct().join(visits.select("user_id").distinct(), "user_id")
    first_ids = F.broadcast(matched.orderBy("user_id").limit(n))
    joined = joins.join_inner(
        names.join(first_ids, "user_id", "left_semi"), visits.join(first_ids, "user_id", "left_semi"), "user_id"
    ).select(*MEMBER_COLUMNS)
    return joined.orderBy(
        F.col("user_id").asc_nulls_first(), F.col("name").asc_nulls_first(), F.col("visits").asc_nulls_first()
    ).limit(n)


BUCKETED_TABLES = ("member_names_bucketed", "member_visits_bucketed")


def bucketed_join(
    spark: SparkSession,
    names: DataFrame,
    visits: DataFrame,
    work_dir: str,
    buckets: int = BUCKETS,
    tables: tuple[str, str] = BUCKETED_TABLES,
) -> DataFrame:
    """Overwrites both catalog ``tables`` (stored under ``work_dir``) bucketed and sorted on
    user_id, then joins the stored tables: matching buckets are read side by side, with no
    exchange."""
    names_table, visits_table = tables
    write_bucketed(names, names_table, "user_id", buckets, f"{work_dir}/names")
    write_bucketed(visits, visits_table, "user_id", buckets, f"{work_dir}/visits")
    return joins.join_bucketed(spark, names_table, visits_table, "user_id").select(*MEMBER_COLUMNS)


def member_join_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    names, visits = members(spark, data_dir)
    return bucketed_join(spark, names, visits, new_run_dir(spark, "member_buckets"))


def member_join_copartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides split into 10 parts by user_id with the same hash rule, joined part by part;
    each match is emitted as the (name, visits) pair followed by its key."""
    names, visits = members(spark, data_dir)
    return joins.join_copartitioned(names, visits, "user_id", COPARTITIONS).select("name", "visits", "user_id")


def keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows as keyed UTF-8 records: key ``id_<user_id>``, value the visits in decimal."""
    visits = read_table(spark, data_dir, "member_visits")
    return to_keyed_records(
        visits, F.concat(F.lit("id_"), F.col("user_id").cast("string")), F.col("visits"), TOPIC_PARTITIONS
    )


MEMBER_JOIN_SQL = {
    how: f"""
SELECT {"coalesce(n.user_id, v.user_id)" if how == "full" else ("v.user_id" if how == "right" else "n.user_id")} AS user_id,
       n.name, v.visits
FROM member_names n {how.upper()} JOIN member_visits v ON n.user_id = v.user_id
"""
    for how in ("inner", "left", "right", "full")
}

VISITS_FOR_NAME_SQL = """
SELECT n.user_id, n.name, v.visits FROM member_names n JOIN member_visits v ON n.user_id = v.user_id
WHERE n.name = 'Dan'
"""

MEMBERS_FIRST_ROWS_SQL = """
SELECT n.user_id, n.name, v.visits FROM member_names n JOIN member_visits v ON n.user_id = v.user_id
ORDER BY n.user_id ASC NULLS FIRST, n.name ASC NULLS FIRST, v.visits ASC NULLS FIRST LIMIT 20
"""

MEMBER_JOIN_COPARTITIONED_SQL = """
SELECT n.name, v.visits, n.user_id FROM member_names n JOIN member_visits v ON n.user_id = v.user_id
"""


def _id_values(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, value`` of text lines ``id,value``; a value may hold commas."""
    cut = F.instr("value", ",")
    return scan_text(spark, path).select(
        F.substring_index("value", ",", 1).try_cast("long").alias("user_id"),
        F.when(cut > 0, F.substr("value", cut + 1)).alias("value"),
    ).where(F.col("user_id").isNotNull())


def reconcile_member_files(spark: SparkSession, names_path: str, visits_path: str) -> DataFrame:
    """User ids whose rows in the two member files don't fit together, with each problem."""
    return joins.member_problems(_id_values(spark, names_path), _id_values(spark, visits_path))


MEMBER_FILES_RECONCILE_SQL = """
WITH n AS (SELECT user_id, count(DISTINCT nullif(name, '')) AS d FROM member_names GROUP BY 1),
v AS (SELECT user_id, count(DISTINCT visits) AS d FROM member_visits GROUP BY 1)
SELECT user_id, 'no_names_row' AS problem FROM v WHERE user_id NOT IN (SELECT user_id FROM n)
UNION ALL SELECT user_id, 'no_visits_row' FROM n WHERE user_id NOT IN (SELECT user_id FROM v)
UNION ALL SELECT user_id, 'name_missing' FROM n WHERE d = 0
UNION ALL SELECT user_id, 'visits_missing' FROM v WHERE d = 0
UNION ALL SELECT user_id, 'names_differ' FROM n WHERE d > 1
UNION ALL SELECT user_id, 'visits_differ' FROM v WHERE d > 1
"""
