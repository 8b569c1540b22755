"""Join operators: keyed joins of every kind, plus explicit physical strategies.

Plain keyed joins leave the strategy to Spark: with adaptive execution on, a side that turns out
small at run time is broadcast, and a skewed partition of a sort-merge join is split. The explicit
strategies below are for when the caller knows better:

- ``join_broadcast`` broadcasts a side whose size is bounded (a literal table, or a side whose row
  count has been checked against a limit by ``broadcast_if_small``);
- ``join_sort_merge`` / ``join_shuffle_hash`` force the shuffle-based strategies for large sides;
- ``join_bucketed`` joins catalog tables bucketed alike, with no exchange;
- ``join_copartitioned`` hash-partitions both sides alike once, for reuse across several joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JOIN_KINDS = ("inner", "left", "right", "full")


def join_keyed(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named key columns; the output has one key column.

    For ``full`` the key is whichever side's value is present, for ``right`` the right side's.
    """
    if how not in JOIN_KINDS:
        raise ValueError(f"join kind must be one of {JOIN_KINDS}, got {how!r}")
    return left.join(right, on, how)


def join_inner(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    return join_keyed(left, right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    return join_keyed(left, right, on, "left")


def join_right(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    return join_keyed(left, right, on, "right")


def join_full(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    return join_keyed(left, right, on, "full")


def prefixed(df: DataFrame, prefix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Renames every column to ``prefix + name`` except those in ``keep``."""
    return df.select(*[F.col(c).alias(c if c in keep else prefix + c) for c in df.columns])


def join_on_columns(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on differently named keys (many-to-one lookups such as ``book_id = id``)."""
    return left.join(right, left[left_key] == right[right_key], how)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Counting runs a job over ``df``, so use it for sides that are cheap to compute (aggregates,
    dimension tables). Above the limit the join falls back to a shuffle join, which has no memory
    bound on the build side.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_broadcast(big: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join without shuffling ``big``; ``small`` must be bounded in size (see ``broadcast_if_small``)."""
    return big.join(F.broadcast(small), on, how)


def join_sort_merge(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Shuffle both sides on the key, sort and merge: for two large inputs."""
    return left.join(right.hint("merge"), on, how)


def join_shuffle_hash(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Shuffle both sides on the key and build per-partition hash tables from ``right``."""
    return left.join(right.hint("shuffle_hash"), on, how)


def join_nested_loop(big: DataFrame, small: DataFrame, condition: Column, how: str = "inner") -> DataFrame:
    """Theta join (any condition) against a bounded ``small`` side, broadcast to every task."""
    return big.join(F.broadcast(small), condition, how)


def join_bucketed(spark: SparkSession, left_table: str, right_table: str, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join two catalog tables bucketed alike on ``on``; the planner adds no exchange."""
    return spark.table(left_table).join(spark.table(right_table), on, how)


def join_copartitioned(left: DataFrame, right: DataFrame, on: str, partitions: int, how: str = "inner") -> DataFrame:
    """Hash-partition both sides into ``partitions`` parts by ``on`` with the same rule, then join.

    The join reuses that partitioning: each output part pairs the matching parts of both inputs.
    """
    return left.repartition(partitions, on).join(right.repartition(partitions, on), on, how)


def member_problems(names: DataFrame, visits: DataFrame) -> DataFrame:
    """``user_id, problem`` for each way in which the rows (``user_id, value``) of two files disagree.

    An id can be in one file only, have no value in any of its rows, or have different values. An empty
    value is missing, and missing values differ from nothing. Each id is reduced to six values before the
    shuffle, however often it is repeated.
    """
    sides = {"names": ("name_missing", "no_names_row"), "visits": ("visits_missing", "no_visits_row")}
    rows = names.withColumn("side", F.lit("names")).unionByName(visits.withColumn("side", F.lit("visits")))
    value = F.when(F.col("value") != "", F.col("value"))
    found = []
    for side in sides:
        own = F.col("side") == side
        found += [
            F.count(F.when(own, 1)).alias(f"{side}_rows"),
            F.min(F.when(own, value)).alias(f"{side}_low"),
            F.max(F.when(own, value)).alias(f"{side}_high"),
        ]
    problems = []
    for side, (missing, absent) in sides.items():
        low, high = F.col(f"{side}_low"), F.col(f"{side}_high")
        problems += [
            F.when(F.col(f"{side}_rows") == 0, F.lit(absent)).when(low.isNull(), F.lit(missing)),
            F.when(low != high, F.lit(f"{side}_differ")),
        ]
    listed = rows.groupBy("user_id").agg(*found).select("user_id", F.explode(F.array(*problems)).alias("problem"))
    return listed.where(F.col("problem").isNotNull())


def join_ranges(points: DataFrame, ranges: DataFrame, point: str, low: str, high: str, width: int, on: list[str] | None = None, how: str = "inner") -> DataFrame:
    """Each row of ``points`` with the rows of ``ranges`` for which ``low <= point < high``.

    Ranges are cut into bins of ``width``, so that both sides meet by hash on their bin (and the columns
    ``on``) and no row is compared with all ranges, however many there are. Choose a width near that of a
    usual range: a range has one row for each bin it touches. ``how`` is ``inner`` or ``left``.
    """
    on = on or []
    cut = ranges.withColumn("_bin", F.explode(F.sequence(F.floor(F.col(low) / width), F.floor(F.col(high) / width))))
    cut = cut.select(*[F.col(c).alias(f"_{c}") if c in on else F.col(c) for c in cut.columns])
    same = [F.col(c) == F.col(f"_{c}") for c in on]
    inside = (F.floor(F.col(point) / width) == F.col("_bin")) & (F.col(low) <= F.col(point)) & (F.col(point) < F.col(high))
    found = points.join(cut, [*same, inside], how)
    return found.drop("_bin", *[f"_{c}" for c in on])


def join_full_salted(left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot_rows: int, salts: int = 32) -> DataFrame:
    """Full join in which no task holds all ``left`` rows of one key, nor all those without a key.

    Keys with ``hot_rows`` rows or more on the left, null included, are dealt over ``salts`` tasks, and the
    right rows of these keys are sent to each. Where such a copy meets no left row it would count as
    unmatched, though another copy does match; these rows are taken out again. There are at most
    ``rows / hot_rows`` hot keys, so choose that large enough to broadcast them.
    """
    hot = left.groupBy(F.col(left_key).alias("_hot")).count().where(F.col("count") >= hot_rows).select("_hot", F.lit(True).alias("_salted"))
    hot = F.broadcast(hot)
    dealt = left.join(hot, left[left_key].eqNullSafe(hot["_hot"]), "left")
    dealt = dealt.withColumn("_salt", F.when(F.col("_salted"), F.monotonically_increasing_id() % salts).otherwise(0)).drop("_hot", "_salted")
    copies = F.when(F.col("_salted"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    sent = right.join(hot, right[right_key] == hot["_hot"], "left").withColumn("_copy", F.explode(copies)).drop("_hot")
    joined = dealt.join(sent, (left[left_key] == right[right_key]) & (F.col("_salt") == F.col("_copy")), "full")
    return joined.where(F.col("_salt").isNotNull() | F.col("_salted").isNull()).drop("_salt", "_salted", "_copy")
