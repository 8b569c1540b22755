"""Passenger manifest: cohort filters and means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_cohort(df: DataFrame, predicate: str | F.Column, columns: list[str]) -> DataFrame:
    """Rows matching ``predicate`` (a SQL condition or a Column), projected to ``columns``.

    The filter is applied before the projection, so it may use columns that are not returned.
    """
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(cond).select(*columns)


def first_class_adults(passengers: DataFrame, min_age: float = 20) -> DataFrame:
    """``passenger_id, survived`` of first-class passengers aged ``min_age`` or more (null age excluded)."""
    return filter_cohort(
        passengers, (F.col("pclass") == 1) & (F.col("age") >= min_age), ["passenger_id", "survived"]
    )


def cohort_means(df: DataFrame, predicate: str | F.Column, keys: list[str], measure: str, name: str) -> DataFrame:
    """Mean of ``measure`` (non-null values) per ``keys`` among rows matching ``predicate``."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(cond).groupBy(*keys).agg(F.avg(F.col(measure).cast("double")).alias(name))


def male_fare_means(passengers: DataFrame) -> DataFrame:
    """``survived, pclass, mean_fare`` over passengers whose sex is exactly 'male'."""
    return cohort_means(passengers, F.col("sex") == "male", ["survived", "pclass"], "fare", "mean_fare")


def survival_chances(passengers: DataFrame, groups: tuple[list[str], ...] = (["sex", "pclass"], ["sex", "pclass", "stage", "embarked"]), weight: float = 20.0) -> DataFrame:
    """``passenger_id, survival_chance``: the share of survivors among other passengers of the same kind.

    Each set of ``groups`` refines the estimate of the one before, which counts like ``weight`` passengers,
    so small groups stay near their larger one. A passenger's own outcome is taken out of every count.
    ``stage`` is child (under 15), adult or unknown; null is a value of its own. The first estimate, over
    all passengers, lies strictly between 0 and 1, so all do.
    """
    stage = F.when(F.col("age") < 15, "child").when(F.col("age").isNotNull(), "adult")
    rows = passengers.select("passenger_id", "survived", "sex", "pclass", "embarked", stage.alias("stage"))
    lived, every = passengers.agg(F.sum("survived"), F.count("survived")).first()
    rows = rows.withColumn("chance", (F.lit(lived or 0) - F.col("survived") + 1) / (F.lit(every) + 1))
    for names in groups:
        own = rows.groupBy(*[F.col(name).alias(f"_{name}") for name in names]).agg(F.sum("survived").alias("_lived"), F.count("survived").alias("_all"))
        same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in names]
        chance = (F.col("_lived") - F.col("survived") + weight * F.col("chance")) / (F.col("_all") - 1 + weight)
        # One row for each kind of passenger: few, however many passengers there are.
        rows = rows.join(F.broadcast(own), same).select("passenger_id", "survived", "sex", "pclass", "embarked", "stage", chance.alias("chance"))
    return rows.select("passenger_id", F.col("chance").alias("survival_chance"))
