"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from brook.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a result once and read it back: later steps neither recompute it nor depend on executors."""
    folder = new_run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def keeping_columns(step: Callable[[DataFrame], DataFrame], docs: DataFrame, *names: str) -> DataFrame:
    """``step`` applied to ``docs``, whose own columns called ``names`` have other names meanwhile.

    So the step can add columns of these names; they are gone afterwards, and the documents' own are back.
    """
    others = {}
    for name in {c for c in docs.columns if c.lower() in names}:
        others[name] = f"{name}_of_document"
        while others[name].lower() in map(str.lower, docs.columns):
            others[name] += "_"
    done = step(docs.withColumnsRenamed(others))
    return done.select(*[done[others.get(c, c)].alias(c) for c in docs.columns])
