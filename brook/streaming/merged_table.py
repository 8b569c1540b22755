"""Stored tables that change part by part while a stream feeds them.

A table is a folder of parts. A micro-batch writes new versions of only those parts that it changes, to
``batch_id=<n>/part=<p>``; the newest version of each part is the table. A batch that is replayed after
a failure starts again from the versions before it and writes the same folders, so it changes nothing.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from brook.streaming.runner import batch_folder, read_written


class MergedTable:
    """Rows of ``schema`` in parts, a few thousand at most, named by letters, digits, ``-`` and ``_``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self.schema = spark.createDataFrame([], schema).schema

    def _versions(self) -> DataFrame:
        return read_written(self.spark, self.path, StructType([*self.schema.fields]).add("part", StringType()), batches=True)

    def newest(self, before: int | None = None) -> dict[str, int]:
        """The newest batch that wrote each part, of those ``before`` a batch. Reads file names only."""
        found: dict[str, int] = {}
        for file in self._versions().inputFiles():
            batch, part = re.search(r"/batch_id=(\d+)/part=([\w-]+)/", file).groups()
            if before is None or int(batch) < before:
                found[part] = max(found.get(part, 0), int(batch))
        return found

    def read(self, parts: set[str] | None = None, before: int | None = None) -> DataFrame:
        """The table, or some of its ``parts``, with the name of each row's ``part``; other files aren't opened."""
        wanted: dict[int, list[str]] = {}
        for part, batch in self.newest(before).items():
            if parts is None or part in parts:
                wanted.setdefault(batch, []).append(part)
        chosen = [(F.col("batch_id") == batch) & F.col("part").isin(names) for batch, names in wanted.items()]
        return self._versions().where(reduce(or_, chosen, F.lit(False))).drop("batch_id")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """New versions of the parts that ``rows`` (with their ``part``) belong to, one file for each."""
        rows.repartition("part").write.mode("overwrite").partitionBy("part").parquet(batch_folder(self.path, batch_id))
