"""Exact nearest vectors by inner product, from an impact-ordered index read score at a time.

Components are integers. A posting says that a vector has some impact (the size of the component) in
a dimension; postings of all dimensions are grouped by quantised impact into segments, each of half
the impact of the one before. Segments are added to the scores from the highest impact down. What is
still missing from a score is bounded by the norms of the query and of the vector's unread rest, so
reading stops as soon as that proves which few vectors can be in the result; those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.sources.tables import read_table

#: Queries that are sent to all tasks at once, and the tile of vectors and queries scored together.
QUERY_BLOCK, TILE_VECTORS, TILE_QUERIES = 4096, 4096, 512
SEGMENTS = 8
#: Share of a tile's vectors that may still be possible when exact scoring takes over.
FEW = 0.02


def _tile_best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its index, and the ids and scores of its k best vectors of this tile."""
    impact = np.abs(vectors)
    top = max(1.0, float(impact.max(initial=0)))
    segment = np.minimum(np.floor(np.log2(2 * top / np.maximum(impact, 1e-9))), SEGMENTS).astype(np.int64)
    left = np.sum(vectors**2, axis=1)
    size = np.linalg.norm(queries, axis=1)
    scores = np.zeros((len(queries), len(ids)))
    own = query_ids[:, None] == ids
    for level in range(1, SEGMENTS + 1):
        postings = np.where((segment == level) if level > 1 else (segment <= 1), vectors, 0.0)
        scores += queries @ postings.T
        left -= np.sum(postings**2, axis=1)
        missing = size[:, None] * np.sqrt(np.maximum(left, 0.0)) * (1 + 1e-9)
        least = np.where(own, -np.inf, scores - missing)
        if len(ids) > k:
            bar = np.partition(least, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            bar = np.full(len(queries), -np.inf)
        possible = (scores + missing >= bar[:, None]) & ~own
        if level == SEGMENTS or possible.sum() <= FEW * possible.size:
            break
    for q in range(len(queries)):
        at = np.flatnonzero(possible[q])
        exact = (vectors[at] @ queries[q]).astype(np.int64)
        best = np.lexsort((ids[at], -exact))[:k]
        yield q, ids[at][best], exact[best]


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    """Rows as floats, which hold sums of such integers exactly; shorter rows end in zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def nearest_vectors(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The ``k`` vectors of highest inner product with each row for which ``is_query`` holds.

    ``vectors`` has an id and an array of numbers; a component x counts as floor(256 * x). Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller id; fewer rows if there are fewer
    other vectors. Rows without id, null vectors and vectors with a null or non-finite component take
    no part; of vectors of different lengths the shorter counts as ending in zeros; rows with the
    query's own id are not its neighbours. Queries are taken in blocks, each against all vectors.
    """
    spark, (vec_id, values) = vectors.sparkSession, vectors.columns[:2]
    fine = F.forall(F.col(values), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col(vec_id).isNotNull() & F.col(values).isNotNull() & fine).select(
        F.col(vec_id).alias("vec_id"), F.transform(values, lambda x: F.floor(x.cast("double") * 256)).alias("v"), is_query.alias("asks")
    )
    count, width = whole.where("asks").agg(F.count("*"), F.max(F.size("v"))).first()
    blocks = max(1, -(-count // QUERY_BLOCK))
    found = []
    for block in range(blocks):
        rows = whole.where("asks").where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "v").collect()
        shared = spark.sparkContext.broadcast((np.array([r[0] for r in rows], np.int64), _matrix([r[1] for r in rows], width or 0)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, queries = shared.value
            for batch in (part for b in batches for part in (b.slice(i, TILE_VECTORS) for i in range(0, b.num_rows, TILE_VECTORS))):
                ids = batch.column("vec_id").to_numpy()
                n, flat = batch.column("v").value_lengths().to_numpy(), batch.column("v").flatten().to_numpy()
                tile = np.zeros((len(ids), max(queries.shape[1], int(n.max(initial=0)))))
                tile[np.repeat(np.arange(len(n)), n), np.arange(len(flat)) - np.repeat(np.cumsum(n) - n, n)] = flat
                tile = tile[:, : queries.shape[1]]
                for at in range(0, len(query_ids), TILE_QUERIES):
                    best = [*_tile_best(ids, tile, query_ids[at : at + TILE_QUERIES], queries[at : at + TILE_QUERIES], k)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(query_ids[at : at + TILE_QUERIES], [len(x[1]) for x in best])),
                            pa.array(np.concatenate([x[1] for x in best])), pa.array(np.concatenate([x[2] for x in best])),
                        ],
                        ["query_id", "vec_id", "score"],
                    )

        found.append(whole.select("vec_id", "v").mapInArrow(search, "query_id long, vec_id long, score long"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, k=5)
