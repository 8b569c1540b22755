"""Packing of token sequences of many lengths into rows of one length, with little padding.

The histogram of lengths is packed instead of the sequences: lengths are placed longest first, each
into the packs that are shortest so far, as counts of equal packing patterns. Sequences then find
their place from their rank among those of the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.llm.texts import slices
from brook.llm.tokens import encode, word_tokenizer_path
from brook.session import new_run_dir
from brook.sources.tables import read_table

PACK_TOKENS = 2048

PIECES = "doc_id long, start long, length int, doc_tokens long, ids_crc32 long, part int, rank long"


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in one pack, longest first) and how many packs follow each."""
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and (fits := [used for used in open_packs if used + length <= size]):
            used = min(fits)
            pattern, packs = open_packs[used].pop()
            taken = min(left, packs)
            if taken < packs:
                open_packs[used].append((pattern, packs - taken))
            if not open_packs[used]:
                del open_packs[used]
            open_packs.setdefault(used + length, []).append(((*pattern, length), taken))
            left -= taken
        # None fits: as the newest pack is then the shortest, it takes this length until it is full.
        each = size // length
        for copies, packs in ((each, left // each), (left % each, 1)):
            if copies and packs:
                open_packs.setdefault(copies * length, []).append(((length,) * copies, packs))
    return [x for _, packs in sorted(open_packs.items()) for x in packs]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each pattern and length in it: the ranks it takes, its first pack and the offset there."""
    rows, taken, pack = [], {}, 0
    for pattern, packs in patterns:
        offset = 0
        for length in dict.fromkeys(pattern):
            copies = pattern.count(length)
            rows.append((length, taken.get(length, 0), copies, pack, offset))
            taken[length] = taken.get(length, 0) + copies * packs
            offset += copies * length
        pack += packs
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "copies", "pack", "offset"), table.T.copy(), strict=True))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = PACK_TOKENS) -> DataFrame:
    """Cut each document's ids into pieces of ``size`` and a rest; rank counts equal lengths within a task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in slices(batches):
            ids, places = encode(batch.column("text"), tokenizer, end_id)
            total = np.diff(places)
            n = -(-total // size)
            row = np.repeat(np.arange(len(n)), n)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * size
            length = np.minimum(size, total[row] - start)
            order = np.argsort(length, kind="stable")
            groups = length[order]
            rank = np.empty(len(row), np.int64)
            rank[order] = np.arange(len(row)) - np.searchsorted(groups, groups) + seen[groups]
            seen += np.bincount(length, minlength=size + 1)
            view, at = memoryview(ids.astype("<u4").tobytes()), places[row] + start
            crc = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length.astype(np.int32)), pa.array(total[row]),
                    pa.array(crc, pa.int64()), pa.array(np.full(len(row), part, np.int32)), pa.array(rank),
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "part", "rank"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = PACK_TOKENS) -> DataFrame:
    """Pack the token ids of every document into sequences of at most ``size`` ids.

    Returns a row per piece of a document: doc_id, start and length (which of its ids), doc_tokens
    (all of them, with the end id), ids_crc32 (checksum of the piece's little-endian 32-bit ids),
    sequence_id and offset (where the piece lies). Offsets of a sequence have no gaps. A null or
    empty text is its end id alone; null and repeated doc_ids are packed like any other; no rows
    give no rows; other columns are ignored.

    The driver handles the histogram (``size`` counts) and the patterns, never the documents.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "packing")
    token_pieces(docs, tokenizer, end_id, size).write.parquet(folder)
    pieces = spark.read.schema(PIECES).parquet(folder)
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = _places(packing_patterns(histogram, size))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (table["length"] << 48) + table["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            k = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            own = rank - table["rank"][k]
            sequence = table["pack"][k] + own // np.maximum(1, table["copies"][k])
            offset = table["offset"][k] + own % np.maximum(1, table["copies"][k]) * length
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            columns = [*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    return (
        pieces.join(bases, ["part", "length"])
        .select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", (F.col("rank") + F.col("base")).alias("rank"))
        .mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer_path(), end_id=1)
