"""Benchmark passages in training texts, found with suffix arrays of the training texts.

Each task keeps a suffix array, in words, of the texts it holds: suffixes are sorted by their next
``WINDOW`` words. Every benchmark suffix is then looked up by binary search, which gives all places
where at least that many of its words appear verbatim; places in a row are one longer match.
Suffixes that begin with a word pair that no benchmark suffix begins with can't be found by any
search and are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.storage import keeping_columns
from brook.llm.texts import LETTERS_AND_DIGITS, LOWER, Hasher, merged_spans, mix, slices, utf8, word_spans
from brook.sources.tables import read_table

WINDOW = 10
#: Bytes of benchmark text that are searched for in one pass, and so the bound of what is broadcast.
BLOCK_BYTES = 8 << 20

MATCHES = "array<struct<item: string, start: int, item_start: int, words: int>>"


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, with WINDOW zeros after each text, and the n + 1 offsets of the texts."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, LETTERS_AND_DIGITS)
    words = Hasher(data).spans(starts, ends) | np.uint64(1)
    return np.insert(words, np.repeat(first[1:], WINDOW), 0), first + WINDOW * np.arange(len(first))


def _suffixes(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The next WINDOW words from each place as one string of bytes that sorts and compares like them."""
    rows = np.ascontiguousarray(words[at[:, None] + np.arange(WINDOW)].astype(">u8"))
    return rows.view(f"S{8 * WINDOW}").ravel()


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:])


class Benchmark:
    """All suffixes of a block of benchmark items that have WINDOW words, and the items that are shorter."""

    def __init__(self, ids: list[str], texts: list[str]):
        words, first = _words(pa.array(texts, pa.string()))
        n = np.diff(first) - WINDOW
        n_windows = np.where(n > 0, np.maximum(n - WINDOW + 1, 1), 0)
        self.ids, self.item = np.array(ids, object), np.repeat(np.arange(len(n)), n_windows)
        self.start = np.arange(len(self.item)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        self.length = np.minimum(n[self.item], WINDOW)
        at = first[self.item] + self.start
        self.low = _suffixes(words, at)
        high = np.ascontiguousarray(self.low).view(">u8").reshape(-1, WINDOW).copy()
        high[np.arange(WINDOW) >= self.length[:, None]] = 2**64 - 1
        self.high = high.view(f"S{8 * WINDOW}").ravel()
        single = self.length == 1
        self.heads = np.unique(np.r_[words[at[single]], _pairs(words)[at[~single]]]) if len(at) else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.heads & np.uint64(0xFFFF)] = True
        self.any_single = bool(single.any())

    def _begins(self, keys: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.maybe[keys & np.uint64(0xFFFF)])
        k = np.minimum(np.searchsorted(self.heads, keys[at]), len(self.heads) - 1)
        return at[self.heads[k] == keys[at]]

    def search(self, words: np.ndarray) -> np.ndarray:
        """Maximal matches as columns: item, place in ``words``, place in the item, number of words."""
        if not len(self.heads) or len(words) < 2:
            return np.zeros((4, 0), np.int64)
        at = self._begins(_pairs(words))
        if self.any_single:
            at = np.union1d(at, self._begins(words))
        at = at[at + WINDOW <= len(words)]
        keys = _suffixes(words, at)
        order = np.argsort(keys, kind="stable")
        keys, suffix_array = keys[order], at[order]
        low, high = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, side="right")
        n = high - low
        hit = np.repeat(np.arange(len(n)), n)
        place = suffix_array[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(len(hit))]
        item, start, length = self.item[hit], self.start[hit], self.length[hit]
        order = np.lexsort((start, place - start, item))
        item, start, length, place = item[order], start[order], length[order], place[order]
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (place[1:] - start[1:] != place[:-1] - start[:-1]) | (start[1:] != start[:-1] + 1)
        last = np.r_[np.flatnonzero(new)[1:] - 1, len(item) - 1] if len(item) else np.zeros(0, np.int64)
        return np.stack([item[new], place[new], start[new], start[last] - start[new] + length[last]])


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if ids and size + len(row[1]) > BLOCK_BYTES:
            yield Benchmark(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row[0] or "")
        texts.append(row[1])
        size += len(row[1])
    yield Benchmark(ids, texts)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``matches``: every longest verbatim match of 10 words or more with a benchmark item.

    A match tells the item, the first word of it in the text and in the item, and its number of words.
    Words are runs of ASCII letters, digits and other non-ASCII characters, A-Z lower-cased. An item of
    under 10 words matches as a whole; one without words, or null, never. A null text has no words. Other
    columns and repeated rows stay as they are, but columns of these two names are replaced; a null item_id counts as empty. The benchmark may have
    any size: it is taken in blocks of ``BLOCK_BYTES``, each in one more pass over the texts.
    """
    out = docs.drop("n_words", "matches").withColumns({"n_words": F.lit(0).cast("long"), "matches": F.array().cast(MATCHES)})
    fields = pa.struct([("item", pa.string()), ("start", pa.int32()), ("item_start", pa.int32()), ("words", pa.int32())])
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                words, first = _words(batch.column("text"))
                item, place, start, length = shared.value.search(words)
                doc = np.searchsorted(first, place, side="right") - 1
                order = np.argsort(doc, kind="stable")
                columns = [pa.array(shared.value.ids[item[order]], pa.string())]
                columns += [pa.array(x[order].astype(np.int32)) for x in (place - first[doc], start, length)]
                new = pa.StructArray.from_arrays(columns, fields=list(fields))
                ends = np.searchsorted(doc[order], np.arange(batch.num_rows + 1)).astype(np.int32)
                new = pa.ListArray.from_arrays(pa.array(ends), new)
                old = batch.column("matches")
                if len(old.flatten()):
                    new = pa.array([a + b for a, b in zip(old.to_pylist(), new.to_pylist(), strict=True)], pa.list_(fields))
                n_words = pa.array(np.diff(first) - WINDOW)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], n_words, new], batch.schema.names)

        out = out.mapInArrow(search, out.schema)
    return out


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents in which no benchmark item is found, with their columns as they are."""
    return keeping_columns(lambda own: benchmark_matches(own, benchmark).where(F.size("matches") == 0), docs, "n_words", "matches")


def _hit_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = batch.column("matches")
        one = matches.flatten()
        doc = np.repeat(np.arange(len(matches)), matches.value_lengths().to_numpy(zero_copy_only=False))
        start, words = (one.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("start", "words"))
        start = start + (doc << 32)
        starts, ends = merged_spans(start, start + words)
        n_hit = np.bincount(starts >> 32, ends - starts, minlength=len(matches)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n_hit), batch.column("items")], ["doc_id", "n_words", "n_hit", "items"])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each of ``documents`` lie in passages of ``benchmark``, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item"))
    hits = found.select("doc_id", "n_words", "matches", items.alias("items")).mapInArrow(_hit_words, "doc_id long, n_words long, n_hit long, items array<string>")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
