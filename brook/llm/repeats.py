"""Passages that appear more than once in a corpus, removed byte by byte.

Only passages that can repeat are sorted. The least hash of the short strings inside a passage depends
on nothing but the passage, so equal passages have equal keys: runs of passages with one key are
compared with the runs of the same key alone, and keys that occur once are left out. Within a task the
suffixes of these runs are grouped by deep-shallow sorting: a multikey sort by their first bytes, then
blind tries for the many that have a long prefix in common, which look at no byte between branches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.storage import stored
from brook.llm.texts import Hasher, merged_spans, ragged, slices, utf8
from brook.sources.tables import read_table

PASSAGE_BYTES = 200
#: Length of the strings whose least hash is a passage's key, and most passages in one run.
KEY_BYTES, RUN = 24, 512
#: Runs of one key that a task compares; more are dealt to several tasks, whose rest is then compared by hash.
KEY_RUNS = 20_000
#: Bytes of runs that are sorted together.
BLOCK_BYTES = 3 << 20

SHALLOW = 16


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key, text, first passage (place in the text) and number of passages of every run.

    Last comes how many strings in the run have the key as their hash; only with two can it hold a
    passage twice.
    """
    strings = least = Hasher(data).all_of_length(KEY_BYTES)
    width, done = PASSAGE_BYTES - KEY_BYTES + 1, 1
    while 2 * done <= width:
        least, done = np.minimum(least[:-done], least[done:]), 2 * done
    least = np.minimum(least[: len(least) - (width - done)], least[width - done :])
    n = np.maximum(np.diff(offsets) - PASSAGE_BYTES + 1, 0)
    doc, at = np.repeat(np.arange(len(n)), n), ragged(offsets[:-1], n)
    key = least[at]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    begin = np.flatnonzero(new)
    size = np.diff(np.r_[begin, len(key)])
    parts = -(-size // RUN)
    first = np.repeat(begin, parts) + (np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)) * RUN
    size = np.minimum(RUN, np.repeat(begin + size, parts) - first)
    key, doc, at, span = key[first], doc[first], at[first], size + width - 1
    found = strings[ragged(at, span)] == np.repeat(key, span)
    times = np.add.reduceat(found, np.cumsum(span) - span, dtype=np.int32) if len(span) else span
    return key, doc, at - offsets[doc], size, times


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=2 << 20):
        data, offsets = utf8(batch.column("text"))
        if len(data) < PASSAGE_BYTES:
            continue
        key, doc, *numbers = _runs(data, offsets)
        columns = [pa.array(key.view(np.int64)), batch.column("row").take(pa.array(doc)), *(pa.array(x.astype(np.int32)) for x in numbers)]
        yield pa.RecordBatch.from_arrays(columns, ["key", "row", "first", "size", "times"])


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, depth: int = PASSAGE_BYTES) -> np.ndarray:
    """Which of the suffixes share their first ``depth`` bytes with another one."""
    repeated = np.zeros(len(starts), bool)
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    word = np.zeros(len(data) + 1, np.uint64)
    for i in range(8):
        word = (word << np.uint64(8)) | padded[i : i + len(word)]

    def split(left: np.ndarray, group: np.ndarray, by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by group and value; members of new groups of two or more, and their groups."""
        order = np.lexsort((by, group)) if group.any() else np.argsort(by, kind="stable")
        left, group, by = left[order], group[order], by[order]
        new = np.ones(len(left), bool)
        new[1:] = (group[1:] != group[:-1]) | (by[1:] != by[:-1])
        alone = new & np.r_[new[1:], True]
        return left[~alone], (np.cumsum(new) - 1)[~alone]

    left, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in range(0, SHALLOW, 8):
        left, group = split(left, group, word[starts[left] + at])
    del word, padded

    compare = Hasher(data).alike
    while len(left):
        # The first suffix of a group is a path of its trie; the others branch off where they first differ.
        heads = np.r_[True, group[1:] != group[:-1]]
        place, head = starts[left], starts[left[np.flatnonzero(heads)[np.cumsum(heads) - 1]]]
        same = compare(place, head, depth)
        equal = np.bincount((np.cumsum(heads) - 1)[same])[np.cumsum(heads) - 1] > 1
        repeated[left[same & equal]] = True
        rest = np.flatnonzero(~same)
        if not len(rest):
            break
        low, high = np.full(len(rest), SHALLOW), np.full(len(rest), depth)
        place, head = place[rest], head[rest]
        while (high - low > 1).any():
            middle = (low + high) // 2
            good = compare(place, head, middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle)
        left, group = split(left[rest], group[rest] + 1, low * 256 + data[place + low])
    return repeated


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs in order of their keys, cut between keys."""
    held, size = [], 0
    for batch in slices(batches, "passages", BLOCK_BYTES // 4):
        held.append(batch)
        size += batch.column("passages").nbytes
        if size >= BLOCK_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
                size = sum(x.column("passages").nbytes for x in held)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


SPANS = "row long, start long, end long, hash long"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated passages; of keys dealt to several tasks also each different passage with its hash."""
    for table in _blocks(batches):
        data, offsets = utf8(table.column("passages").combine_chunks())
        n = np.diff(offsets) - PASSAGE_BYTES + 1
        run, starts = np.repeat(np.arange(len(n)), n), ragged(offsets[:-1], n)
        again = repeated_suffixes(data, starts)
        row, first = table.column("row").to_numpy(), table.column("first").to_numpy().astype(np.int64)
        low, high = merged_spans(starts[again] + run[again] * PASSAGE_BYTES, starts[again] + (run[again] + 1) * PASSAGE_BYTES)  # runs stay apart
        own = np.searchsorted(offsets[:-1] + np.arange(len(n)) * PASSAGE_BYTES, low, side="right") - 1
        shift = first[own] - offsets[own] - own * PASSAGE_BYTES
        yield pa.RecordBatch.from_arrays([pa.array(row[own]), pa.array(low + shift), pa.array(high + shift), pa.nulls(len(own), pa.int64())], ["row", "start", "end", "hash"])
        rest = np.flatnonzero(table.column("tasks").to_numpy()[run] > 1)
        if len(rest):
            # One of each passage: copies in other tasks, even single ones, have to find it.
            hashes, one = np.unique(Hasher(data).spans(starts[rest], starts[rest] + PASSAGE_BYTES).view(np.int64), return_index=True)
            rest = rest[one]
            start = starts[rest] - offsets[run[rest]] + first[run[rest]]
            yield pa.RecordBatch.from_arrays([pa.array(row[run[rest]]), pa.array(start), pa.array(start + PASSAGE_BYTES), pa.array(hashes)], ["row", "start", "end", "hash"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each text's runs."""
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        runs = batch.column("runs")
        doc = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
        key, first, size, tasks, task = (runs.flatten().field(i) for i in range(5))
        begin, length = offsets[doc] + first.to_numpy(), size.to_numpy().astype(np.int64) + PASSAGE_BYTES - 1
        for at in range(0, len(doc), 8192):
            part = slice(at, at + 8192)
            places = pa.py_buffer(np.r_[0, np.cumsum(length[part])].astype(np.int32).tobytes())
            passages = pa.Array.from_buffers(pa.binary(), len(doc[part]), [None, places, pa.py_buffer(data[ragged(begin[part], length[part])].tobytes())])
            columns = [key[part], task[part], tasks[part], batch.column("row").take(pa.array(doc[part])), first[part], passages]
            yield pa.RecordBatch.from_arrays(columns, ["key", "task", "tasks", "row", "first", "passages"])


def remove_repeats(docs: DataFrame, key_runs: int = KEY_RUNS) -> DataFrame:
    """Remove every byte of ``text`` that lies in a string of 200 bytes which also starts anywhere else.

    Texts are UTF-8 bytes; "anywhere else" includes the same text, so all copies of a passage go, and
    overlapping ones count. Returns doc_id, n_bytes, spans (start and end of each removed run, in bytes)
    and kept (the remaining bytes). Null texts are empty; repeated rows are copies of each other and lose
    all passages; null doc_ids are fine; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    runs = stored(docs.select("row", "text").mapInArrow(_find_runs, "key long, row long, first int, size int, times int"), "runs")
    often = runs.groupBy("key").agg(F.ceil(F.count("*") / key_runs).cast("int").alias("tasks"), F.sum("times").alias("n")).where("n > 1").drop("n")
    task = F.pmod(F.xxhash64("row", "first"), F.col("tasks")).cast("int").alias("task")
    of_row = runs.join(often, "key").groupBy("row").agg(F.collect_list(F.struct("key", "first", "size", "tasks", task)).alias("runs"))

    placed = docs.repartition("row")
    passages = placed.join(of_row, "row").mapInArrow(_cut_out, "key long, task int, tasks int, row long, first int, passages binary")
    found = stored(passages.repartition("key", "task").sortWithinPartitions("key", "task").mapInArrow(_compare, SPANS), "repeats")
    open_ones = found.where("hash is not null")
    across = open_ones.join(open_ones.groupBy("hash").count().where("count > 1"), "hash").select("row", "start", "end")
    spans = found.where("hash is null").select("row", "start", "end").unionByName(across)
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            cuts, kept = [], []
            for i, own in enumerate(batch.column("spans")):
                body = data[offsets[i] : offsets[i + 1]]
                low, high = (own.values.field(k).to_numpy() if own.is_valid else np.zeros(0, np.int64) for k in (0, 1))
                low, high = merged_spans(low, high)
                stay = np.ones(len(body), bool)
                stay[ragged(low, high - low)] = False
                cuts.append([{"start": a, "end": b} for a, b in zip(low.tolist(), high.tolist(), strict=True)])
                kept.append(body[stay].tobytes())
            spans = pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), spans, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return placed.join(spans, "row", "left").mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without its repeated passages."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
