"""Token ids of a corpus as flat binary files that training jobs map into memory.

Each shard is three little-endian files: ``.ids`` (unsigned 16 or 32-bit ids of all its documents,
one after the other), ``.offsets`` (unsigned 64-bit places of the documents in it, one more than
there are documents) and ``.docs`` (signed 64-bit document ids). ``manifest`` is a Parquet table
with a row per shard in corpus order, whose ``base`` is the number of ids in all shards before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.texts import slices
from brook.llm.tokens import encode, word_tokenizer_path
from brook.session import new_run_dir
from brook.sources.tables import read_table

NULL_ID = -(1 << 63)  # stands for a null doc_id in the files
WIDE_VOCABULARY = 1 << 16


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def _array(files: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file as an array: mapped into memory where the file system is mounted, else read."""
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if files.get_file_info(path).size else np.zeros(0, kind)
    with files.open_input_stream(path) as f:
        return np.frombuffer(f.read(), kind)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, vocabulary: int) -> DataFrame:
    """Encode ``text`` of every row and write the shards in ascending ``doc_id`` order; returns the manifest.

    A null text is empty and so only has its end id; a null doc_id comes first; repeated ids stay
    separate documents next to each other; other columns are ignored. An attempt of a task writes
    files of its own name and only the manifest makes them count, so lost executors and repeated
    attempts do no harm.
    """
    kind = "<u2" if vocabulary <= WIDE_VOCABULARY else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        files.create_dir(root, recursive=True)
        name = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        n_docs = n_ids = 0
        with (
            files.open_output_stream(f"{root}/{name}.ids") as to_ids,
            files.open_output_stream(f"{root}/{name}.offsets") as to_offsets,
            files.open_output_stream(f"{root}/{name}.docs") as to_docs,
        ):
            to_offsets.write(np.zeros(1, "<u8").tobytes())
            for part in slices(batches):
                ids, places = encode(part.column("text"), tokenizer, end_id)
                to_ids.write(ids.astype(kind).tobytes())
                to_offsets.write((places[1:] + n_ids).astype("<u8").tobytes())
                to_docs.write(part.column("doc_id").fill_null(NULL_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_docs, n_ids = n_docs + part.num_rows, n_ids + len(ids)
        yield pa.RecordBatch.from_pydict(
            {"shard": [name], "part": [TaskContext.get().partitionId()], "n_docs": [n_docs], "n_ids": [n_ids], "kind": [kind]},
        )

    spark = docs.sparkSession
    written = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "shard string, part long, n_docs long, n_ids long, kind string")
    )
    shards = sorted(written.collect(), key=lambda r: r.part)  # a few numbers for each file
    bases = np.cumsum([0, *(r.n_ids for r in shards)]).tolist()
    rows = [(r.shard, r.part, r.n_docs, r.n_ids, r.kind, base) for r, base in zip(shards, bases, strict=False)]
    manifest = spark.createDataFrame(rows, "shard string, part long, n_docs long, n_ids long, kind string, base long")
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the shards: doc_id, start (ids of the corpus before it), ids (little-endian unsigned 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, docs = (
                _array(files, f"{root}/{shard['shard']}.{end}", kind) for end, kind in (("ids", shard["kind"]), ("offsets", "<u8"), ("docs", "<i8"))
            )
            offsets, at = offsets.astype(np.int64), 0
            while at < len(docs):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + (1 << 21), side="right")) - 1)
                places = (offsets[at : to + 1] - offsets[at]) * 4
                data = pa.py_buffer(ids[offsets[at] : offsets[to]].astype("<u4").tobytes())
                values = pa.Array.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(places.astype(np.int64).tobytes()), data])
                own = np.array(docs[at:to], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NULL_ID), pa.array(offsets[at:to] + shard["base"]), values.cast(pa.binary())],
                    ["doc_id", "start", "ids"],
                )
                at = to

    manifest = spark.read.parquet(f"{folder}/manifest")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.where("n_docs > 0").repartition(n).mapInArrow(read, "doc_id long, start long, ids binary")


def document_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of ``documents`` and list from them each document's place, length and checksum."""
    folder = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, word_tokenizer_path(), end_id=2, vocabulary=49_408)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
