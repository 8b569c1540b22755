"""Near-duplicate documents: SuperMinHash signatures, banding, verification on whole sets, components.

A document's set holds its distinct runs of five words. SuperMinHash draws for each element a random
permutation of the signature's registers; the i-th register of the permutation gets the value i plus
a random fraction, and each register keeps its least value. Ranks of one element are correlated, so
estimates vary less than with independent hashes, and an element can stop as soon as its next value
could not be a minimum anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.components import components
from brook.llm.storage import stored
from brook.llm.texts import LOWER, NOT_WHITE_SPACE, Hasher, mix, ragged, slices, utf8, word_spans
from brook.sources.tables import read_table

SHINGLE_WORDS = 5
#: Two sets that are 85 % alike share a band with a probability of 0.99999.
BANDS, ROWS = 24, 6
#: Shingles that one verification task compares at once; larger families are split into tiles.
TILE_SHINGLES = 1 << 21

_EMPTY = np.uint64(1 << 63)


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (as 64-bit hashes) of all texts and the text of each, in order of the texts."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NOT_WHITE_SPACE)
    runs = Hasher(Hasher(data).spans(starts, ends))
    n = np.diff(first)
    n_shingles = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    at = ragged(first[:-1], n_shingles)
    doc = np.repeat(np.arange(len(n)), n_shingles)
    found = runs.spans(at, np.minimum(at + words, first[doc + 1]))
    _, kept = np.unique(mix(found + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    kept.sort()
    return found[kept], doc[kept]


def super_min_hash(elements: np.ndarray, doc: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """Signatures (n_docs x size) of the sets whose distinct elements are given in order of ``doc``.

    All elements take their first rank together, then their second, and so on; a set drops out when
    every register has a value below the next rank. A set without elements keeps empty registers.
    """
    registers = np.full(n_docs * size, _EMPTY)
    order = slots = None
    for rank in range(size):
        draw = mix(elements + np.uint64((rank * 0xD1342543DE82EF95 + 1) & (2**64 - 1)))
        pick = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - rank) >> np.uint64(32)).astype(np.int64)
        if rank == 0:
            target, first = pick, pick
        else:
            if order is None:
                order = np.tile(np.arange(size, dtype=np.uint8), (len(elements), 1))
                order[slots, 0], order[slots, first] = first, 0
            target = order[slots, pick].astype(np.int64)
            order[slots, pick] = order[slots, rank]
        np.minimum.at(registers, doc * size + target, (draw >> np.uint64(32)) + np.uint64(rank << 32))
        open_docs = registers.reshape(n_docs, size).max(axis=1) >= np.uint64((rank + 1) << 32)
        going = open_docs[doc]
        if not going.any():
            break
        elements, doc = elements[going], doc[going]
        if rank == 0:
            first, slots = first[going], np.arange(len(elements))
        else:
            slots = slots[going]
            if len(slots) < len(order) // 2:
                order, slots = order[slots], np.arange(len(slots))
    return registers.reshape(n_docs, size)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=2 << 20):
        found, doc = shingle_sets(batch.column("text"))
        n = np.bincount(doc, minlength=batch.num_rows)
        first = np.r_[0, np.cumsum(n)]
        whole = [np.diff(np.r_[np.uint64(0), np.cumsum(mix(found ^ np.uint64(salt)))][first]).view(np.int64) for salt in (1, 2)]
        registers = super_min_hash(found, doc, batch.num_rows, BANDS * ROWS).reshape(-1, BANDS, ROWS)
        bands = np.zeros(registers.shape[:2], np.uint64)
        for row in range(ROWS):
            bands = mix(bands * np.uint64(31) + registers[:, :, row])
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        places = pa.array(np.arange(0, BANDS * (len(n) + 1), BANDS, dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n), *map(pa.array, whole), pa.ListArray.from_arrays(places, pa.array(bands.ravel()))],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _verified(percent: int):
    """Links of one family (or two tiles of it) that hold on the whole sets, as a star per component."""

    def verify(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        by_id = np.argsort(ids, kind="stable")
        ids = ids[by_id]
        found, doc = shingle_sets(table.column("text").combine_chunks().take(pa.array(by_id)))
        code = pa.array(found).dictionary_encode().indices.to_numpy(zero_copy_only=False)
        holders = doc[np.argsort(code, kind="stable")]
        held = np.bincount(code)
        start = np.cumsum(held) - held
        n = np.bincount(doc, minlength=len(ids))
        first = np.r_[0, np.cumsum(n)]
        root = np.arange(len(ids))
        for i in range(len(ids)):
            own = code[first[i] : first[i + 1]]
            common = np.bincount(holders[ragged(start[own], held[own])], minlength=len(ids))
            joined = root[(100 * common >= percent * (n[i] + n - common)) & (n > 0)]
            if len(joined) and (joined != root[i]).any():
                joined = np.unique(joined)
                root[np.isin(root, joined)] = joined[0]
            if not root.any():
                break
        return pa.table({"a": ids[root != np.arange(len(ids))], "b": ids[root[root != np.arange(len(ids))]]})

    return verify


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word runs have ``percent`` of their union in common, links chained.

    Words are separated by ASCII white space, A-Z lower-cased. Returns doc_id, n_shingles (size of the
    set), component_id (least doc_id of the group, its own if alone) and kept (it is that document). A
    text of under five words is one run; without words, or with a null text, a document has no links.
    Repeated doc_ids are in one group if any of their rows is; a null doc_id links nothing, has no
    component and is kept. No rows give no rows; other columns are ignored.

    Equal sets are joined by their hash. Of the rest, documents that share a band form families, found
    as components; a family's texts are then compared exactly, so no link between different texts is
    lost and no pairs are listed. A family beyond ``TILE_SHINGLES`` is compared in pairs of tiles.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    linked = sets.where("n_shingles > 0 and doc_id is not null")
    key = ["set_a", "set_b", "n_shingles"]
    heads = stored(linked.groupBy(*key).agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("head"), F.count("*").alias("copies")), "sets")
    copies = linked.join(heads.where("copies > 1").select(*key, "head"), key).select("doc_id", "head")

    in_bands = heads.select("head", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.min("head").alias("least"), F.count("*").alias("n")).where("n > 1")
    family = components(in_bands.join(shared, "band").select("head", "least"))
    members = family.unionByName(family.select(F.col("component").alias("node"), "component").distinct())
    members = stored(members.join(heads.select(F.col("head").alias("node"), "n_shingles"), "node"), "families")
    tiles = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("tiles"))
    own, other = F.pmod(F.xxhash64("doc_id"), "tiles"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    # Written, so that Spark knows how few they are before it decides whether all texts must move to them.
    placed = stored(members.join(tiles, "component").select(F.col("node").alias("doc_id"), "component", "tiles"), "members")
    texts = (
        docs.join(placed, "doc_id")
        .select("doc_id", "text", "component", own.cast("int").alias("own"), other)
        .select("doc_id", "text", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )
    links = texts.groupBy("component", "x", "y").applyInArrow(_verified(percent), "a long, b long")
    groups = components(links.unionByName(copies.toDF("a", "b")))
    component = F.coalesce("component", "doc_id")
    return sets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
