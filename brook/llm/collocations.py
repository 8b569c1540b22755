"""Phrases whose words occur together far more often than their own frequencies suggest.

Every run of one to three words gets a Rabin-Karp fingerprint from prefix polynomials. Only fingerprints
are shuffled, each with its count in a chunk of texts and a pointer to one occurrence. Phrases that share a
fingerprint are told apart: within a chunk by their words, between chunks by a second hash of their bytes.
The frequent ones are then read from the texts at their pointers; no other phrase is ever made a string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.llm.storage import stored
from brook.llm.texts import LOWER, Hasher, Polynomial, mix, ragged, slices, utf8, word_spans
from brook.sources.tables import read_table

#: What parts a text into pieces.
MARKS = b".,;:!?\n\x0b\x0c\r"
#: Bytes of text for each group of fingerprints.
BUCKET_BYTES = 12 << 20

#: Base of the second hash.
_CHECK_BASE = 1_500_450_271

_ENTRY = np.dtype([("print", np.uint64), ("check", np.uint16), ("count", np.uint32), ("doc", np.uint32), ("word", np.uint32)])
_TEXT = np.dtype([("key", np.int64), ("lang_key", np.int64), ("words", np.int64)])
_IS_MARK = np.isin(np.arange(256), [*MARKS])
_IN_WORD = ~_IS_MARK & ~np.isin(np.arange(256), [*b" \t"])


def _packed(entries: np.ndarray) -> bytes:
    """Entries byte by byte: all first bytes, then all second ones, and so on, which compresses well."""
    planes = np.ascontiguousarray(entries.view(np.uint8).reshape(len(entries), -1).T)
    return np.int64(planes.size).tobytes() + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, dtype: np.dtype) -> np.ndarray:
    planes = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    return np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1).T.copy().view(dtype).ravel()


def _word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Numbers that are equal only for words of equal bytes."""
    _, example, code = np.unique(hashes, return_index=True, return_inverse=True)
    length, other = ends - starts, starts[example][code]
    wrong = length != (ends - starts)[example][code]
    alike = np.where(wrong, 0, length)
    differs = data[ragged(starts, alike)] != data[ragged(other, alike)]
    if differs.any():
        wrong[np.repeat(np.arange(len(starts)), alike)[differs]] = True
    code[wrong] = len(example) + np.flatnonzero(wrong)
    return code


def _entries(batch: pa.RecordBatch, max_words: int) -> Iterator[np.ndarray]:
    """First the keys and sizes of the texts. Then count and one place of every phrase, in order of
    fingerprints; phrases of one length at a time."""
    data, offsets = utf8(batch.column("text"))
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, _IN_WORD)
    hashes = Hasher(data).spans(starts, ends)
    code, hasher = _word_codes(data, starts, ends, hashes), Hasher(hashes)
    word_checks = mix(Polynomial(data.astype(np.uint16) + np.uint16(1), _CHECK_BASE).spans(starts, ends))
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    texts = np.empty(len(first) - 1, _TEXT)
    texts["key"], texts["lang_key"], texts["words"] = batch.column("key"), batch.column("lang_key"), np.diff(first)
    yield texts
    lang = mix(batch.column("lang_key").to_numpy().view(np.uint64))[doc]
    # Words that a mark or the end of a text parts from the next one.
    last = np.diff(np.searchsorted(np.flatnonzero(_IS_MARK[data]), starts), append=0) != 0
    last[first[1:][first[1:] > 0] - 1] = True
    at, checks = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    for n in range(1, max_words + 1):
        prints = mix(hasher.spans(at, at + n) + lang[at])
        checks[at] = mix(checks[at] + word_checks[at + n - 1])
        order = np.argsort(prints)
        prints, places = prints[order], at[order]
        new = np.ones(len(order), bool)
        new[1:] = prints[1:] != prints[:-1]
        again = np.flatnonzero(~new)
        for i in range(n):
            new[again] |= code[places[again] + i] != code[places[again - 1] + i]
        begin = np.flatnonzero(new)
        out = np.empty(len(begin), _ENTRY)
        out["print"], out["count"] = prints[begin], np.diff(begin, append=len(order))
        begin = places[begin]
        out["check"] = checks[begin]
        out["doc"], out["word"] = doc[begin], begin - first[doc[begin]]
        yield out
        at = at[~last[at + n - 1]]


def _fingerprints(max_words: int, buckets: int):
    """Entries of every few megabytes of text, in ``buckets`` by fingerprint for each length of phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, *found = _entries(batch, max_words)
            chunk = int(Hasher(mix(texts["key"].view(np.uint64))).spans(np.array([0]), np.array([len(texts)])).view(np.int64)[0])
            # The keys of the chunk's texts travel with the fingerprints, in groups of their own.
            bucket_of, packs = [-1 - chunk % buckets], [_packed(texts)]
            for n, entries in enumerate(found):
                bucket = (entries["print"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                cuts = np.flatnonzero(np.diff(bucket)) + 1
                for part in np.split(entries, cuts) if len(entries) else []:
                    bucket_of.append(n * buckets + (int(part["print"][0] >> np.uint64(32)) * buckets >> 32))
                    packs.append(_packed(part))
            yield pa.RecordBatch.from_arrays([pa.array(bucket_of, pa.int32()), pa.array([chunk] * len(packs), pa.int64()), pa.array(packs, pa.binary())], ["bucket", "chunk", "entries"])

    return run


_FOUND = "chunk long, doc long, key long, lang_key long, word long, words long, count long"


def _frequent(min_count: int, buckets: int):
    """One place of each phrase whose counts add up to ``min_count``, or the keys of a chunk's texts and their words."""
    names = [column.split()[0] for column in _FOUND.split(", ")]

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        chunks, packs = table.column("chunk").to_numpy(), table.column("entries").to_pylist()
        if key[0].as_py() < 0:
            parts = [_unpacked(pack, _TEXT) for pack in packs]
            sizes, texts = [*map(len, parts)], np.concatenate(parts)
            none = pa.nulls(len(texts), pa.int64())
            return pa.table([np.repeat(chunks, sizes), np.concatenate([np.arange(n) for n in sizes]), texts["key"], texts["lang_key"], none, none, texts["words"]], names)
        # In order of chunks, so that most pointers of frequent phrases lead to a few texts.
        order = np.argsort(chunks, kind="stable")
        parts = [_unpacked(packs[i], _ENTRY) for i in order]
        chunk, entries = np.repeat(chunks[order], [*map(len, parts)]), np.concatenate(parts)
        order = np.argsort(entries["print"], kind="stable")
        prints, checks = entries["print"][order], entries["check"][order]
        same = prints[1:] == prints[:-1]
        if (same & (checks[1:] != checks[:-1])).any():
            order = np.lexsort((entries["check"], entries["print"]))
            prints, checks = entries["print"][order], entries["check"][order]
            same = (prints[1:] == prints[:-1]) & (checks[1:] == checks[:-1])
        begin = np.flatnonzero(np.r_[True, ~same])
        total = np.add.reduceat(entries["count"][order].astype(np.int64), begin)
        frequent = total >= min_count
        kept = order[begin[frequent]]
        entries, none = entries[kept], pa.nulls(len(kept), pa.int64())
        words = np.full(len(kept), key[0].as_py() // buckets + 1)
        return pa.table([chunk[kept], entries["doc"].astype(np.int64), none, none, entries["word"].astype(np.int64), words, total[frequent]], names)

    return merge


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases at the given places of each text, in lower case and with one space between words."""
    plain = LOWER.copy()
    plain[9] = 32
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        starts, ends, first = word_spans(plain[data], offsets, _IN_WORD)
        places = batch.column("places")
        row = np.repeat(np.arange(len(places)), places.value_lengths())
        word, words, count = (column.to_numpy() for column in places.flatten().flatten())
        word = word + first[row]
        length = ends[word + words - 1] - starts[word]
        phrases = plain[data[ragged(starts[word], length)]]
        kept = np.ones(len(phrases), bool)
        kept[1:] = (phrases[1:] != 32) | (phrases[:-1] != 32)
        ends = np.r_[0, np.cumsum(kept)][np.r_[0, np.cumsum(length)]]
        strings = pa.LargeStringArray.from_buffers(len(row), pa.py_buffer(ends), pa.py_buffer(phrases[kept]))
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row)), strings.cast(pa.string()), pa.array(count)], ["lang", "phrase", "a"])


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, a`` of each run of up to ``max_words`` words that occurs ``min_count`` times in its
    language, and ``lang, n``, the words of each language.

    ``docs`` has lang and text, without nulls.
    """
    docs = docs.select("lang", "text", F.xxhash64("lang").alias("lang_key"), F.xxhash64("lang", "text", F.octet_length("text")).alias("key"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-n_bytes // BUCKET_BYTES))
    prints = docs.select("text", "key", "lang_key").mapInArrow(_fingerprints(max_words, buckets), "bucket int, chunk long, entries binary")
    found = stored(prints.groupBy("bucket").applyInArrow(_frequent(min_count, buckets), _FOUND), "fingerprints")

    keys = found.where("key is not null")
    sizes = keys.groupBy("lang_key").agg(F.sum("count").alias("n")).join(docs.select("lang", "lang_key").distinct(), "lang_key").select("lang", "n")
    place = F.struct("word", "words", "count")
    places = found.where("key is null").groupBy("chunk", "doc").agg(F.collect_list(place).alias("places"))
    places = places.join(keys.select("chunk", "doc", "key").distinct(), ["chunk", "doc"]).select("key", "places")
    texts = docs.groupBy("key").agg(F.first("lang").alias("lang"), F.first("text").alias("text"))
    written = texts.join(places, "key").select("lang", "text", "places").mapInArrow(_read, "lang string, phrase string, a long")
    return written, sizes


def _joined(words: Column, first: Column, n: Column) -> Column:
    return F.array_join(F.slice(words, first, n), " ")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than by chance.

    ASCII letters are lower-cased. Phrases of 2 to ``max_words`` words lie between punctuation or line ends
    and occur ``min_count`` times (a). A phrase is cut in two where that gives the lowest score
    ``floor(1000000 * a * a / (l * r))``, l and r being the counts of both parts; the earliest of equal
    cuts counts. A phrase inside a longer one that makes up ``share`` per cent of its occurrences is left
    out. Returns lang (null: ``und``), rank (from 1; ties by a, then by the phrase's bytes), phrase, a, l,
    r, n (words of the language) and score.

    Null and empty texts have no words; repeated rows count as often as they occur; no rows give none; other
    columns are ignored. Counts are exact up to 14 digits.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text is not null")
    phrases, sizes = frequent_phrases(docs, max_words, min_count)
    phrases = stored(phrases, "phrases")

    words = F.split("phrase", " ")
    whole = phrases.withColumn("words", words).where(F.size("words") > 1)
    size = F.size("words")
    cuts = whole.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined("words", F.lit(1), F.col("k")).alias("left"), _joined("words", F.col("k") + 1, size).alias("right")
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    # As decimals the products are exact; of bigint values they may not fit.
    exact = cuts.select("*", *[F.col(name).cast("decimal(14,0)").alias(f"{name}_exact") for name in "alr"])
    score = F.expr("cast(1000000 as decimal(7,0)) * a_exact * a_exact div (l_exact * r_exact)").alias("score")
    scored = exact.select("lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut")).groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda i: _joined("words", i, m))))
    covered = whole.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of all ``documents`` that stand out in each language."""
    return collocations(read_table(spark, data_dir, "documents"))
