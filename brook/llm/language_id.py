"""Language of texts from unigram piece models, summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary. A word's probability
is the sum over all ways to cut it into pieces, which the forward algorithm gives in one pass; a
text's is the product over its words. The probabilities are learned by expectation-maximisation with
the forward-backward algorithm. Single bytes are pieces too, so every word has a segmentation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.texts import LETTERS_AND_DIGITS, LOWER, Hasher, ragged, slices, utf8, word_spans
from brook.sources.tables import read_table

#: Documents that a language's model is learned from, about; all of them if it has fewer.
TRAINING_DOCUMENTS = 3000
ROUNDS = 4
#: After so many bytes of a word its chances are scaled up, before they get too small for a float.
SCALED_BYTES = 32


def vocabulary_path() -> str:
    """The vocabulary with pieces of many languages, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(2)
def _pieces(path: str) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Hashes of the vocabulary's lower-case pieces and of all single bytes, sorted; which ones a hash may be; their sizes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    found = {model.id_to_piece(i).replace("▁", "").encode() for i in range(model.get_piece_size()) if not model.is_byte(i)}
    found = sorted({x for x in found if len(x) > 1} | {bytes([i]) for i in range(256)})
    ends = np.cumsum([*map(len, found)])
    hashes = np.unique(Hasher(np.frombuffer(b"".join(found), np.uint8)).spans(np.r_[0, ends[:-1]], ends))
    maybe = np.zeros(1 << 20, bool)
    maybe[hashes & np.uint64((1 << 20) - 1)] = True
    return hashes, maybe, sorted({*map(len, found)})


class _Lattice:
    """Sums over all segmentations of words, one place after the other. Values lie in one array for all words."""

    def __init__(self, length: np.ndarray, word: np.ndarray, start: np.ndarray, end: np.ndarray, reach: int):
        self.begin = np.cumsum(length + 1) - length - 1
        self.last, self.length, self.reach = self.begin + length, length, reach
        self.order = np.lexsort((word, end))
        end = end[self.order]
        self.source, self.target = self.begin[word[self.order]] + start[self.order], self.begin[word[self.order]] + end
        self.groups = np.flatnonzero(np.diff(self.target, prepend=-1))  # pieces that end at the same place
        self.cuts = np.searchsorted(end[self.groups], np.arange(1, int(length.max(initial=0)) + 2))

    def chances(self, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each word up to each place, and the logarithm of what it was scaled by."""
        weight = weight[self.order]
        out, logs = np.zeros(int((self.length + 1).sum())), np.zeros(int((self.length + 1).sum()))
        out[self.begin] = 1.0
        bounds = np.append(self.groups, len(self.source))
        for place, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:], strict=True), 1):
            edges = slice(bounds[a], bounds[b])
            out[self.target[self.groups[a:b]]] = np.add.reduceat(out[self.source[edges]] * weight[edges], self.groups[a:b] - bounds[a])
            if place > SCALED_BYTES:
                on = self.begin[self.length >= place] + place
                logs[on] = logs[on - 1]
            if place % SCALED_BYTES == 0:
                # Only the last few places are read again, so they get one scale.
                near = self.begin[self.length > place, None] + np.arange(max(0, place - self.reach + 1), place + 1)
                top = out[near].max(axis=1, keepdims=True, initial=1e-300)
                out[near] /= top
                logs[near] += np.log(top)
        return out, logs


class Words:
    """The different words of some texts, and all places where a piece lies in them."""

    def __init__(self, column: pa.Array, vocabulary: str):
        data, offsets = utf8(pc.utf8_lower(column.cast(pa.large_string())))
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, LETTERS_AND_DIGITS)
        known = pa.array(Hasher(data).spans(starts, ends)).dictionary_encode()
        self.code = known.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.n_docs = len(first) - 1
        example = np.zeros(len(known.dictionary), np.int64)
        example[self.code[::-1]] = np.arange(len(self.code))[::-1]
        self.length = (ends - starts)[example]
        data = data[ragged(starts[example], self.length)]
        word, begin = np.repeat(np.arange(len(example)), self.length), np.cumsum(self.length) - self.length
        place = np.arange(len(data)) - begin[word]
        hashes, maybe, sizes = _pieces(vocabulary)
        hasher, found = Hasher(data), []
        for size in sizes:
            if len(data) < size:
                break
            own = hasher.all_of_length(size)
            fits = np.flatnonzero(maybe[own & np.uint64((1 << 20) - 1)] & (place[: len(own)] + size <= self.length[word[: len(own)]]))
            k = np.minimum(np.searchsorted(hashes, own[fits]), len(hashes) - 1)
            real = hashes[k] == own[fits]
            found.append((word[fits[real]], place[fits[real]], np.full(int(real.sum()), size), k[real]))
        self.word, self.start, size, self.piece = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
        self.end, self.reach = self.start + size, sizes[-1]
        self.forward = _Lattice(self.length, self.word, self.start, self.end, self.reach)

    def log_chances(self, pieces: np.ndarray) -> np.ndarray:
        """Log probability of each word under one language's pieces, over all its segmentations."""
        chances, logs = self.forward.chances(pieces[self.piece])
        return np.log(np.maximum(chances[self.forward.last], 1e-300)) + logs[self.forward.last]

    def expected_counts(self, pieces: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of all words."""
        weight, length = pieces[self.piece], self.length[self.word]
        backward = _Lattice(self.length, self.word, length - self.end, length - self.start, self.reach)
        (before, before_log), (after, after_log) = self.forward.chances(weight), backward.chances(weight)
        start, end, last = self.forward.begin[self.word] + self.start, backward.begin[self.word] + length - self.end, self.forward.last
        often = np.bincount(self.code, minlength=len(self.length)) / np.maximum(before[last], 1e-300)
        scale = np.exp(before_log[start] + after_log[end] - before_log[last][self.word])
        return np.bincount(self.piece, often[self.word] * before[start] * weight * after[end] * scale, minlength=len(pieces))


def language_models(docs: DataFrame, vocabulary: str) -> dict[str, np.ndarray]:
    """Piece probabilities by language, from about TRAINING_DOCUMENTS different texts of each ``lang``.

    Which texts is decided by their hash; copies count once. Rows without lang or text don't count. The
    rates are broadcast: they have a row for each language, far less than the models returned.
    """
    docs = docs.where("lang is not null and text is not null").select("lang", "text")
    rate = docs.groupBy("lang").agg((F.lit(float(TRAINING_DOCUMENTS)) / F.count_distinct(F.xxhash64("text"))).alias("rate"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("rate") * 1_000_003

    def learn(table: pa.Table) -> pa.Table:
        size = len(_pieces(vocabulary)[0])
        words = [Words(part.column("text"), vocabulary) for part in slices(table.combine_chunks().to_batches())]
        pieces = np.full(size, 1.0 / size)
        for _ in range(ROUNDS):
            counts = sum(x.expected_counts(pieces) for x in words) + 0.1
            pieces = counts / counts.sum()
        return pa.table({"lang": table.column("lang")[:1], "pieces": pa.array([pieces.tolist()], pa.list_(pa.float64()))})

    rows = docs.join(F.broadcast(rate), "lang").where(drawn).select("lang", "text").distinct().groupBy("lang").applyInArrow(learn, "lang string, pieces array<double>").collect()
    return {r.lang: np.array(r.pieces) for r in sorted(rows)}  # some 30,000 numbers for each language


def with_language(docs: DataFrame, models: dict[str, np.ndarray], vocabulary: str) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among those known.

    Only ``text`` is used. A null text and one without letters are ``und`` with score 0; equal chances
    go to the first language by name. Repeated rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(["und", *shared.value], object)
        for batch in slices(batches):
            text = batch.column("text")
            words = Words(text, vocabulary)
            logs = np.full((len(names), words.n_docs), -np.inf)
            for k, pieces in enumerate(shared.value.values(), 1):
                logs[k] = np.bincount(words.doc, words.log_chances(pieces)[words.code], minlength=words.n_docs)
            best = logs.argmax(axis=0)
            with np.errstate(invalid="ignore"):
                score = 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0)
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            known = letters & (len(names) > 1)
            columns = [pa.array(names[np.where(known, best, 0)], pa.string()), pa.array(np.where(known, score, 0.0))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    return kept.mapInArrow(predict, kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema)


def _held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each of ``documents``, learned from two thirds of them; the others are held out."""
    docs = read_table(spark, data_dir, "documents")
    models = language_models(docs.where(~_held_out("doc_id")), vocabulary_path())
    found = with_language(docs.select("doc_id", "text", _held_out("doc_id").alias("held_out")), models, vocabulary_path())
    return found.select("doc_id", "held_out", "lang_pred", "score")
