"""Which documents are fit for training, learned from heuristic labellers that overlap and err.

Expectation-maximisation over the votes of all documents estimates how often each labeller fires on
fit and on unfit documents, and from that how likely each combination of votes is to mean an unfit
one. These posterior labels, and the known label where a document has one, train a linear scorer over
hashed features, which then judges every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.storage import keeping_columns
from brook.llm.texts import LETTERS_AND_DIGITS, LOWER, Hasher, mix, slices, utf8, word_spans
from brook.sources.tables import read_table

#: Documents that the scorer is trained on, about: with a known label, and without. The votes of all
#: documents count for the labels of the latter.
KNOWN_DOCUMENTS, OTHER_DOCUMENTS = 9000, 3000
#: Training documents that a feature must occur in.
LEAST_DOCUMENTS = 4
#: Features are hashed to 2 ** BUCKET_BITS weights, so many that long texts seldom hit one by chance.
BUCKET_BITS = 31
PENALTY, STEPS = 1e-4, 150
#: Chance of being unfit from which a document is rejected.
REJECTED = 0.25

#: Insults that no text to learn from should have.
INSULTS = (
    "bastard", "clown", "creep", "cretin", "disgusting", "dumb", "fool", "idiot", "imbecile", "jerk", "loser",
    "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless",
)

_CODES = np.arange(256)
#: Shares of bytes: capitals, exclamation marks, and marks that prose seldom has.
BYTE_SHARES = {
    "capitals": (_CODES >= 65) & (_CODES <= 90),
    "exclamations": _CODES == ord("!"),
    "marks": np.isin(_CODES, list(b"#$%&*+<=>@\\^_`{|}~")),
}


@dataclass
class Signals:
    """What labellers and features are made from: words, the text of each, and shares for each text."""

    words: np.ndarray
    doc: np.ndarray
    shares: dict[str, np.ndarray]


def _signals(column: pa.Array) -> Signals:
    data, offsets = utf8(column)
    size = np.maximum(np.diff(offsets), 1)
    shares = {}
    for name, counted in BYTE_SHARES.items():
        before = np.r_[0, np.cumsum(counted[data])]
        shares[name] = (before[offsets[1:]] - before[offsets[:-1]]) / size
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, LETTERS_AND_DIGITS)
    words = Hasher(data).spans(starts, ends)
    n = np.diff(first)
    doc = np.repeat(np.arange(len(n)), n)
    again = np.zeros(len(words), bool)
    for back in (1, 2):
        again[back:] |= (words[back:] == words[:-back]) & (doc[back:] == doc[:-back])
    shares["repeats"] = np.bincount(doc[again], minlength=len(n)) / np.maximum(n, 1)
    letters = np.bincount(doc, ends - starts, minlength=len(n))
    shares["between words"] = 1 - letters / size
    text = "\n".join(INSULTS).encode()
    insults, insult_offsets = utf8(pa.array([text]))
    insults = Hasher(insults).spans(*word_spans(insults, insult_offsets, LETTERS_AND_DIGITS)[:2])
    shares["insults"] = np.bincount(doc[np.isin(words, insults)], minlength=len(n)).astype(float)
    return Signals(words, doc, shares)


#: A labeller fires when its signal is above the limit. They overlap: shouting raises three of them.
LABELLERS = (
    ("capitals", 0.2), ("exclamations", 0.03), ("marks", 0.03), ("between words", 0.3), ("repeats", 0.15),
    ("repeats", 0.4), ("insults", 0), ("insults", 1),
)


def _votes(signals: Signals) -> np.ndarray:
    """All votes on a text as the bits of one number."""
    return sum((signals.shares[name] > limit).astype(np.int64) << k for k, (name, limit) in enumerate(LABELLERS))


def _features(signals: Signals, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and of the levels of its signals, and the text of each bucket."""
    levels = [mix(np.minimum(20 * x, 20).astype(np.uint64) + np.uint64(1000 * k)) for k, x in enumerate(signals.shares.values())]
    buckets = np.concatenate([signals.words, *levels]) & np.uint64((1 << BUCKET_BITS) - 1)
    return buckets.astype(np.int64), np.concatenate([signals.doc, *[np.arange(n_docs)] * len(levels)])


def _distinct(buckets: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket once for each text, in order of the texts."""
    found = np.unique((doc << BUCKET_BITS) + buckets)
    return found & ((1 << BUCKET_BITS) - 1), found >> BUCKET_BITS


def unfit_chances(counts: dict[tuple[int, int | None], int], rounds: int = 100) -> dict[int, float]:
    """Chance that a document with given votes is unfit, by expectation-maximisation.

    ``counts`` has the number of documents for each pair of votes and known label (1: unfit, None:
    unknown). Known labels stay as they are while the labellers' accuracies are estimated.
    """
    if not counts:
        return {}
    votes, known = np.array([k[0] for k in counts]), np.array([-1 if k[1] is None else k[1] for k in counts])
    n = np.array([*counts.values()], float)
    fired = (votes[:, None] >> np.arange(len(LABELLERS))) & 1
    unfit = np.where(votes > 0, 0.9, 0.05)
    for _ in range(rounds):
        unfit = np.where(known >= 0, known, unfit)
        odds = 0.0
        for sign, share in ((1, unfit * n), (-1, (1 - unfit) * n)):
            rate = (share @ fired + 0.5) / (share.sum() + 1)
            odds = odds + sign * (np.log(share.sum() + 0.5) + fired @ np.log(rate) + (1 - fired) @ np.log(1 - rate))
        unfit = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return dict(zip(votes.tolist(), unfit.tolist(), strict=True))


def train_scorer(buckets: np.ndarray, doc: np.ndarray, unfit: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression that leaves most weights zero: buckets with a weight, the weights, the bias.

    Each document counts as often as ``copies`` says.
    """
    used, place = np.unique(buckets, return_inverse=True)
    often, n = np.bincount(place, copies[doc], minlength=len(used)), max(1, copies.sum())
    used, often = used[often >= LEAST_DOCUMENTS], often[often >= LEAST_DOCUMENTS]
    common = np.isin(buckets, used)
    column, doc = np.searchsorted(used, buckets[common]), doc[common]
    weights, ahead, bias, momentum = np.zeros(len(used)), np.zeros(len(used)), 0.0, 1.0
    step = 4 / (1 + often / n * 60)  # features of most texts move less
    for _ in range(STEPS):
        raw = np.bincount(doc, ahead[column], minlength=len(unfit)) + bias
        error = (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - unfit) * copies / n
        new = ahead - step * np.bincount(column, error[doc], minlength=len(used))
        new = np.sign(new) * np.maximum(np.abs(new) - step * PENALTY, 0)
        momentum, old = (1 + np.sqrt(1 + 4 * momentum**2)) / 2, momentum
        ahead, weights = new + (old - 1) / momentum * (new - weights), new
        bias -= error.sum()
    kept = weights != 0
    return used[kept], weights[kept], float(bias)


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``unfit``, the chance that a text is junk or toxic, and ``kept``, whether that is under REJECTED.

    ``labels`` (doc_id, quality, toxic) has what people said of some documents: unfit is a quality of 0
    or toxic of 1; rows with nulls and labels of unknown documents don't count, of repeated ones the
    worst does. It may be empty. A null or empty text has no words and is judged by that. Repeated rows
    and other columns stay as they are.
    """
    spark = docs.sparkSession

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_votes(_signals(batch.column("text"))))], ["doc_id", "votes"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.groupBy("doc_id").agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("known"))
    groups = ids.mapInArrow(vote, "doc_id long, votes long").join(known, "doc_id", "left").groupBy("votes", "known").count().collect()
    chances = unfit_chances({(r.votes, r.known): r["count"] for r in groups})  # at most three for each combination of votes
    n_known = sum(r["count"] for r in groups if r.known is not None)
    rates = KNOWN_DOCUMENTS / max(1, n_known), OTHER_DOCUMENTS / max(1, sum(r["count"] for r in groups) - n_known)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            signals = _signals(batch.column("text"))
            buckets, doc = _distinct(*_features(signals, batch.num_rows))
            places = pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32))
            columns = [batch.column("known"), batch.column("copies"), pa.array(_votes(signals)), pa.ListArray.from_arrays(places, pa.array(buckets.astype(np.int32)))]
            yield pa.RecordBatch.from_arrays(columns, ["known", "copies", "votes", "buckets"])

    # Rows equal in id and text are drawn together, so they are one that counts as often as single draws would give.
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    rate = F.when(F.col("known").isNull(), min(1.0, rates[1])).otherwise(min(1.0, rates[0]))
    maybe = ids.where(place < max(rates)).join(known, "doc_id", "left")
    drawn = maybe.where(place < rate).groupBy("doc_id", "known", "text").count()
    drawn = drawn.select("known", F.greatest(F.lit(1.0), F.col("count") * rate).alias("copies"), "text")
    sample = drawn.mapInArrow(describe, "known int, copies double, votes long, buckets array<int>").toArrow()
    buckets = sample.column("buckets").combine_chunks()
    doc = np.repeat(np.arange(len(buckets)), buckets.value_lengths().to_numpy(zero_copy_only=False))
    labels = zip(*(sample.column(c).to_pylist() for c in ("known", "votes")), strict=True)
    unfit = np.array([chances[v] if known is None else known for known, v in labels], float)
    model = spark.sparkContext.broadcast(train_scorer(buckets.flatten().to_numpy(zero_copy_only=False), doc, unfit, sample.column("copies").to_numpy()))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, weights, bias = model.value
        for batch in slices(batches):
            buckets, doc = _features(_signals(batch.column("text")), batch.num_rows)
            weighted = np.isin(buckets, used)
            buckets, doc = _distinct(buckets[weighted], doc[weighted])
            raw = np.bincount(doc, weights[np.searchsorted(used, buckets)], minlength=batch.num_rows) + bias
            chance = 1 / (1 + np.exp(-np.clip(raw, -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance), pa.array(chance < REJECTED)], [*batch.schema.names, "unfit", "kept"])

    rest = docs.drop("unfit", "kept")
    return rest.mapInArrow(judge, rest.withColumns({"unfit": F.lit(0.0), "kept": F.lit(True)}).schema)


def fit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are fit for training, with their columns as they are."""
    return keeping_columns(lambda own: with_quality(own, labels).where("kept"), docs, "unfit", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each of ``documents`` is fit for training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality(docs, read_table(spark, data_dir, "labels")).select("doc_id", "unfit", "kept")
