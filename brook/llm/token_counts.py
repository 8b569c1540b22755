"""How many tokens a byte-pair tokenizer makes of a text, without making them.

A word starts as a list of characters. A heap holds the adjacent pairs whose union is a piece of the
vocabulary; the best one is merged again and again, which links its neighbours and may offer new pairs.
Each merge leaves one symbol less, so a count of merges is enough and no id is ever looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from brook.sources.tables import read_table

#: What stands for a space in pieces, the most words whose counts a process remembers, and their greatest length.
SPACE, KNOWN_WORDS, KNOWN_LENGTH = "▁", 1 << 19, 64


def piece_model_path() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _WordCounts(dict):
    """Tokens of each word met so far, where a word is ``SPACE`` marks followed by other characters."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        #: A lower rank is merged first; equal ranks from left to right.
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        if model.normalize("A  ﬁ") != f"{SPACE}A{SPACE}{SPACE}ﬁ" or any(SPACE in piece.lstrip(SPACE) for piece in self.ranks):
            raise ValueError(f"{path} changes texts first, or has pieces that reach over the start of a word")

    def __missing__(self, word: str) -> int:
        n = self.count(word)
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = n
        return n

    def count(self, word: str) -> int:
        ranks, symbols = self.ranks, list(word)
        # A character outside the vocabulary becomes its bytes, and no pair with it is a piece.
        n = sum(1 if symbol in ranks else len(symbol.encode()) for symbol in symbols)
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        pairs = [(ranks[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in ranks]
        heapify(pairs)
        while pairs:
            _, left, merged = heappop(pairs)
            right = after[left]
            # Either symbol may have been merged with another one since the pair was offered.
            if right == end or not symbols[left] or symbols[left] + symbols[right] != merged:
                continue
            symbols[left], symbols[right] = merged, ""
            n -= 1
            follower = after[left] = after[right]
            if follower < end:
                before[follower] = left
                pair = merged + symbols[follower]
                if pair in ranks:
                    heappush(pairs, (ranks[pair], left, pair))
            if before[left] >= 0:
                pair = symbols[before[left]] + merged
                if pair in ranks:
                    heappush(pairs, (ranks[pair], before[left], pair))
        return n

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            return sum(map(self.__getitem__, map(SPACE.__add__, words)))
        # Spaces in a row belong to the word after them, or are a word of their own at the end.
        n, spaces = 0, 0
        for word in words:
            spaces += 1
            if word:
                n += self[SPACE * spaces + word]
                spaces = 0
        return n + (self[SPACE * spaces] if spaces else 0)


@lru_cache(2)
def _word_counts(path: str) -> _WordCounts:
    return _WordCounts(path)


def token_counts(docs: DataFrame, model_path: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each text.

    Counts equal those of the sentencepiece library for a BPE model that leaves texts as they are, without
    begin or end tokens; names of special tokens in a text are ordinary text. A null or empty text has 0
    bytes and tokens. Each row gives one row, also when it is repeated or its doc_id is null; no rows give
    none; other columns are ignored. Time grows with n log n for a word of n characters.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _word_counts(model_path)
        for batch in batches:
            texts = batch.column("text")
            n_tokens = pa.array([counts.of_text(text.as_py()) for text in texts], pa.int64())
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, n_tokens, pc.greater(n_tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all ``documents``, and which ones exceed a context of 4,096 tokens."""
    return token_counts(read_table(spark, data_dir, "documents"), piece_model_path(), limit=4096)
