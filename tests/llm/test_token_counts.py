"""Token counts equal the lengths of the library's own encodings."""

from __future__ import annotations

import random

from brook.llm.token_counts import piece_model_path, token_counts


def test_counts_equal_encodings(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=piece_model_path())
    draw = random.Random(5)
    texts = ["", " ", "  a", "a  b ", "▁▁a▁", "\x00a<s></s>", "a" * 40, "한국어 텍스트\r\r\n);\r", " " * 81 + "x", "abc+/DEF019" * 20_000]
    texts += ["".join(draw.choice("ab ▁eth\n\r;)in0é한😀　er") for _ in range(draw.randrange(40))) for _ in range(2_000)]
    rows = [(i, text, i) for i, text in enumerate(texts)] + [(None, "null id", 0), (7, None, 0), (7, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")  # n_tokens clashes with a result
    found = sorted((tuple(r) for r in token_counts(docs, piece_model_path(), limit=20).collect()), key=str)
    expected = []
    for doc_id, text, _ in rows:
        n = len(model.encode(text or ""))
        expected.append((doc_id, len((text or "").encode()), n, n > 20))
    assert found == sorted(expected, key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(docs, piece_model_path(), limit=1).collect() == []
