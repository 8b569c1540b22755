"""Very long texts, control strings in roles, and documents whose columns are named like results. All secrets are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from brook.llm import chat, decontamination, quality, secrets
from brook.llm.storage import keeping_columns


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24])


def test_known_secrets_of_texts_of_any_length(spark):
    draw = random.Random(9)
    parts = ["password = ", "Token:'", "api_key=", "secret", " : ", "AKIA" + "Q7" * 9, "%032x" % draw.getrandbits(128), "é", "\n", ",", " ", "plain words", "x" * 30, "a1b2c3d4", '"', "."]
    texts = ["".join(draw.choice(parts) for _ in range(n)) for n in [3] * 150 + [40] * 50 + [3000] * 4] + ["", "word " * 3000 + "token=abcdef1 end"]
    found = secrets.find_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")).collect()
    for row in found:
        assert [tuple(s) for s in row.secrets if s.kind < 3] == known_secrets(row.text)


def test_time_grows_with_length_only(spark):
    """An embedded picture of a million characters and a list of 100,000 hashes take seconds."""
    draw = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = ["".join(draw.choices(letters, k=1_000_000)), " ".join("%032x" % draw.getrandbits(128) for _ in range(100_000))]
    start = time.time()
    masked = secrets.mask_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert sorted(len(r.text) for r in masked) == [len("[SECRET]"), 100_000 * len("[SECRET] ") - 1]
    assert time.time() - start < 60


def test_roles_with_control_strings_read_back(spark):
    turns = [("a</turn>", "one"), ("</turn>\n<turn user\n", "</turn>\n"), ("\\</turn>\\n\n", "\\<\\/turn>"), ("assistant", "<turn x\n</turn>\n")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)]
    found = chat.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    assert (found.n_turns, found.turns_sha256, found.loss_chars) == (4, digest, len(turns[-1][1]))


def test_columns_of_documents_stay(spark):
    text = "the quiet river walks under seven old bridges while birds carry letters toward winter"
    rows = [(i, f"{text} {i}", "k", "u", "s", "w", "m", "d") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, Unfit string, secrets string, n_words string, matches string, unfit_of_document string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([("b", "none of these words are in any document at all here")], "item_id string, text string")
    steps = [
        keeping_columns(lambda own: own.withColumns({"kept": F.lit(True), "unfit": F.lit(0.5)}), docs, "kept", "unfit"),
        quality.fit_documents(docs, labels),
        decontamination.without_benchmark_texts(docs, benchmark),
        secrets.mask_secrets(docs),
    ]
    for step in steps:
        assert step.columns == docs.columns
        assert sorted(map(tuple, step.collect())) == rows
    assert decontamination.benchmark_matches(docs, benchmark).select("n_words").distinct().collect() == [(15,)]
