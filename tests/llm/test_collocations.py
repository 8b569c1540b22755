"""Collocations equal those found by counting all phrases as text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from brook.llm import collocations as module
from brook.llm.collocations import collocations
from brook.llm.texts import Hasher

SCHEMA = "lang string, text string, rank int, key int"  # two columns clash with names of the results and of the steps


def counted(rows, max_words=3, min_count=10, share=50, top=2000):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, n, out = defaultdict(Counter), Counter(), []
    for lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for m in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    for lang, own in counts.items():
        longer, found = Counter(), []
        candidates = {p: a for p, a in own.items() if a >= min_count and len(p) > 1}
        for p, a in candidates.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    longer[p[i : i + m]] = max(longer[p[i : i + m]], a)
        for p, a in candidates.items():
            if not longer[p] or 100 * longer[p] < share * a:
                score, k = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows():
    draw = random.Random(3)
    words = ["the", "New", "york", "Zürich", "a b", "x", "y", "É", "é"] + [f"w{i}" for i in range(30)]
    rows = [(draw.choice(["en", "de", None, "und"]), "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", ",", " new york "]) for _ in range(60)), 1, 1) for _ in range(120)]
    rows += [("en", None, 1, 1), ("en", "", 1, 1), ("en", " \t.", 1, 1), ("en", "long " * 30_000, 1, 1), ("fr", "once only", 1, 1)]
    return rows + [("en", "copied text stays copied", 1, 1)] * 25


def test_equals_counting_as_text(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, collocations(docs).collect())) == counted(rows)
    few = collocations(docs, max_words=4, min_count=3, share=80, top=7)
    assert sorted(map(tuple, few.collect())) == counted(rows, 4, 3, 80, 7)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(None, None, 1, 1)], SCHEMA)).collect() == []


def test_phrases_that_share_a_fingerprint_are_told_apart(monkeypatch):
    """With fingerprints of two bits nearly all collide; words within a chunk and checks between chunks part them."""
    monkeypatch.setattr(module, "mix", lambda x: x)

    class Weak(Hasher):
        def spans(self, starts, ends):
            return super().spans(starts, ends) & np.uint64(3)

    monkeypatch.setattr(module, "Hasher", Weak)
    words = [f"w{i % 7}" for i in range(700)]
    batch = pa.RecordBatch.from_arrays([pa.array([" ".join(words)]), pa.array([1]), pa.array([2])], ["text", "key", "lang_key"])
    _, single, *_ = module._entries(batch, 1)
    totals = Counter()
    for entry in single:
        totals[words[entry["word"]]] += int(entry["count"])
    assert totals == Counter(words)


def test_hash_tells_thue_morse_words_apart():
    """Words made to collide under any polynomial hash modulo a power of two."""
    word = "a"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    data = np.frombuffer((word + other + word).encode(), np.uint8)
    first, second, third = Hasher(data).spans(np.array([0, 1024, 2048]), np.array([1024, 2048, 3072]))
    assert first == third != second
