"""Chances of words are sums over all their segmentations, whatever their length."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from brook.llm import language_id
from brook.llm.texts import Hasher

WORDS = ["a", "the", "internationalization", "einfach" * 30, "한국어" * 20, "abc123" * 100, "z" * 32, "z" * 33, "q" * 64, "w" * 65]


@pytest.fixture(scope="module")
def model():
    hashes = language_id._pieces(language_id.vocabulary_path())[0]
    chances = np.random.default_rng(1).random(len(hashes))
    chances /= chances.sum()

    def chance(piece: bytes) -> float:
        own = Hasher(np.frombuffer(piece, np.uint8)).spans(np.array([0]), np.array([len(piece)]))[0]
        at = int(np.searchsorted(hashes, own))
        return float(chances[at]) if at < len(hashes) and hashes[at] == own else 0.0

    return chances, chance


def listed(word: bytes, chance) -> float:
    """Sum over all cuts, each made explicitly."""
    return sum(
        math.prod(chance(word[a:b]) for a, b in zip([0, *cuts], [*cuts, len(word)]))
        for mask in range(2 ** (len(word) - 1))
        for cuts in [[i + 1 for i in range(len(word) - 1) if mask >> i & 1]]
    )


def summed_logs(word: bytes, chance) -> float:
    logs = [0.0]
    for end in range(1, len(word) + 1):
        terms = [logs[start] + math.log(p) for start in range(max(0, end - 48), end) if (p := chance(word[start:end]))]
        logs.append(max(terms) + math.log(sum(math.exp(t - max(terms)) for t in terms)))
    return logs[-1]


def test_chances_sum_over_all_segmentations(model):
    chances, chance = model
    words = language_id.Words(pa.array([" ".join(WORDS)]), language_id.vocabulary_path())
    found = words.log_chances(chances)[words.code]
    assert found == pytest.approx([summed_logs(w.encode(), chance) for w in WORDS])
    for word, log in zip(WORDS[:2], found[:2]):
        assert log == pytest.approx(math.log(listed(word.encode(), chance)))


def test_expected_counts_are_the_derivative_of_the_chances(model):
    chances = model[0].copy()
    words = language_id.Words(pa.array([" ".join(WORDS)]), language_id.vocabulary_path())
    counts = words.expected_counts(chances)
    for piece in np.argsort(counts)[-5:]:
        logs = []
        for factor in (1 + 1e-5, 1 - 1e-5):
            changed = chances.copy()
            changed[piece] *= factor
            logs.append(words.log_chances(changed)[words.code].sum())
        assert counts[piece] == pytest.approx((logs[0] - logs[1]) / 2e-5, rel=1e-4)
