"""Token ids of whole texts, from a public tokenizer file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from brook.llm.texts import NOT_WHITE_SPACE, Hasher, ragged, utf8, word_spans

#: Parts encoded as one text, what stands between them, and how many parts a process remembers.
GROUP, MARK, KNOWN_PARTS = 512, "\x01", 1 << 20


def word_tokenizer_path() -> str:
    """The tokenizer that drops white space, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return Tokenizer.from_file(path)


def _encode_parts(parts: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all parts one after the other, and the number of ids of each.

    Parts are joined by a control character that has one id of its own, as one long text costs far less
    than many short ones.
    """
    tokenizer = _tokenizer(path)
    groups = [parts[i : i + GROUP] for i in range(0, len(parts), GROUP)]
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for group, found in zip(groups, tokenizer.encode_batch_fast([f" {MARK} ".join(x) for x in groups], add_special_tokens=False), strict=True):
        own = np.array(found.ids, np.uint32)
        cuts = np.flatnonzero(own == mark[0])
        if len(mark) != 1 or len(cuts) != len(group) - 1:  # a part holds the mark itself
            alone = [x.ids for x in tokenizer.encode_batch_fast(group, add_special_tokens=False)]
            ids += [np.array(x, np.uint32) for x in alone]
            lengths.append(np.array([*map(len, alone)], np.int64))
        else:
            ids.append(np.delete(own, cuts))
            lengths.append(np.diff(np.r_[-1, cuts, len(own)]) - 1)
    return np.concatenate(ids), np.concatenate(lengths)


class _Known:
    """Ids of the parts that this process has met lately, by the parts' hashes."""

    def __init__(self):
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is or would be, and whether it is there."""
        at = np.searchsorted(self.hashes, hashes)
        there = at < len(self.hashes)
        there[there] = self.hashes[at[there]] == hashes[there]
        return at, there

    def add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.starts, self.lengths = np.insert(self.starts, at, starts[order]), np.insert(self.lengths, at, lengths[order])
        self.ids = np.concatenate([self.ids, ids])


_KNOWN: dict[str, _Known] = {}


def encode(column: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts (null: empty), each followed by ``end_id``, and the n + 1 offsets of the texts.

    The tokenizer must drop white space, so that a text's ids are those of its white-space separated
    parts in turn. Each different part is encoded once, which saves most of the work.
    """
    data, offsets = utf8(column)
    starts, ends, first = word_spans(data, offsets, NOT_WHITE_SPACE)
    parts = pa.array(Hasher(data).spans(starts, ends)).dictionary_encode()
    code = parts.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = parts.dictionary.to_numpy(zero_copy_only=False)
    example = np.zeros(len(hashes), np.int64)
    example[code[::-1]] = np.arange(len(code))[::-1]

    if path not in _KNOWN or len(_KNOWN[path].hashes) > KNOWN_PARTS:
        _KNOWN[path] = _Known()
    known = _KNOWN[path]
    new = np.flatnonzero(~known.find(hashes)[1])
    raw = data.tobytes()
    texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)]
    known.add(hashes[new], *_encode_parts(texts, path))

    at = known.find(hashes)[0]
    part_starts, part_lengths = np.append(known.starts[at], len(known.ids)), np.append(known.lengths[at], 1)
    code = np.insert(code, first[1:], len(hashes))  # the last entry is the end of a text
    n_ids = part_lengths[code]
    places = np.r_[0, np.cumsum(n_ids)]
    return np.append(known.ids, np.uint32(end_id))[ragged(part_starts[code], n_ids)], places[first + np.arange(len(first))]
