"""Encode texts with a public vocabulary, one distinct word at a time.

Byte-pair encoders of the ``tokenizers`` library split a text into words
before they merge anything, so a text's ids are its words' ids in a row. Each
task keeps the ids of the words it has met and encodes only new ones, which is
several times faster than encoding running text and gives the same ids.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words that a task remembers before it starts afresh.
CACHE_WORDS = 2_000_000

# Stands between words that are encoded together; must be a token by itself.
MARK = "|"
RUN_WORDS = 64

# A space before more white space: such a run is split by look-ahead, so the text is encoded whole.
SPACE_RUN = re.compile(r" \s")


class WordEncoder:
    """Token ids of texts, each followed by ``end_id``.

    ``definition`` is a tokenizer's JSON. Words that follow a space are known
    by a 64-bit hash (sorted, with their positions among the known ids), which
    takes a fifth of the memory of the words themselves."""

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # So are texts that spell one of the vocabulary's own special tokens.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end_id = end_id
        mark = self.tokenizer.encode(f" {MARK}", add_special_tokens=False).ids
        self.mark_id = mark[0] if len(mark) == 1 else None
        self.restart()

    def restart(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.ids = np.array([self.end_id], np.uint32)
        self.at = np.array([0, 1], np.int64)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and each one's number of ids."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, size.sum()), size

    def _encoded_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that follow a space. They are encoded many at a
        time with a mark between them, since each call has a fixed cost."""
        if self.mark_id is None or any(MARK in w for w in words):
            return self._encoded([f" {w}" for w in words])
        runs = [words[i : i + RUN_WORDS] for i in range(0, len(words), RUN_WORDS)]
        ids, size = self._encoded([" " + f" {MARK} ".join(run) for run in runs])
        ids = np.insert(ids, np.cumsum(size), self.mark_id)
        marks = np.flatnonzero(ids == self.mark_id)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _learn(self, words: np.ndarray, hashes: np.ndarray) -> None:
        marked = np.array([MARK in w for w in words], bool)
        for part in (marked, ~marked):
            if part.any():
                ids, size = self._encoded_words(words[part].tolist())
                order = np.argsort(hashes[part])
                new = hashes[part][order]
                to = np.searchsorted(self.hashes, new)
                self.hashes = np.insert(self.hashes, to, new)
                self.places = np.insert(self.places, to, len(self.at) - 1 + order)
                self.ids = np.concatenate([self.ids, ids])
                self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(size)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and each text's offset among them (one
        more than there are texts). A null text is encoded as an empty one."""
        if len(self.at) > CACHE_WORDS:
            self.restart()
        if not len(texts):
            return self.ids[:0], np.zeros(1, np.int64)
        heads = [t or "" for t in texts.to_pylist()]
        whole = [bool(SPACE_RUN.search(t)) or any(s in t for s in self.special) for t in heads]
        # What no space precedes: a text's first word, or all of a text that is encoded whole.
        head_ids, head_size = self._encoded([t if w else t.partition(" ")[0] for t, w in zip(heads, whole)])
        split = pc.split_pattern(pc.if_else(pa.array(whole), "", texts.fill_null("")), " ")
        first = np.asarray(split.offsets) - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        words = np.array([*coded.dictionary.to_pylist(), None], object)[:-1]
        hashes = pd.util.hash_array(words, categorize=False)
        near = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, 0)[near] != hashes
        new |= near == len(self.hashes)
        self._learn(words[new], hashes[new])
        code = self.places[np.searchsorted(self.hashes, hashes)][np.asarray(coded.indices)]
        code[first[:-1]] = len(self.at) - 1 + np.arange(len(heads))
        code = np.insert(code, first[1:], 0)
        at = np.concatenate([self.at, self.at[-1] + np.cumsum(head_size)])
        length = at[code + 1] - at[code]
        to = np.concatenate([[0], np.cumsum(length)])
        place = np.repeat(at[code] - to[:-1], length) + np.arange(to[-1])
        return np.concatenate([self.ids, head_ids])[place], to[first + np.arange(len(first))]


_encoders: dict[tuple[int, int], WordEncoder] = {}


def encoder(definition: str, end_id: int) -> WordEncoder:
    """The task process's encoder for this vocabulary, kept between tasks."""
    key = (hash(definition), end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition, end_id)
    return _encoders[key]


def vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON by file name, from ``folder`` or ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
