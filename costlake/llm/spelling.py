"""Group spelling variants of a corpus's words.

Words that differ by one inserted, deleted or replaced character are near. All
near pairs are found by finite-state composition: the minimised acceptor of the
vocabulary, a transducer that makes one edit, and the acceptor again. The edit
is made at the first character in which two words differ, so each pair is
accepted once.

The composition is partitioned by what surrounds the edit. Two near words agree
in their first or their last half, so each word goes to the groups of its
halves, and groups that hold too many words are halved again. Within a group,
every shared half is an initial state of one acceptor.

A word's form is the most frequent word near it, if that is much more frequent;
following forms leads to the word's root. Null texts have no words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored
from .blocks import raw_bytes, slices, split_words

# Runs of these are words: letters of ASCII and Latin-1 (with the two signs among them).
LETTERS = "A-Za-zÀ-ÿ"

LEAST_LETTERS = 7
LEAST_COUNT = 2

# How many times more frequent a form must be.
FORM_RATIO = 10

# Words of one group that are composed together, and of all groups in one task.
GROUP_WORDS = 20_000
TASK_WORDS = 50_000


# ------------------------------------------------------------- the vocabulary

_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_LATIN_LEAD = 0xC3  # first byte of U+00C0 to U+00FF in UTF-8


def _letter_runs(texts: pa.Array) -> pa.Array:
    """The words of all texts, A-Z lower-cased, in UTF-8."""
    data, at = raw_bytes(texts)
    lead = data == _LATIN_LEAD
    letter = _ASCII_LETTER[data] | lead
    letter[1:] |= lead[:-1]
    clean = pa.py_buffer(np.where(letter, data, np.uint8(32)))
    return split_words(pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(at), clean]))[0]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its count in all texts, for words that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch):
                found = _letter_runs(block.column("text")).value_counts()
                words = found.field("values").cast(pa.large_string())
                long = pc.greater_equal(pc.utf8_length(words), LEAST_LETTERS)
                columns = [words.cast(pa.string()), found.field("counts").cast(pa.int64())]
                yield pa.RecordBatch.from_arrays([c.filter(long) for c in columns], ["word", "n"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


# ---------------------------------------------------------------- composition


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Acceptor:
    """Minimised acceptor of sorted, distinct words, in groups with an initial state each.

    States that accept the same endings are one, known by a 64-bit hash of what
    they accept. An edge knows how many words come before those it leads to, so
    a path adds up to the position of the word that it spells."""

    def __init__(self, group: np.ndarray, words: list[str]):
        size = np.fromiter(map(len, words), np.int64, len(words))
        at = np.cumsum(size) - size
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        # Characters that each word shares with the one before it (-1: another group).
        shared = np.where(np.diff(group, prepend=-1) != 0, -1, 0)
        same = np.flatnonzero(shared == 0)
        while len(same):
            depth = shared[same]
            same = same[(depth < size[same]) & (depth < size[same - 1])]
            same = same[text[at[same] + shared[same]] == text[at[same - 1] + shared[same]]]
            shared[same] += 1
        # A state per distinct beginning: its length and the first word that has it.
        new = size - shared
        self.first = np.repeat(np.arange(len(words)), new)
        depth = np.arange(len(self.first)) - np.repeat(np.cumsum(new) - new, new) + np.repeat(shared, new) + 1
        order = np.lexsort((self.first, depth))
        self.first, depth = self.first[order], depth[order]
        levels = np.searchsorted(depth, np.arange(depth.max() + 2))
        key = depth * len(words) + self.first
        parent = np.searchsorted(key, key - len(words), side="right") - 1
        label = text[np.maximum(at[self.first] + depth - 1, 0)] if len(text) else depth
        final = size[self.first] == depth
        language, count = final.astype(np.uint64), final.astype(np.int64)
        for a, b in zip(levels[-2:0:-1], levels[:0:-1]):
            # Children are complete before their parents.
            below = _mixed(_mixed(language[a:b]) + label[a:b].astype(np.uint64))
            np.add.at(language, parent[a:b], below)
            np.add.at(count, parent[a:b], count[a:b])
        _, chosen, self.state = np.unique(language, return_index=True, return_inverse=True)
        self.final = final[chosen]
        edge = np.flatnonzero((depth > 0) & np.isin(parent, chosen))
        source = self.state[parent[edge]]
        order = np.lexsort((label[edge], source))
        edge, source = edge[order], source[order]
        self.label, self.to = label[edge], self.state[edge]
        self.skip = self.first[edge] - self.first[parent[edge]]
        self.edges = np.searchsorted(source, np.arange(len(chosen) + 1))
        self.key = source << 21 | self.label

    def leave(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All edges of each state: which of ``states`` it leaves, and the edge."""
        n = self.edges[states + 1] - self.edges[states]
        which = np.repeat(np.arange(len(states)), n)
        return which, np.arange(len(which)) - np.repeat(np.cumsum(n) - n - self.edges[states], n)

    def step(self, states: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a label leads from each state: which of ``states`` have it, and the edge."""
        key = states << 21 | label
        edge = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        which = np.flatnonzero(self.key[edge] == key) if len(self.key) else np.zeros(0, np.int64)
        return which, edge[which]

    def edited(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Composition with one edit: for each state, the positions of the near
        pairs of endings that differ from their first character on, and whether
        one ending of the pair is empty."""
        state, one = self.leave(np.arange(len(self.final)))
        which, other = self.leave(state)
        state, one = state[which], one[which]
        differ = self.label[one] != self.label[other]
        state, one, other = state[differ], one[differ], other[differ]
        replaced = one < other
        # An inserted character, then the one that the other word has in its place.
        which, after = self.step(self.to[other], self.label[one])
        pairs = [
            np.concatenate([state[replaced], state[which]]),
            np.concatenate([self.skip[one[replaced]], self.skip[one[which]]]),
            np.concatenate([self.skip[other[replaced]], self.skip[other[which]] + self.skip[after]]),
        ]
        left = np.concatenate([self.to[one[replaced]], self.to[one[which]]])
        right = np.concatenate([self.to[other[replaced]], self.to[after]])
        # A final state and one more character.
        state, edge = self.leave(np.flatnonzero(self.final))
        state = np.flatnonzero(self.final)[state]
        longer = self.final[self.to[edge]]
        found = [[state[longer], np.zeros(longer.sum(), np.int64), self.skip[edge[longer]], np.ones(longer.sum(), bool)]]
        while len(left):
            both = self.final[left] & self.final[right]
            found.append([*(x[both] for x in pairs), np.zeros(both.sum(), bool)])
            which, one = self.leave(left)
            match, other = self.step(right[which], self.label[one])
            which, one = which[match], one[match]
            pairs = [pairs[0][which], pairs[1][which] + self.skip[one], pairs[2][which] + self.skip[other]]
            left, right = self.to[one], self.to[other]
        state, one, other, ends = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(state, kind="stable")
        return state[order], one[order], other[order], ends[order]


def near_pairs(group: np.ndarray, words: list[str], open_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the near words among ``words`` (sorted and distinct within
    their ``group``, groups ascending). In groups without an open end, a word
    and the same word with one more character at its end are left out."""
    acceptor = Acceptor(group, words)
    state, one, other, ends = acceptor.edited()
    low, high = (np.searchsorted(state, acceptor.state, side=s) for s in ("left", "right"))
    count = high - low
    at = np.repeat(acceptor.first, count)
    pair = np.arange(len(at)) - np.repeat(np.cumsum(count) - count - low, count)
    wanted = open_end[at] | ~ends[pair]
    at, pair = at[wanted], pair[wanted]
    return at + one[pair], at + other[pair]


# --------------------------------------------------------------------- groups


def _halved(items: DataFrame) -> DataFrame:
    """Items with the first half of what may differ taken as shared, and with the second half."""
    open_ = F.col("short") - F.col("start") - F.col("cut")
    half = F.floor(open_ / 2).cast("int")
    first = F.struct((F.col("start") + half).alias("start"), F.col("cut"), F.col("open_end"))
    second = F.struct(F.col("start"), (F.col("cut") + open_ - half).alias("cut"), F.lit(False).alias("open_end"))
    return items.select("word", "n", "short", F.explode(F.array(first, second)).alias("part")).select("word", "n", "short", "part.*")


def _group() -> Column:
    """What all words of a group share: the length of its shorter words, and the text around the edit."""
    head = F.substring("word", F.lit(1), F.col("start"))
    tail = F.substring("word", F.length("word") - F.col("cut") + 1, F.col("cut"))
    return F.struct("short", "start", "cut", head.alias("head"), tail.alias("tail"))


def _grouped(words: DataFrame, group_words: int) -> DataFrame:
    """The words with the groups that they are compared in."""
    # Near words have one length, or one is longer by one: a word is the shorter or the longer.
    short = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("short")
    start = [F.lit(0).alias("start"), F.lit(0).alias("cut"), F.lit(True).alias("open_end")]
    left, done = _halved(words.select("word", "n", short, *start)).withColumn("group", _group()), None
    while True:
        left = stored(left, "word-groups")
        # Groups with one open character hold at most the alphabet's square.
        large = left.groupBy("group").count().filter((F.col("count") > group_words) & (F.expr("group.short - group.start - group.cut") > 1))
        large = stored(large.select("group"), "large-groups")
        if large.isEmpty():
            return left if done is None else done.unionByName(left)
        small = left.join(large, "group", "left_anti").select(left.columns)
        done = small if done is None else done.unionByName(small)
        left = _halved(left.join(large, "group", "left_semi")).withColumn("group", _group())


def _compared(items: DataFrame, tasks: int) -> DataFrame:
    """For each word and task, how many near words it has there and the most frequent of them."""

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        outside = part["group"].map(lambda g: (g["short"], g["start"], g["cut"], g["head"], g["tail"]))
        part["code"] = pd.factorize(outside)[0]
        part["open"] = [w[a : len(w) - c] for w, a, c in zip(part["word"], part["start"], part["cut"])]
        part = part.sort_values(["code", "open"], ignore_index=True)
        one, other = near_pairs(part["code"].to_numpy(), part["open"].tolist(), part["open_end"].to_numpy())
        # Pairs of two longer words belong to the groups where they are the shorter ones.
        longer = (part["word"].str.len() > part["short"]).to_numpy()
        kept = ~(longer[one] & longer[other])
        word, near = np.concatenate([one[kept], other[kept]]), np.concatenate([other[kept], one[kept]])
        by_count = part[["n", "word"]].sort_values(["n", "word"], ascending=[False, True]).index.to_numpy()
        rank = np.empty(len(part), np.int64)
        rank[by_count] = np.arange(len(part))
        best = np.full(len(part), len(part))
        np.minimum.at(best, word, rank[near])
        count = np.bincount(word, minlength=len(part))
        has = np.flatnonzero(count)
        best = by_count[best[has]]
        columns = {"word": part["word"][has], "n_near": count[has]}
        return pd.DataFrame({**columns, "near": part["word"][best].to_numpy(), "near_n": part["n"][best].to_numpy()})

    task = F.pmod(F.xxhash64("group"), F.lit(tasks))
    return items.groupBy(task).applyInPandas(compare, "word string, n_near long, near string, near_n long")


def spelling_variants(docs: DataFrame, text_col: str = "text", group_words: int = GROUP_WORDS) -> DataFrame:
    """One row per frequent word: ``word``, ``form``, ``root``, ``n``, ``n_near``
    (how many words are near it) and ``form_n``, the form's count."""
    words = stored(count_words(docs, text_col), "vocabulary")
    items = _grouped(words, group_words)
    near = _compared(items, max(1, -(-items.count() // TASK_WORDS)))
    nothing = [F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n")]
    found = words.select("word", "n", *nothing).unionByName(near.select("word", F.lit(None).cast("long").alias("n"), "n_near", "near", "near_n"))
    # Most frequent first, then by code point.
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near"))).alias("best")
    joined = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    much_more = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    form = [F.when(much_more, F.col("best.near")).alias("form"), F.when(much_more, -F.col("best.rank")).alias("form_n")]
    variants = stored(joined.select("word", "n", "n_near", *form), "variants")
    roots = _roots(variants.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), words)
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, words: DataFrame) -> DataFrame:
    """Follow forms to the last. Each is more frequent than the one before by a
    known ratio, so the largest count bounds the steps; each join doubles them."""
    most = words.agg(F.max("n")).first()[0] or 1
    steps = 1
    while FORM_RATIO**steps <= most:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = stored(forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        steps *= 2
    return forms
