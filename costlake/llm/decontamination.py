"""Find passages of benchmark items in documents with an FM-index per shard.

Texts are compared as words: A-Z lower-cased, any run of digits, letters or
non-ASCII characters. A window is 13 consecutive words of an item (all of them
if it has fewer); words inside any occurrence of a window are hit.

Each shard of documents gets its own index: the Burrows-Wheeler transform of
its words in a wavelet matrix, which counts a word's occurrences before any
position. All windows are searched backwards at once, their occurrences are
located through sampled suffix positions, and overlapping ones merge into
spans. Stretches shorter than the shortest window, or with words that no item
has, can't hold an occurrence and stay out of the index.

Benchmarks are read in blocks of bounded size, each searched in all documents.
Null and empty texts have no words; items without words have no windows. Words
of an item without an id are hit like any other's; only the list of items found
leaves it out.
Rows are independent, so repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import stored
from .blocks import slices, split_words

WINDOW_WORDS = 13

# A document is contaminated if at least one in so many of its words is hit.
CLEAN_SHARE = 20

# Characters of benchmark text that a task searches for at once.
BENCHMARK_CHARS = 16_000_000

# Every so many positions of a shard, the index keeps where a suffix starts.
SAMPLE = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the compared length."""
    _, rank = np.unique(text, return_inverse=True)
    step = 1
    while True:
        key = rank.astype(np.int64) * (len(text) + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(text) - 1 or step * 2 >= len(text):
            return order
        step *= 2


class FMIndex:
    """Full-text index of a sequence of numbers from 1 on."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.sampled = np.where(order % SAMPLE == 0, order, -1)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.ones, self.zeros = [], []
        column = self.last
        for bit in reversed(range(int(text.max()).bit_length())):
            set_ = (column >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(set_)]))
            self.zeros.append(len(column) - int(set_.sum()))
            column = np.concatenate([column[set_ == 0], column[set_ == 1]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before its row."""
        start = np.zeros_like(row)
        for n, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            set_ = (symbol >> (len(self.ones) - 1 - n)) & 1 == 1
            row = np.where(set_, zeros + ones[row], row - ones[row])
            start = np.where(set_, zeros + ones[start], start - ones[start])
        return row - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of one length: which phrase occurs, and at which position."""
        which = np.flatnonzero((phrases < len(self.first) - 1).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last))
        for symbol in phrases.T[::-1]:
            s = symbol[which]
            low, high = self.first[s] + self.rank(s, low), self.first[s] + self.rank(s, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(which, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest sampled one."""
        at, walked, left = self.sampled[rows], np.zeros_like(rows), np.flatnonzero(self.sampled[rows] < 0)
        rows = rows.copy()
        while len(left):
            symbol = self.last[rows[left]]
            rows[left] = self.first[symbol] + self.rank(symbol, rows[left])
            walked[left] += 1
            at[left] = self.sampled[rows[left]]
            left = left[at[left] < 0]
        return at + walked


class Phrases:
    """A block of benchmark items as windows of word numbers (0: no item's word)."""

    def __init__(self, items: pa.Table, window: int):
        words, at = split_words(items.column("text").combine_chunks())
        coded = words.dictionary_encode()
        self.vocabulary, number = coded.dictionary, np.asarray(coded.indices, np.int64) + 1
        self.items = items.column("item_id").to_pylist()
        by_length: dict[int, list] = {}
        for item, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            if a < b:
                size = min(window, b - a)
                found = np.lib.stride_tricks.sliding_window_view(number[a:b], size)
                by_length.setdefault(size, []).append((found, np.full(len(found), item)))
        self.windows = {n: (np.concatenate([x for x, _ in v]), np.concatenate([y for _, y in v])) for n, v in by_length.items()}

    def occurrences(self, words: pa.Array, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and item of each window's occurrences among a shard's words."""
        number = np.asarray(pc.index_in(words, value_set=self.vocabulary).fill_null(-1), np.int64) + 1
        # A stretch ends where a word is in no item, and where a text ends.
        edge = np.zeros(len(number) + 1, bool)
        edge[at] = True
        stretch = np.cumsum(edge[:-1] | (number == 0) | np.concatenate([[False], number[:-1] == 0]))
        long = np.bincount(stretch, minlength=1)[stretch] >= min(self.windows, default=1)
        keep = np.flatnonzero(long & (number > 0))
        none = np.zeros(0, np.int64)
        if not len(keep) or not self.windows:
            return none, none, none
        gap = np.flatnonzero(np.diff(stretch[keep])) + 1
        index = FMIndex(np.insert(number[keep], gap, len(self.vocabulary) + 1))
        source = np.insert(keep, gap, -1)
        found = []
        for size, (windows, items) in self.windows.items():
            which, where = index.search(windows)
            found.append((source[where], source[where] + size, items[which]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _search_block(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Add one block's spans and items to those found before."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in slices(batch):
                words, at = split_words(shard.column("text"))
                start, end, item = phrases.occurrences(words, at)
                doc = np.searchsorted(at, start, side="right") - 1
                spans, items = shard.column("spans").to_pylist(), shard.column("items").to_pylist()
                for d, i in np.unique(np.stack([doc, item], axis=1), axis=0).tolist():
                    if phrases.items[i] is not None:
                        items[d].append(str(phrases.items[i]))
                pairs = np.unique(np.stack([doc, start - at[doc], end - at[doc]], axis=1), axis=0)
                # Spans of earlier blocks may lie anywhere, so only this block's are merged here.
                last, open_span = -1, {}
                for d, a, b in pairs.tolist():
                    if d == last and a <= open_span["end"]:
                        open_span["end"] = max(b, open_span["end"])
                    else:
                        last, open_span = d, {"start": a, "end": b}
                        spans[d].append(open_span)
                kinds = shard.schema.field("spans").type, shard.schema.field("items").type
                found = [pa.array(np.diff(at), pa.int64()), pa.array(spans, kinds[0]), pa.array(items, kinds[1])]
                yield pa.RecordBatch.from_arrays([*shard.columns[:-3], *found], shard.schema.names)

    return docs.mapInArrow(search, docs.schema)


def _searched(rows: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``rows`` (with a ``text``) with ``n_words``, ``n_hit``, ``spans``, ``items`` and ``contaminated``."""
    known = benchmark.select("item_id", "text")
    blocks = max(1, -(-(known.agg(F.sum(F.length("text"))).first()[0] or 0) // BENCHMARK_CHARS))
    out = rows.select(
        "*",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for n in range(blocks):
        part = known.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n)
        out = _search_block(stored(out, "searched-documents") if n else out, Phrases(part.toArrow(), window))
    if blocks > 1:
        out = out.withColumn("spans", _merged(F.array_sort("spans")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    out = out.withColumns({"n_hit": hit, "items": F.array_sort(F.array_distinct("items"))})
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * CLEAN_SHARE >= F.col("n_words")))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_hit``, the merged
    ``spans`` of hit words (end exclusive), the ``items`` found (sorted as
    text) and whether it is ``contaminated``."""
    out = _searched(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), benchmark, window)
    return out.select(F.col("id").alias(id_col), "n_words", "n_hit", "spans", "items", "contaminated")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text"
) -> DataFrame:
    """``docs`` without contaminated rows, all columns kept."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return _searched(docs.select(whole, F.col(text_col).alias("text")), benchmark, window).filter("NOT contaminated").select("doc.*")


def _merged(spans):
    """Sorted spans with those that touch or overlap joined."""
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(done, s):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        touches = (F.size(done) > 0) & (s["start"] <= F.try_element_at(done, F.lit(-1))["end"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(spans, empty, add)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    read = lambda table: spark.read.parquet(f"{tables_dir}/{table}.parquet")
    found = find_contamination(read("documents"), read("benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")
