"""Draw the documents that look most like a target corpus.

Texts are described by hashed features: all runs of one to three consecutive
words, each counted in one of ``BUCKETS`` buckets. A bucket's gain compares how
often the target and the corpus use it, and a document's weight is the sum of
the gains of its features. Adding Gumbel noise to the weights and keeping the
highest scores draws documents without replacement in proportion to the
exponent of their weight. The noise comes from a hash of the document's id, so
a rerun draws the same ones.

The lowest score that is drawn is found by a distributed quickselect: random
keys split what is left, exact counts show where the sought key lies, and only
that part is searched again. Only the winners are then sorted and ranked.

Null and empty texts have no features and weight 0. Documents of fewer than
``LEAST_WORDS`` words are scored, but never drawn. Rows without an id share one
noise value and lose ties; of repeated rows that tie at the end of the draw,
only as many are drawn as it has room for.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import stored
from .blocks import slices, split_words
from .running import with_total_before

BUCKETS = 10_000
FEATURE_WORDS = 3
LEAST_WORDS = 20

# Keys that split the remaining range in each step of the selection.
PIVOTS = 15

NO_ID = (1 << 63) - 1


@functools.lru_cache(4096)
def _shift_table(length: int) -> np.ndarray:
    """What ``length`` more bytes make of a CRC-32, for each value of each of its four bytes."""
    zeros = bytes(length)
    none = zlib.crc32(zeros)
    table = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        byte, place = divmod(bit, 8)
        table[byte, (np.arange(256) >> place) & 1 == 1] ^= np.uint32(zlib.crc32(zeros, 1 << bit) ^ none)
    return table


def _extended(crc: np.ndarray, tables: np.ndarray, kind: np.ndarray, more: np.ndarray) -> np.ndarray:
    """CRC-32 of texts with checksum ``crc`` followed by texts with checksum
    ``more``, whose lengths have the shift tables ``tables[kind]``."""
    out = more.copy()
    for byte in range(4):
        out ^= tables[kind, byte, (crc >> np.uint32(8 * byte)) & np.uint32(255)]
    return out


def feature_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For runs of one, two and three words: the bucket of the run that starts at
    each word of all texts (-1 where the text ends first). Then each text's
    offset among the words, one more than there are texts."""
    words, at = split_words(texts)
    coded = words.dictionary_encode()
    known, word = coded.dictionary.to_pylist(), np.asarray(coded.indices, np.int64)
    alone = np.array([zlib.crc32(w) for w in known], np.uint32)
    spaced = np.array([zlib.crc32(b" " + w) for w in known], np.uint32)
    lengths, kind = np.unique(np.array([len(w) + 1 for w in known], np.int64), return_inverse=True)
    tables = np.stack([_shift_table(n) for n in lengths.tolist()]) if known else np.zeros((0, 4, 256), np.uint32)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    crc, found = alone[word], []
    for n in range(FEATURE_WORDS):
        if n:
            crc = _extended(crc[:-1], tables, kind[word[n:]], spaced[word[n:]])
        bucket = np.full(len(word), -1, np.int64)
        whole = text[n:] == text[: len(text) - n]
        bucket[: len(crc)] = np.where(whole, (crc % np.uint32(BUCKETS)).astype(np.int64), -1)
        found.append(bucket)
    return found, at


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for block in slices(batch):
                for bucket in feature_buckets(block.column("text"))[0]:
                    total += np.bincount(bucket + 1, minlength=BUCKETS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total[1:])], ["bucket", "n"])

    found = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of a feature's smoothed share is higher in the target."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in pairs], np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``id``, ``n_features`` and ``weight`` of every row of ``docs`` (``id``, ``text``)."""
    padded = np.append(gains, 0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch):
                buckets, at = feature_buckets(block.column("text"))
                gain = np.concatenate([[0], np.cumsum(sum(padded[b] for b in buckets))])
                features = np.concatenate([[0], np.cumsum(sum((b >= 0).astype(np.int64) for b in buckets))])
                columns = [block.column("id"), *(pa.array(x[at[1:]] - x[at[:-1]], pa.int64()) for x in (features, gain))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_features", "weight"])

    return docs.mapInArrow(weigh, "id long, n_features long, weight long")


def gumbel_noise(seed: int, id_col: str = "id") -> Column:
    """Noise in thousandths from a hash of the seed and the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def _after(key: tuple[int, int], equal: bool = False) -> Column:
    """Whether a row comes after ``key`` in the draw's order (or ties with it)."""
    same = F.col("tie") >= key[1] if equal else F.col("tie") > key[1]
    return (F.col("score") < key[0]) | ((F.col("score") == key[0]) & same)


def kth_key(rows: DataFrame, k: int, seed: int = 0) -> tuple[int, int]:
    """``score`` and ``tie`` of the ``k``-th row (from 1) by falling score, then rising tie."""
    step = 0
    while True:
        # Rows are chosen by a hash, so the same ones again if a task is repeated.
        chance = F.xxhash64("score", "tie", F.lit(seed), F.lit(step))
        chosen = rows.select("score", "tie", chance.alias("chance")).orderBy("chance").limit(PIVOTS).collect()
        pivots = sorted({(r.score, r.tie) for r in chosen}, key=lambda p: (-p[0], p[1]))
        # Even places lie between two pivots, odd ones hold the rows equal to a pivot.
        place = sum((_after(p).cast("int") + _after(p, True).cast("int") for p in pivots), F.lit(0))
        counts = dict(rows.groupBy(place.alias("place")).count().collect())
        at = 0
        while k > counts.get(at, 0):
            k -= counts.get(at, 0)
            at += 1
        if at % 2:
            return pivots[at // 2]
        if at:
            rows = rows.filter(_after(pivots[at // 2 - 1]))
        if at // 2 < len(pivots):
            rows = rows.filter(~_after(pivots[at // 2], True))
        step += 1


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_features``, ``weight``, ``score`` and
    ``rank`` in the draw of ``percent`` in a hundred of the documents that are
    long enough (null if not drawn). ``target`` has a ``text``."""
    read = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(read), bucket_counts(target))
    weighed = _weighed(read, gains).withColumn("score", F.col("weight") + gumbel_noise(seed))
    scored = stored(weighed.withColumn("tie", F.coalesce("id", F.lit(NO_ID))), "scored-documents")
    # A text of n words has n + (n - 1) + (n - 2) features.
    long_enough = F.col("n_features") >= FEATURE_WORDS * (LEAST_WORDS - 1)
    drawn = scored.filter(long_enough).count() * percent // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    no_rank = F.lit(None).cast("long").alias("rank")
    if not drawn:
        return scored.select(*columns, no_rank)
    last = kth_key(scored.filter(long_enough), drawn, seed)
    winner = long_enough & ~_after(last)
    order = [F.desc("score"), F.asc("tie"), F.asc("weight"), F.asc("n_features")]
    ranked = with_total_before(scored.filter(winner).withColumn("one", F.lit(1).cast("long")), order, "one", "before")
    rank = F.when(F.col("before") < drawn, F.col("before") + 1).alias("rank")
    return ranked.select(*columns, rank).unionByName(scored.filter(~winner).select(*columns, no_rank))


def resampling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and its rank if it is drawn."""
    read = lambda table: spark.read.parquet(f"{tables_dir}/{table}.parquet")
    return resample(read("documents"), read("benchmark"))
