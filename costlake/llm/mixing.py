"""Mix the sources of a corpus to target weights.

Every source has a target, a number of words. A low-discrepancy sequence
(multiples of the golden ratio) gives each slot of the mix to a source, so
every stretch of the mix holds the sources close to their targets' shares. The
documents of a source are shuffled by a hash and laid end to end, as often as
its target needs, and cut into blocks of equal length; a source's n-th slot
takes its n-th block. The last block ends where the target is reached.

No document is repeated more than ``MOST_REPEATS`` times. A word is a run of
characters other than white space. Null and empty texts have no words and no
part in the mix. Sources of the same name are one, rows without a source are
one too, and repeated rows are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import stored
from .running import with_total_before

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
MOST_REPEATS = 2
BLOCK_WORDS = 2048

# The golden ratio's fraction in units of 2**-64.
GOLDEN = 0x9E3779B97F4A7C15


def targets(sizes: list[int], weights: list[float], total: float, most: int = MOST_REPEATS) -> list[float]:
    """``total`` shared by weight, where no share is above ``most`` times its
    size: what such a share has too much goes to the others by their weight."""
    found, open_ = [0.0] * len(sizes), list(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        share = {i: total * weights[i] / weight for i in open_}
        full = [i for i in open_ if share[i] > most * sizes[i]]
        for i in full or open_:
            found[i] = float(most * sizes[i]) if full else share[i]
        total -= sum(found[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return found


def slots(spark: SparkSession, blocks: list[int]) -> DataFrame:
    """``slot`` of the mix for every ``block`` (from 0) of each ``source``,
    given how many blocks each source has."""
    total = sum(blocks)
    bounds = np.array([min((n << 64) // max(total, 1), (1 << 64) - 1) for n in np.cumsum(blocks).tolist()[:-1]], np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point = np.asarray(batch.column(0), np.int64).astype(np.uint64) * np.uint64(GOLDEN)
            source = pa.array(np.searchsorted(bounds, point, side="right"), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), source, pa.array(np.ones(len(point), np.int64))], ["slot", "source", "one"])

    dealt = spark.range(total).mapInArrow(deal, "slot long, source long, one long")
    placed = with_total_before(dealt, [F.col("source"), F.col("slot")], "one", "before")
    found = {r.source: (r.first, r.n) for r in placed.groupBy("source").agg(F.min("before").alias("first"), F.count("*").alias("n")).collect()}
    # The sequence misses a source's share by a few slots at most: those it lacks come last.
    late = [(s, b) for s, n in enumerate(blocks) for b in range(found.get(s, (0, 0))[1], n)]
    first = spark.createDataFrame([(s, f, blocks[s]) for s, (f, _) in found.items()], "source long, first long, blocks long")
    ranked = placed.join(F.broadcast(first), "source").withColumn("block", F.col("before") - F.col("first"))
    rest = spark.createDataFrame([(total + i, s, b) for i, (s, b) in enumerate(late)], "slot long, source long, block long")
    return ranked.filter("block < blocks").select("slot", "source", "block").unionByName(rest)


def measure(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Id, source name, words and a random ``key`` of every row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    columns = [F.col(id_col).alias("id"), F.col(source_col).alias("name"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")]
    return stored(docs.select(*columns, F.xxhash64(F.lit(seed), F.col(id_col), text).alias("key")), "measured-documents")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    percent: int = 150,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The documents and the mix of ``percent`` in a hundred of their words.

    Sources take the ``weights`` in turn, by name, those without a name last.
    Documents have ``id``, ``size``, ``source`` (its number), ``source_size``,
    ``target`` and ``place``, where they begin among their source's words. The
    mix has a row per piece of a document: its ``slot``, ``offset`` in the
    slot, ``source``, ``place`` and ``id``, and the ``start`` and ``length`` of
    the piece in words. One row per source goes through Spark's driver."""
    spark = docs.sparkSession
    measured = measure(docs, seed, id_col, text_col, source_col)
    sizes = sorted(measured.groupBy("name").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    size = [n for _, n in sizes]
    target = targets(size, [weights[i % len(weights)] for i in range(len(size))], sum(size) * percent / 100)
    taken = [int(t) for t in target]
    before = np.cumsum([0, *size])[:-1].tolist()
    rows = [(r[0], i, *x) for i, (r, *x) in enumerate(zip(sizes, size, target, taken, before))]
    sources = spark.createDataFrame(rows, "_name string, source long, source_size long, target double, taken long, first long")
    known = measured.join(F.broadcast(sources), F.col("name").eqNullSafe(F.col("_name"))).drop("_name", "name")
    laid = with_total_before(known, [F.col(c) for c in ("source", "key", "id", "size")], "size", "before")
    laid = laid.withColumn("place", F.col("before") - F.col("first"))

    # Each time round, a document begins one source size later.
    rounds = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("source_size"))))
    used = laid.filter("size > 0 AND place < taken").select("id", "source", "place", "size", "source_size", "taken", rounds.alias("round"))
    used = used.withColumn("begin", F.col("place") + F.col("round") * F.col("source_size"))
    used = used.withColumn("end", F.least(F.col("begin") + F.col("size"), "taken")).filter("begin < end")
    block = F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))).alias("block")
    pieces = used.select("id", "source", "place", "begin", "end", block).withColumn("low", F.greatest("begin", F.col("block") * block_words))
    pieces = pieces.withColumn("length", F.least("end", (F.col("block") + 1) * block_words) - F.col("low"))
    mix = pieces.join(slots(spark, [-(-t // block_words) for t in taken]), ["source", "block"]).select(
        "slot",
        (F.col("low") - F.col("block") * block_words).alias("offset"),
        "source",
        "place",
        "id",
        (F.col("low") - F.col("begin")).alias("start"),
        "length",
    )
    return laid.select("id", "size", "source", "source_size", "target", "place"), mix


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's target."""
    docs, mix = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    taken = mix.groupBy("source", "place").agg(F.sum("length").alias("taken")).withColumn("worded", F.lit(True))
    # Documents without words share their place with the next one.
    found = docs.withColumn("worded", F.col("size") > 0).join(taken, ["source", "place", "worded"], "left")
    count = F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", count)
