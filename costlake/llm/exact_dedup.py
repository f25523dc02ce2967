"""Find exact copies of texts with a minimal perfect hash over known digests.

An index holds every distinct SHA-256 digest of a corpus once. Digests are
dealt to buckets of bounded size; a bucket's minimal perfect hash gives each of
its digests one slot, and the slot holds the whole digest and which row won.
Rows are looked up by bucket and compared with the slot's digest byte by byte,
so a digest that isn't in the index is never taken for one that is.

Rows can be checked against the index of an earlier corpus: what it holds is a
repeat, and only the rest is grouped among itself. Copies of one text that lie
near each other travel as one row. Those of a text with very many copies are
dealt to several tasks, each of which gets its bucket of the index.

A null text counts as an empty one. The row with the largest id wins; of rows
equal in id and text, exactly one does. A null id is lower than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import stored

# Digests per bucket, on average: about a hundred kilobytes of index.
BUCKET_DIGESTS = 2000

# Neighbouring rows among which copies are gathered before the lookup.
NEAR_ROWS = 4096

# A text with more than this share of all rows is looked up by several tasks, so
# there are fewer such texts than its inverse.
HOT_SHARE = 1 / 10_000

INDEX = "bucket int, levels array<binary>, digests binary, winners array<bigint>, rows array<bigint>, sizes array<bigint>"

_ODD = np.random.default_rng(7).integers(1, 2**63, (64, 4), np.uint64) * np.uint64(2) + np.uint64(1)


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where digests (as four 64-bit words) fall in a level's bits."""
    mixed = (words * _ODD[level % 64]).sum(axis=1, dtype=np.uint64)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_hash(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Levels of a minimal perfect hash over distinct digests, and each
    digest's slot. A level sets the bits that exactly one digest falls on; the
    others go on to the next. A digest's slot is the number of set bits before
    its own, over all levels."""
    levels, slots, left, used = [], np.zeros(len(words), np.int64), np.arange(len(words)), 0
    while len(left):
        size = 8 * max(8, len(left) // 4 + 1)  # whole bytes, about two bits per digest
        at = _places(words[left], len(levels), size)
        bits = np.bincount(at, minlength=size) == 1
        alone = bits[at]
        slots[left[alone]] = used + np.cumsum(bits)[at[alone]] - 1
        used += int(bits.sum())
        left = left[~alone]
        levels.append(bits)
    return levels, slots


def find_slots(levels: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1 where no level has its bit."""
    slots, left, used = np.full(len(words), -1, np.int64), np.arange(len(words)), 0
    for n, bits in enumerate(levels):
        at = _places(words[left], n, len(bits))
        hit = bits[at]
        slots[left[hit]] = used + np.cumsum(bits)[at[hit]] - 1
        left, used = left[~hit], used + int(bits.sum())
    return slots


def _words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``digest`` and a ``row`` number of every row, stored so that
    the numbers stay the same."""
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), digest.alias("digest"))
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "digests")


def build_index(rows: DataFrame) -> DataFrame:
    """Index of the distinct digests of ``rows`` (see :func:`text_digests`),
    one row per bucket."""
    best = F.max(F.struct("id", "row")).alias("best")
    known = stored(rows.groupBy("digest").agg(best, F.count(F.lit(1)).alias("size")), "distinct-digests")
    buckets = max(1, -(-known.count() // BUCKET_DIGESTS))

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        levels, slots = build_hash(_words(group["digest"].tolist()))
        group = group.iloc[np.argsort(slots)]
        ids = [None if pd.isna(x) else int(x) for x in group["id"]]
        row = [key[0], [np.packbits(b).tobytes() for b in levels], b"".join(group["digest"]), ids, group["row"].tolist()]
        return pd.DataFrame([[*row, group["size"].tolist()]], columns=["bucket", "levels", "digests", "winners", "rows", "sizes"])

    flat = known.select(
        bucket_of("digest", buckets).alias("bucket"), "digest", F.col("best.id").cast("decimal(20,0)").alias("id"), "best.row", "size"
    )
    return stored(flat.groupBy("bucket").applyInPandas(build, INDEX), "digest-index")


def bucket_of(digest: str, buckets: int):
    return F.pmod(F.xxhash64(digest), F.lit(buckets)).cast("int")


def hot_texts(rows: DataFrame) -> DataFrame:
    """Digests with so many copies among ``rows`` that one task shouldn't get
    them all, and over how many ``parts`` to spread them."""
    most = max(NEAR_ROWS, int(rows.count() * HOT_SHARE))
    many = rows.groupBy("digest").count().filter(F.col("count") > most)
    return stored(many.select("digest", F.ceil(F.col("count") / most).cast("int").alias("parts")), "hot-texts")


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with the winner (``keep_id``, ``keep_row``) and ``group_size``
    that the index has for their digest; null where it has none."""
    buckets = index.agg(F.max("bucket")).first()[0]
    near = rows.groupBy("digest", F.floor(F.col("row") / NEAR_ROWS).alias("near")).agg(
        F.collect_list(F.struct("id", "row")).alias("copies")
    )
    bucket = bucket_of("digest", (buckets or 0) + 1).alias("bucket")
    hot = hot_texts(rows)
    part = F.coalesce(F.pmod(F.xxhash64("near"), "parts"), F.lit(0)).cast("int").alias("part")
    asked = near.join(F.broadcast(hot), "digest", "left").select(bucket, part, "digest", "copies")
    # Every part of a bucket needs its index.
    spread = hot.groupBy(bucket).agg(F.max("parts").alias("parts"))
    parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
    held = index.join(F.broadcast(spread), "bucket", "left").select(*index.columns, parts)
    both = asked.unionByName(held, allowMissingColumns=True)
    # The bucket's index comes first, then the digests that are looked up in it.
    dealt = both.repartition("bucket", "part").sortWithinPartitions("bucket", "part", F.col("digest").isNotNull())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, levels, held = None, [], {}
        for batch in batches:
            numbers = batch.column("bucket").to_numpy(zero_copy_only=False)
            is_index = np.asarray(batch.column("digest").is_null())
            cuts = np.flatnonzero(np.diff(numbers, prepend=numbers[:1] - 1) | np.concatenate([[1], np.diff(is_index)]))
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), batch.num_rows]):
                part = batch.slice(a, b - a)
                if is_index[a]:
                    one = part.to_pylist()[0]
                    bucket, held = one["bucket"], one
                    levels = [np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in one["levels"]]
                    continue
                digests = part.column("digest").to_pylist()
                slots = find_slots(levels, _words(digests)) if bucket == numbers[a] else np.full(b - a, -1)
                rows = [
                    s if s >= 0 and held["digests"][32 * s : 32 * s + 32] == d else None
                    for s, d in zip(slots.tolist(), digests)
                ]
                take = lambda name: pa.array([None if s is None else held[name][s] for s in rows], pa.int64())
                columns = [part.column("digest"), part.column("copies"), take("winners"), take("rows"), take("sizes")]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "copies", "keep_id", "keep_row", "group_size"])

    schema = "digest binary, copies array<struct<id:bigint,row:bigint>>, keep_id long, keep_row long, group_size long"
    found = dealt.mapInArrow(search, schema)
    return found.select(F.inline("copies").alias("id", "row"), "digest", "keep_id", "keep_row", "group_size")


def find_copies(rows: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per row of ``rows`` (see :func:`text_digests`): ``id``,
    ``digest``, the winner's ``keep_id``, ``group_size`` and ``kept``.

    With the index of an earlier corpus as ``history``, texts that it holds
    are repeats of its winners, and none of them is kept."""
    repeats = None
    if history is not None:
        found = stored(look_up(rows, history), "known-texts")
        repeats = found.filter("keep_row IS NOT NULL").withColumn("kept", F.lit(False))
        rows = found.filter("keep_row IS NULL").select("id", "digest", "row")
    out = look_up(rows, build_index(rows)).withColumn("kept", F.col("row") == F.col("keep_row"))
    return (out if repeats is None else out.unionByName(repeats)).drop("row", "keep_row")


def keep_winners(docs: DataFrame, winners: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id and text digest are in ``winners``
    (``id``, ``digest``), all columns kept; of rows equal in both, one stays."""
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = docs.select(whole, F.col(id_col).cast("long").alias("id"), digest)
    won = rows.join(winners, (rows["digest"] == winners["digest"]) & rows["id"].eqNullSafe(winners["id"]), "left_semi")
    # Only ids that occur more than once can leave repeated rows; the others needn't be grouped.
    repeated = docs.groupBy(F.col(id_col).cast("long").alias("id")).count().filter("count > 1").select("id")
    repeated = stored(repeated, "repeated-ids")
    if repeated.isEmpty():
        return won.select("doc.*")
    same = won["id"].eqNullSafe(repeated["id"])
    first = won.join(repeated, same, "left_semi").groupBy("id", "digest").agg(F.first("doc").alias("doc"))
    return won.join(repeated, same, "left_anti").select("doc.*").unionByName(first.select("doc.*"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without exact copies, all columns kept."""
    winners = find_copies(text_digests(docs, id_col, text_col)).filter("kept").select("id", "digest")
    return keep_winners(docs, winners, id_col, text_col)


def copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    found = find_copies(text_digests(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", digest)
