"""Find near-duplicate texts with BagMinHash signatures.

A text is the multiset of its runs of five words (all words if it has fewer),
and two texts are linked if their weighted Jaccard similarity is 0.8 or more.
Each run of words has a Poisson process per power-of-two interval of its count;
a point falls on one register of the signature and counts if it lies below the
run's count in the text. Registers keep the earliest point, so two texts agree
in a register with a probability equal to their similarity, and a run's process
is followed only until it can't change any register.

Registers are banded, and texts that share a band are candidates. Copies of one
text take part once. In each group of candidates a text is first paired with the
most central text that it is likely linked to (the one that agrees with the most
others) and with those most like it, which are a few pairs per text. Pairs are
verified on their whole multisets, and links are joined into classes.

That decides most texts. Where a group still holds likely pairs between classes,
the texts of these pairs are brought together and all their similarities are
computed at once, as products of a matrix of texts by word runs. Only links that
join classes leave the task, so neither pairs nor rows grow with the square of a
group, and no text is given up because those most like it failed.

A pair at 0.8 shares no band with a probability of 3 in a million. Groups of
over ``GROUP_TEXTS`` texts or ``GROUP_RUNS`` word runs are compared in parts:
first each part with the group's most central text, then with every other part.

Words are lower-cased runs of digits, letters and non-ASCII characters. Null
texts count as empty; texts without words are near duplicates of equal texts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import stored
from .blocks import slices, split_words, task_id
from .exact_dedup import keep_winners

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 4
REGISTERS = BANDS * ROWS

GROUP_TEXTS = 1000
GROUP_RUNS = 1_000_000

# Share of equal registers from which a pair is verified; the standard error at
# the similarity sought is 0.04.
LIKELY = 0.64

# Most similar texts of a group that a text is first paired with.
NEAREST = 2

# Columns of the matrix of texts by word runs that are multiplied at once.
COLUMNS = 4096

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread numbers evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multisets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' distinct word runs, how often each occurs in its
    text, and which text it is of (ascending, hashes ascending within one)."""
    words, at = split_words(texts)
    coded = words.dictionary_encode()
    known = np.array([*coded.dictionary.to_pylist(), None], object)[:-1]
    word = pd.util.hash_array(known, categorize=False)[np.asarray(coded.indices)]
    size = np.diff(at)
    runs = np.where(size > 0, np.maximum(size - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(size)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + at[text]
    width = np.minimum(size[text], SHINGLE_WORDS)
    run = width.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        more = _mixed(run * _MIX + word[np.minimum(start + k, len(word) - 1)]) if len(word) else run
        run = np.where(k < width, more, run)
    order = np.lexsort((run, text))
    run, text = run[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (text[1:] != text[:-1])])) if len(run) else order
    return run[first], np.diff(np.append(first, len(run))), text[first]


def signatures(run: np.ndarray, count: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash: the earliest point of each register, for each text."""
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(run)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low, high = np.where(level > 0, 2.0 ** (level - 1), 0.0), 2.0**level
    seed, doc, weight = _mixed(run[owner] + level.astype(np.uint64) * _MIX), text[owner], count[owner]
    time = np.zeros(len(owner))
    register = np.full(texts * REGISTERS, np.inf)
    while len(seed):
        seed = _mixed(seed + _MIX)
        other = _mixed(seed ^ _MIX)
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 1) / 2**53) / (high - low)
        place = doc * REGISTERS + (other % np.uint64(REGISTERS)).astype(np.int64)
        counts = low + (high - low) * ((other >> np.uint64(11)).astype(float) / 2**53) < weight
        np.minimum.at(register, place[counts], time[counts])
        live = np.unique(doc)
        latest = np.zeros(texts)
        latest[live] = register.reshape(texts, REGISTERS)[live].max(axis=1)
        on = time < latest[doc]
        seed, doc, weight, time, low, high = (x[on] for x in (seed, doc, weight, time, low, high))
    return register.reshape(texts, REGISTERS)


def _sign(docs: DataFrame) -> DataFrame:
    """Each row's bands, a byte per register and its number of distinct word
    ``runs``, with a ``row`` number."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = task_id()
        for batch in batches:
            for block in slices(batch):
                n = block.num_rows
                run, count, text = multisets(block.column("text"))
                point = _mixed(signatures(run, count, text, n).view(np.uint64))
                band = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    band = _mixed(band * _MIX + point[:, k::ROWS])
                runs = np.bincount(text, minlength=n)
                bands = [b if r else [] for r, b in zip(runs, band.view(np.int64).tolist())]
                brief = [x.tobytes() for x in (point >> np.uint64(56)).astype(np.uint8)]
                rows = pa.array(np.arange(row, row + n), pa.int64())
                columns = [rows, block.column("id"), block.column("digest"), pa.array(bands, pa.list_(pa.int64())), pa.array(brief, pa.binary()), pa.array(runs, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "digest", "bands", "brief", "runs"])
                row += n

    return docs.mapInArrow(sign, "row long, id long, digest binary, bands array<long>, brief binary, runs long")


def _likely_pairs(groups: DataFrame) -> DataFrame:
    """Pairs worth verifying in each group of ``members`` (rank, row, brief), a
    few per text. If a group has more, its ``band`` comes in a row without a pair."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two, more = [], [], []
            for band, members in zip(batch.column("band").to_pylist(), batch.column("members")):
                members = sorted(members.as_py(), key=lambda m: (-m["rank"], m["row"]))
                members = list({m["row"]: m for m in members}.values())
                row, left = np.array([m["row"] for m in members]), False
                brief = np.frombuffer(b"".join(m["brief"] for m in members), np.uint8).reshape(-1, REGISTERS)
                for k in range(1, len(row)):
                    alike = (brief[:k] == brief[k]).mean(axis=1)
                    likely = np.flatnonzero(alike >= LIKELY)
                    found = {*likely[:1].tolist(), *likely[np.argsort(-alike[likely], kind="stable")[:NEAREST]].tolist()}
                    left |= len(found) < len(likely)
                    one += row[list(found)].tolist()
                    two += [int(row[k])] * len(found)
                if left:
                    more.append(band)
            none = [None] * len(more)
            columns = {"one": [*one, *none], "two": [*two, *none], "band": [None] * len(one) + more}
            yield pa.RecordBatch.from_pydict({name: pa.array(x, pa.int64()) for name, x in columns.items()})

    return groups.mapInArrow(pair, "one long, two long, band long").distinct()


def _first_groups(shared: DataFrame, ranked: DataFrame) -> DataFrame:
    """The texts of each band, large bands in parts that share the most central text."""
    known = shared.join(ranked, "row").select("band", "size", "row", F.struct("rank", "row", "brief").alias("member"))
    parts = F.ceil(F.col("size") / GROUP_TEXTS)
    dealt = known.select("band", F.pmod(F.xxhash64("row", "band"), parts).alias("part"), "member")
    large = known.filter(F.col("size") > GROUP_TEXTS).groupBy("band").agg(F.max("member").alias("member"), F.max(parts).alias("parts"))
    centre = large.select("band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "member")
    return dealt.unionByName(centre).groupBy("band", "part").agg(F.collect_list("member").alias("members"))


def _mixed_groups(shared: DataFrame, ranked: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts of each band that has several classes, large bands as all pairs (``a``, ``b``) of their parts."""
    placed = shared.join(ranked, "row").join(roots, "row", "left").withColumn("class", F.coalesce("root", "row"))
    sums = [F.min("class").alias("least"), F.max("class").alias("most"), F.count(F.lit(1)).alias("texts"), F.sum("runs").alias("all_runs")]
    share = F.greatest(F.col("texts") / GROUP_TEXTS, F.col("all_runs") / GROUP_RUNS)
    parts = F.when(share > 1, F.ceil(2 * share)).otherwise(F.lit(1)).cast("long")
    mixed = placed.groupBy("band").agg(*sums).filter("least <> most").select("band", parts.alias("parts"))
    dealt = placed.join(mixed, "band").withColumn("part", F.pmod(F.xxhash64("row", "band"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    met = dealt.select("band", "parts", "part", F.struct("row", "class", "brief").alias("member"), other).filter("parts = 1 OR part <> other")
    pair = F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")
    return met.groupBy("band", *pair).agg(F.collect_list("member").alias("members"))


def _undecided(groups: DataFrame) -> DataFrame:
    """The members of each group that are likely linked to one of another class."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, members = batch.select(["band", "a", "b"]).to_pylist(), batch.column("members")
            for key, group in zip(keys, members):
                group = group.as_py()
                row, kind = (np.array([m[c] for m in group]) for c in ("row", "class"))
                brief = np.frombuffer(b"".join(m["brief"] for m in group), np.uint8).reshape(-1, REGISTERS)
                chosen = np.zeros(len(row), bool)
                for k in range(1, len(row)):
                    likely = (kind[:k] != kind[k]) & ((brief[:k] == brief[k]).mean(axis=1) >= LIKELY)
                    chosen[:k] |= likely
                    chosen[k] |= likely.any()
                columns = {**{n: np.full(chosen.sum(), v) for n, v in key.items()}, "row": row[chosen], "class": kind[chosen]}
                yield pa.RecordBatch.from_pydict({n: pa.array(x, pa.int64()) for n, x in columns.items()})

    return groups.mapInArrow(choose, "band long, a long, b long, row long, class long")


def similar(run: np.ndarray, count: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Which of the multisets of :func:`multisets` are similar enough, as a matrix."""
    # A run that occurs three times is three members: the first, the second and the third.
    member = np.repeat(run, count)
    copy = np.arange(len(member)) - np.repeat(np.cumsum(count) - count, count)
    owner, size = np.repeat(text, count), np.bincount(text, count, texts)
    _, column, held = np.unique(_mixed(member + copy.astype(np.uint64) * _MIX), return_inverse=True, return_counts=True)
    common = held[column] > 1
    owner, column = owner[common], (np.cumsum(held > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((texts, texts))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        held_by = np.zeros((texts, COLUMNS), np.float32)
        held_by[owner[a:b], column[a:b] - low] = 1
        shared += held_by @ held_by.T
    return shared >= SIMILARITY * (size[:, None] + size - shared)


def _class_links(undecided: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between classes (``one``, ``two``) that have similar texts in one group."""

    def compare(group: pa.Table) -> pa.Table:
        kind = np.asarray(group.column("class"))
        run, count, text = multisets(group.column("text").combine_chunks())
        linked = similar(run, count, text, len(kind)) | (kind[:, None] == kind)
        least = kind
        while True:
            below = np.where(linked, least, np.iinfo(np.int64).max).min(axis=1)
            if (below == least).all():
                break
            least = below
        moved = least != kind
        return pa.table({"one": pa.array(kind[moved], pa.int64()), "two": pa.array(least[moved], pa.int64())})

    met = undecided.join(texts, "row").select("band", "a", "b", "class", "text")
    return met.groupBy("band", "a", "b").applyInArrow(compare, "one long, two long").distinct()


def linked_texts(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``row`` and ``root`` of the distinct texts that are linked to others."""
    banded = texts.select("row", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = stored(banded.join(sizes, "band"), "shared-bands")
    rank = shared.groupBy("row").agg(F.sum("size").alias("rank"))
    ranked = stored(rank.join(texts.select("row", "id", "digest", "brief", "runs"), "row"), "ranked-texts")
    # Both comparisons read the texts that share a band from here, not from the whole corpus.
    same = (ranked["digest"] == docs["digest"]) & ranked["id"].eqNullSafe(docs["id"])
    whole = stored(ranked.join(docs, same).select("row", "text"), "compared-texts", compression="zstd")
    ranked = ranked.select("row", "rank", "brief", "runs")
    found = stored(_likely_pairs(_first_groups(shared, ranked)), "likely-pairs")
    roots = components(verified(found.filter("band IS NULL").select("one", "two"), whole))
    # Parts of large bands haven't met each other yet.
    bands = found.select("band").filter("band IS NOT NULL").unionByName(shared.filter(F.col("size") > GROUP_TEXTS).select("band"))
    groups = _mixed_groups(shared.join(bands.distinct(), "band", "left_semi"), ranked, roots)
    undecided = stored(_undecided(groups), "undecided-texts")
    links = stored(_class_links(undecided, whole), "class-links")
    if links.isEmpty():
        return roots
    joined = components(links)
    later = joined.select(F.col("row").alias("root"), F.col("root").alias("later"))
    return roots.join(later, "root", "left").select("row", F.coalesce("later", "root").alias("root")).unionByName(joined)


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose whole texts (``row``, ``text``) are similar enough. Every
    text is sent to the texts that it is compared with, in parts of bounded size."""
    part = F.pmod(F.xxhash64("two"), F.lit(64))
    # Texts compared with many others share the work among several tasks.
    pairs = pairs.select("one", "two", part.alias("part"))
    asked = pairs.select("one", "part", F.col("two").alias("row"), F.lit(1).alias("member")).unionByName(
        pairs.select("one", "part", F.col("one").alias("row"), F.lit(0).alias("member")).distinct()
    )
    sent = asked.join(texts, "row").select("one", "part", "member", "row", "text")
    dealt = sent.repartition("one", "part").sortWithinPartitions("one", "part", "member")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, runs, counts = None, None, None
        for batch in batches:
            for block in slices(batch):
                run, count, text = multisets(block.column("text"))
                at = np.searchsorted(text, np.arange(block.num_rows + 1))
                member, one, row = (block.column(c).to_pylist() for c in ("member", "one", "row"))
                good = []
                for k, (a, b) in enumerate(zip(at[:-1], at[1:])):
                    if not member[k]:
                        first, runs, counts = one[k], run[a:b], count[a:b]
                        continue
                    place = np.minimum(np.searchsorted(runs, run[a:b]), len(runs) - 1)
                    shared = np.minimum(counts[place], count[a:b])[runs[place] == run[a:b]].sum()
                    if shared >= SIMILARITY * (counts.sum() + count[a:b].sum() - shared):
                        good.append((first, row[k]))
                found = np.array(good, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["one", "two"])

    return dealt.mapInArrow(check, "one long, two long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``row`` and ``root``, the smallest row it is linked to over any number
    of links. Links are replaced by links to smaller rows, alternately for the
    larger and the smaller neighbours of each row, until all lead to roots."""
    last, edges = None, stored(links, "links")
    while True:
        for larger in (True, False):
            both = edges.unionByName(edges.select(F.col("two").alias("one"), F.col("one").alias("two"))).filter("one <> two")
            least = both.groupBy("one").agg(F.least("one", F.min("two")).alias("least"))
            near = both.join(least, "one")
            if larger:
                moved = near.filter("two > one").select(F.col("two").alias("one"), F.col("least").alias("two"))
            else:
                below = near.filter("two < one").select(F.col("two").alias("one"), F.col("least").alias("two"))
                moved = below.unionByName(least.filter("least < one").select("one", F.col("least").alias("two")))
            edges = stored(moved.distinct().filter("one <> two"), "links")
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("one", "two"), F.lit(1 << 40)))).first())
        if now == last:
            return edges.select(F.col("one").alias("row"), F.col("two").alias("root"))
        last = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``digest``, ``class_id`` (the
    smallest id of its class), ``class_size`` and ``kept``, true for one row
    of each class, the one with the smallest id."""
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest")
    read = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), digest)
    rows = stored(_sign(read), "signatures")
    first = rows.groupBy("digest").agg(F.min("row").alias("row"))
    texts = stored(rows.join(first.select("row"), "row", "left_semi"), "distinct-texts")
    roots = linked_texts(texts, read)
    roots = first.join(roots, "row", "left").select("digest", F.coalesce("root", "row").alias("root"))
    placed = stored(rows.select("row", "id", "digest").join(roots, "digest"), "classes")
    best = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("best")
    classes = placed.groupBy("root").agg(best, F.count(F.lit(1)).alias("class_size"))
    kept = F.col("row") == F.col("best.row")
    return placed.join(classes, "root").select("id", "digest", F.col("best.id").alias("class_id"), "class_size", kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near duplicates, all columns kept."""
    winners = near_duplicates(docs, id_col, text_col).filter("kept").select("id", "digest")
    return keep_winners(docs, winners, id_col, text_col)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "class_size", "kept")
