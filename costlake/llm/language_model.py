"""Score texts with a Brown class-based n-gram model trained on the corpus.

A word's probability is that of its class after the class of the word before
it, times that of the word within its class. Classes come from exchange
clustering, which moves words to the class that raises the likelihood of all
adjacent pairs the most, in two steps:

* Words that make up about one in ``CLASS_WORDS`` of the training text, and the
  endings of all others, are moved one by one until none moves. Their table of
  adjacent pairs has a fixed size and is all that reaches the driver.
* Then every other training word leaves its ending's class for the one that its
  own neighbours favour. Blocks of text send what class stood before and after
  each of their words to the ranges that add this up, so all words move at once
  and their number grows with the corpus.

Only words never seen in training keep the class of their ending. They share the
probability that words seen once have in training.

Every training text is counted, whole, and every text is scored. Words are told
apart by 64-bit hashes, lower-cased (A-Z) and end at white space; each text ends
with an end token. Null and empty texts are only that. Repeated rows count and
score as often as they occur. With no training text, all words are unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import stored
from .blocks import LOWER, slices, split_words, task_id
from .samples import held_out

CLASS_WORDS = 1000
ENDINGS = 256
CLASSES = 48
SWEEPS = 12
BLOCK_BYTES = 4 << 20

# How much likelier, as a natural logarithm, a word's neighbours must make
# another class than that of its ending.
MOVE_GAIN = 3.0

# Text whose words one range adds up, and words that it places at a time.
RANGE_BYTES = 32 << 20
PLACED_WORDS = 1 << 16

SPACES = bytes(32 if 9 <= b <= 13 else b for b in LOWER)


def _encode(docs: DataFrame) -> DataFrame:
    """Texts as blocks: ``codes`` number a block's distinct words in the order
    of their ``hashes``; ``often`` counts those that are frequent in it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = task_id()
        for batch in batches:
            for block in slices(batch, most=BLOCK_BYTES):
                words, at = split_words(block.column("text"), SPACES)
                coded = words.dictionary_encode()
                known = coded.dictionary.to_pylist()
                hashes = pd.util.hash_array(np.array([*known, None], object)[:-1], categorize=False)
                order = np.argsort(hashes)
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                codes = place[np.asarray(coded.indices)].astype("<i4")
                ending = np.array([int.from_bytes(w[-2:], "big") * 40503 >> 8 & ENDINGS - 1 for w in known], np.uint8)
                trained = codes[np.repeat(np.asarray(block.column("train")), np.diff(at))]
                counts = np.bincount(trained, minlength=len(order))
                hashes = hashes[order]
                often = np.flatnonzero(counts * 2 * CLASS_WORDS >= max(1, len(trained)))
                row = {
                    "block": number,
                    "ids": block.column("id").to_pylist(),
                    "train": block.column("train").to_pylist(),
                    "ends": at.astype("<i8").tobytes(),
                    "codes": codes.tobytes(),
                    "endings": ending[order].tobytes(),
                    "hashes": hashes.tobytes(),
                    "trained": len(trained),
                    "often": [{"hash": int(h), "n": int(n)} for h, n in zip(hashes[often].view("<i8"), counts[often])],
                }
                yield pa.RecordBatch.from_pylist([row], schema)
                number += 1

    kind = docs.schema["id"].dataType.simpleString()
    schema = pa.schema(
        [
            ("block", pa.int64()),
            ("ids", pa.list_(pa.int64() if kind == "bigint" else pa.string())),
            ("train", pa.list_(pa.bool_())),
            *((name, pa.binary()) for name in ("ends", "codes", "endings", "hashes")),
            ("trained", pa.int64()),
            ("often", pa.list_(pa.struct([("hash", pa.int64()), ("n", pa.int64())]))),
        ]
    )
    return docs.mapInArrow(
        encode,
        f"block long, ids array<{kind}>, train array<boolean>, ends binary, codes binary, endings binary, hashes binary, "
        "trained long, often array<struct<hash:bigint,n:bigint>>",
    )


def _symbols(row: dict, top: np.ndarray) -> np.ndarray:
    """The symbol of each distinct word of a block: its own if it is one of the
    ``top`` words (sorted hashes), else its ending's."""
    hashes = np.frombuffer(row["hashes"], "<u8")
    out = len(top) + np.frombuffer(row["endings"], np.uint8).astype(np.int64)
    if len(top):
        at = np.minimum(np.searchsorted(top, hashes), len(top) - 1)
        out = np.where(top[at] == hashes, at, out)
    return out


def _sequence(row: dict, symbol: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's texts as symbols with an end after each, the word numbers
    (-1 for an end), and each text's offset."""
    at, codes = np.frombuffer(row["ends"], "<i8"), np.frombuffer(row["codes"], "<i4").astype(np.int64)
    word = np.insert(codes, at[1:], -1)
    return np.where(word < 0, end, np.append(symbol, end)[word]), word, at + np.arange(len(at))


def _count_pairs(rows: DataFrame, size: int, symbols) -> np.ndarray:
    """How often each of ``size`` symbols follows each other one in the training
    texts. ``symbols`` gives a row's symbols, ends included, and its texts'
    offsets; the last symbol is the end of a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                symbol, at = symbols(row)
                before = np.concatenate([[size - 1], symbol[:-1]])
                train = np.repeat(np.array(row["train"], bool), np.diff(at))
                total += np.bincount((before * size + symbol)[train], minlength=size * size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(some, pa.int64()), "n": pa.array(total[some], pa.int64())})

    found = rows.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)
    out[np.asarray(found.column("pair"))] = np.asarray(found.column("n"))
    return out.reshape(size, size)


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Assign symbols to classes so that adjacent classes predict each other
    best. The last symbol, the end of a text, keeps a class of its own."""
    info = lambda x: x * np.log(np.maximum(x, 1))
    size = len(pairs)
    weight = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = [s for s in np.argsort(-weight, kind="stable").tolist() if s != size - 1]
    of = np.zeros(size, np.int64)
    of[order] = np.arange(size - 1) % (classes - 1)
    of[-1] = classes - 1
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for s in order:
            if not weight[s]:
                continue
            own = pairs[s, s]
            after = np.bincount(of, pairs[s], classes)
            before = np.bincount(of, pairs[:, s], classes)
            old = of[s]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            now = info(table)
            gain = (info(table + after) - now).sum(axis=1) + (info(table + before[:, None]) - now).sum(axis=0)
            d = np.diag(table)
            gain += info(d + after + before + own) + info(d) - info(d + after) - info(d + before)
            # How often each class comes first or second in a pair, the pairs with this symbol included.
            for total, more in ((table.sum(axis=1) + before, after.sum() + own), (table.sum(axis=0) + after, before.sum() + own)):
                gain -= info(total + more) - info(total)
            new = int(np.argmax(gain[:-1]))
            of[s] = new
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            moved += new != old
        if not moved:
            break
    return of


def class_gains(after: np.ndarray, before: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For words with the classes counted ``after`` and ``before`` them, how much
    each class but the last (the end of a text) raises the likelihood of all
    pairs: the exchange criterion for words that are rare beside their class."""
    smooth = table + 0.1
    pairs = np.log(smooth)
    size = np.log(smooth.sum(axis=1)) + np.log(smooth.sum(axis=0))
    return (after @ pairs.T + before @ pairs - before.sum(axis=1, keepdims=True) * size)[:, :-1]


def _place_words(blocks: DataFrame, ranges: int, top: np.ndarray, of: np.ndarray, table: np.ndarray) -> DataFrame:
    """Corpus-wide count and class of each block's words, range by range. The
    first row of a range also has its sums."""
    width = min(2**64 - 1, 2**64 // ranges + 1)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbol = _symbols(row, top)
                start = np.where(symbol < len(top), of[symbol] + CLASSES, of[symbol]).astype(np.uint8)
                text, word, at = _sequence(row, of[symbol], CLASSES - 1)
                used = np.repeat(np.array(row["train"], bool), np.diff(at)) & (word >= 0)
                before = np.concatenate([[CLASSES - 1], text[:-1]])[used]
                after = np.append(text[1:], CLASSES - 1)[used]
                slot = 2 * CLASSES * word[used]
                found, n = np.unique(np.concatenate([slot + before, slot + CLASSES + after]), return_counts=True)
                owner = found // (2 * CLASSES)
                sizes = np.bincount(owner, minlength=len(start)).astype(np.uint8)
                hashes = np.frombuffer(row["hashes"], "<u8")
                reached = (hashes // np.uint64(width)).astype(np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(reached)) + 1).tolist(), len(hashes)] if len(hashes) else []
                rows = []
                for a, b in zip(cuts, cuts[1:]):
                    x, y = np.searchsorted(owner, [a, b])
                    near = {"slots": (found[x:y] % (2 * CLASSES)).astype(np.uint8).tobytes(), "n": n[x:y].astype("<i4").tobytes()}
                    own = {"hashes": hashes[a:b].tobytes(), "start": start[a:b].tobytes(), "sizes": sizes[a:b].tobytes()}
                    rows.append({"block": row["block"], "range": int(reached[a])} | own | near)
                yield pa.RecordBatch.from_pylist(rows, sent)

    def place(group: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(x, kind) for x in group.column(name).to_pylist()]
        hashes = read("hashes", "<u8")
        words, word = np.unique(np.concatenate(hashes), return_inverse=True)
        word = word.astype(np.int32)
        start = np.zeros(len(words), np.uint8)
        start[word] = np.concatenate(read("start", np.uint8))
        owner = np.repeat(word, np.concatenate(read("sizes", np.uint8)))
        slots, n = np.concatenate(read("slots", np.uint8)), np.concatenate(read("n", "<i4"))
        total, new = np.zeros(len(words), "<i8"), start % CLASSES
        for a in range(0, len(words), PLACED_WORDS):
            b = min(len(words), a + PLACED_WORDS)
            here = np.flatnonzero((owner >= a) & (owner < b))
            key = (owner[here] - a).astype(np.int64) * 2 * CLASSES + slots[here]
            near = np.bincount(key, n[here], (b - a) * 2 * CLASSES).reshape(b - a, 2, CLASSES)
            total[a:b] = near[:, 0].sum(axis=1)
            gain = class_gains(near[:, 1], near[:, 0], table)
            best, own = gain.argmax(axis=1), new[a:b]
            better = gain.max(axis=1) - gain[np.arange(b - a), own] > MOVE_GAIN
            new[a:b] = np.where(better & (start[a:b] < CLASSES), best, own)
        sums = {
            "distinct": int((total > 0).sum()),
            "once": int((total == 1).sum()),
            "totals": np.bincount(new, total, CLASSES).astype(np.int64).tolist(),
        }
        ends = np.cumsum([len(h) for h in hashes])[:-1]
        back = zip(group.column("block").to_pylist(), np.split(total[word], ends), np.split(new[word], ends))
        rows = [
            {"block": block, "range": group.column("range")[0].as_py(), "counts": x.tobytes(), "classes": c.tobytes()} | (sums if i == 0 else {})
            for i, (block, x, c) in enumerate(back)
        ]
        return pa.Table.from_pylist(rows, placed)

    keys = [("block", pa.int64()), ("range", pa.int32())]
    sent = pa.schema([*keys, *((c, pa.binary()) for c in ("hashes", "start", "sizes", "slots", "n"))])
    sums = [("distinct", pa.int64()), ("once", pa.int64()), ("totals", pa.list_(pa.int64()))]
    placed = pa.schema([*keys, ("counts", pa.binary()), ("classes", pa.binary()), *sums])
    parts = blocks.select("block", "train", "ends", "codes", "endings", "hashes").mapInArrow(
        neighbours, "block long, range int, hashes binary, start binary, sizes binary, slots binary, n binary"
    )
    return parts.groupBy("range").applyInArrow(
        place, "block long, range int, counts binary, classes binary, distinct long, once long, totals array<bigint>"
    )


@dataclass
class WordModel:
    """Probabilities of words within their classes. ``endings``: the class of
    each ending; ``unseen``: what unseen words with it count for; ``totals``:
    what all words of each class count for."""

    endings: np.ndarray
    unseen: np.ndarray
    totals: np.ndarray
    tokens: int
    distinct: int
    texts: int

    def measure(self, row: dict) -> dict:
        """A block's texts as classes, with all of their scores but that of how
        classes follow each other."""
        parts = sorted(row["placed"] or [], key=lambda p: p["range"])
        count = np.frombuffer(b"".join(p["counts"] for p in parts), "<i8")
        ending = np.frombuffer(row["endings"], np.uint8)
        kind = np.where(count > 0, np.frombuffer(b"".join(p["classes"] for p in parts), np.uint8), self.endings[ending])
        inside = np.log10(np.where(count > 0, count, self.unseen[ending]) / self.totals[kind])
        text, word, at = _sequence(row, kind, CLASSES - 1)
        seen = np.append(count, self.texts)[word]
        base = np.log10((seen + 1) / (self.tokens + self.distinct + 1))
        add = lambda x: np.add.reduceat(x, at[:-1]).tolist()
        scores = {"n_known": add((seen > 0).astype(np.int64)), "base": add(base), "inside": add(np.append(inside, 0.0)[word])}
        return {"ids": row["ids"], "train": row["train"], "ends": at.astype("<i8").tobytes(), "classes": text.astype(np.uint8).tobytes()} | scores


def _classes(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["classes"], np.uint8).astype(np.int64), np.frombuffer(row["ends"], "<i8")


def classify_texts(docs: DataFrame) -> tuple[DataFrame, WordModel]:
    """Cluster the words of ``docs`` (``id``, ``text``, ``train``) and store all
    texts as classes (see :meth:`WordModel.measure`)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = stored(_encode(docs), "encoded-texts", compression="zstd")
    trained, texts = blocks.agg(F.sum("trained"), F.sum(F.size(F.filter("train", lambda t: t)))).first()
    trained, texts = trained or 0, texts or 0
    often = blocks.select(F.inline("often")).groupBy("hash").agg(F.sum("n").alias("n"))
    often = often.filter(F.col("n") * CLASS_WORDS >= max(1, trained)).collect()
    top = np.sort(np.array([r["hash"] for r in often], np.int64).view(np.uint64))

    def symbols(row: dict) -> tuple[np.ndarray, np.ndarray]:
        symbol, _, at = _sequence(row, _symbols(row, top), len(top) + ENDINGS)
        return symbol, at

    pairs = _count_pairs(blocks.select("train", "ends", "codes", "endings", "hashes"), len(top) + ENDINGS + 1, symbols)
    of = exchange(pairs)
    member = np.eye(CLASSES)[of]
    words = stored(_place_words(blocks, max(1, -(-size // RANGE_BYTES)), top, of, member.T @ pairs @ member), "word-classes", compression="zstd")
    sums = words.agg(F.sum("distinct"), F.sum("once"), *(F.sum(F.get("totals", F.lit(c))) for c in range(CLASSES))).first()
    distinct, once, *totals = (x or 0 for x in sums)
    rare = pairs.sum(axis=0)[len(top) : -1]
    unseen = max(once, 1) * (rare + 0.01) / (rare + 0.01).sum()
    endings = of[len(top) : -1]
    totals = np.array(totals, float) + np.bincount(endings, unseen, CLASSES)
    model = WordModel(endings, unseen, totals, trained + texts, distinct + (texts > 0), texts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([model.measure(row)], schema)

    kind = docs.schema["id"].dataType.simpleString()
    ids = pa.list_(pa.int64() if kind == "bigint" else pa.string())
    doubles = [(c, pa.list_(pa.float64())) for c in ("base", "inside")]
    schema = pa.schema(
        [("ids", ids), ("train", pa.list_(pa.bool_())), ("ends", pa.binary()), ("classes", pa.binary()), ("n_known", pa.list_(pa.int64())), *doubles]
    )
    back = words.groupBy("block").agg(F.collect_list(F.struct("range", "counts", "classes")).alias("placed"))
    joined = blocks.select("block", "ids", "train", "ends", "codes", "endings").join(back.hint("shuffle_hash"), "block", "left")
    columns = f"ids array<{kind}>, train array<boolean>, ends binary, classes binary, n_known array<bigint>, base array<double>, inside array<double>"
    return stored(joined.drop("block").mapInArrow(measure, columns), "classified-texts", compression="zstd"), model


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where ``train`` holds and score all of them: the id,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (add-one word
    frequencies) and ``score``, both log10 probabilities of the whole text."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), train.alias("train"))
    texts, model = classify_texts(rows)
    table = _count_pairs(texts.select("train", "ends", "classes"), CLASSES, _classes)
    # A class that was rarely seen leans on how often each class occurs at all.
    overall = (table.sum(axis=0) + 1e-3) / (table.sum() + 1e-3 * CLASSES)
    follows = np.log10((table + overall) / (table.sum(axis=1, keepdims=True) + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, at = _classes(row)
                steps = follows[np.concatenate([[CLASSES - 1], text[:-1]]), text]
                whole = np.array(row["inside"]) + np.add.reduceat(steps, at[:-1])
                numbers = {"n_tokens": np.diff(at), "n_known": row["n_known"], "base_score": row["base"], "score": whole}
                yield pa.RecordBatch.from_pydict({"id": row["ids"]} | numbers, schema)

    kind = rows.schema["id"].dataType.simpleString()
    numbers = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
    schema = pa.schema([("id", pa.int64() if kind == "bigint" else pa.string()), *numbers])
    out = texts.drop("train").mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return out.withColumn("train_tokens", F.lit(model.tokens).cast("long")).withColumnRenamed("id", id_col)


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = score_texts(docs, ~held_out(parts=7, part=2))
    kept = held_out(parts=7, part=2).alias("held_out")
    return found.select("doc_id", kept, "n_tokens", "n_known", "train_tokens", "base_score", "score")
