"""Score texts for toxicity with a subsequence string kernel.

Two words are alike if they share subsequences of three characters, which may
have gaps; each skipped character halves what a subsequence counts. So a slur
with inserted characters, or with another ending, stays near the slur itself.
A support vector machine separates words in the space that the kernel spans
over a set of landmark words (Nyström's method). A sentence is as toxic as its
worst word and a text as its worst sentence.

Only texts are labelled, not their words. Training starts from the words that
set toxic texts apart, takes each toxic text's worst word as an example and the
worst words of clean texts as counter-examples, and repeats. At most about
``SAMPLE_TEXTS`` texts of each label are used for it; all texts are scored,
whole. Null, empty and wordless texts get the score of a text whose worst word
is like no landmark, as does every text if one of the two labels is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .blocks import LOWER, raw_bytes, slices, split_words
from .samples import held_out, sample_per_label

SAMPLE_TEXTS = 1500
LANDMARKS = 300

# Words held as dense vectors at a time while training.
DENSE_WORDS = 64
ROUNDS = 6

# Largest step between characters of a subsequence, and the factor per skipped one.
REACH = 3
DECAY = 0.5

# Numbers that three symbols of five bits can form.
SIZE = 1 << 15

# White space separates words; punctuation inside them stays.
SPACES = bytes(32 if 9 <= b <= 13 else b for b in LOWER)

# Symbols: 0 begins a word, a-z are 1-26, digits and punctuation 27, bytes of other letters 28-31.
_SYMBOLS = np.array([b - 96 if 97 <= b <= 122 else 28 + b % 4 if b > 127 else 27 for b in range(256)], np.int32)


def subsequences(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """The subsequences of three symbols: the words they are in, their numbers, their weight."""
    data, at = raw_bytes(words)
    symbols = np.insert(_SYMBOLS[data], at[:-1], 0)
    owner = np.repeat(np.arange(len(words)), np.diff(at) + 1)
    for a in range(1, REACH + 1):
        for b in range(1, REACH + 1):
            n = max(0, len(symbols) - a - b)
            same = np.flatnonzero(owner[:n] == owner[a + b :])
            yield owner[same], symbols[same] << 10 | symbols[same + a] << 5 | symbols[same + a + b], DECAY ** (a + b - 2)


def norms(words: pa.Array) -> np.ndarray:
    """Length of each word's vector, its subsequences taken as distinct."""
    square = sum(np.bincount(w, minlength=len(words)) * weight**2 for w, _, weight in subsequences(words))
    return np.sqrt(np.maximum(square, 1))


def vectors(words: pa.Array) -> np.ndarray:
    """Words as dense vectors of their subsequences, so that the kernel of two
    words is their product."""
    out = np.zeros(len(words) * SIZE, np.float32)
    for word, code, weight in subsequences(words):
        np.add.at(out, word * SIZE + code, np.float32(weight))
    out = out.reshape(-1, SIZE)
    out /= norms(words)[:, None].astype(np.float32)
    return out


def separate(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps.
    The last weight is the bias. Both classes count alike."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 1 / max(1, (y > 0).sum()), 1 / max(1, (y < 0).sum())) * len(y) / 2 * cost
    weights, active = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(30):
        a, s = x[active], share[active]
        weights = np.linalg.solve((a * s[:, None]).T @ a + np.eye(x.shape[1]), (a * s[:, None]).T @ y[active])
        now = y * (x @ weights) < 1
        if (now == active).all():
            break
        active = now
    return weights


@dataclass
class ToxicityModel:
    """``weights`` of subsequences and ``bias`` give a word's margin; ``scale``
    turns a text's two worst words and a constant into log odds."""

    weights: np.ndarray
    bias: float
    scale: np.ndarray

    def margins(self, words: pa.Array) -> np.ndarray:
        total, square = np.zeros(len(words)), np.zeros(len(words))
        for word, code, weight in subsequences(words):
            total += np.bincount(word, self.weights[code], len(words)) * weight
            square += np.bincount(word, minlength=len(words)) * weight**2
        return total / np.sqrt(np.maximum(square, 1)) + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        words, at = split_words(texts, SPACES)
        coded = words.dictionary_encode()
        worst = worst_words(self.margins(coded.dictionary)[np.asarray(coded.indices)], at, self.bias)
        return 1 / (1 + np.exp(-np.clip(worst @ self.scale[:2] + self.scale[2], -500, 500)))


def worst_word(margin: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The position of the highest margin in each text that has words."""
    full = at[:-1][np.diff(at) > 0]
    top = np.repeat(np.maximum.reduceat(margin, full), np.diff(np.append(full, len(margin))))
    place = np.flatnonzero(margin == top)
    return place[np.searchsorted(place, full)]


def worst_words(margin: np.ndarray, at: np.ndarray, least: float) -> np.ndarray:
    """The two highest margins of different words in each text; ``least`` where there are fewer."""
    out, full = np.full((len(at) - 1, 2), least), np.flatnonzero(np.diff(at))
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    for k in (0, 1):
        if len(full):
            out[full, k] = np.maximum.reduceat(margin, at[full])
            margin = np.where(margin >= out[owner, k], least, margin)
    return out


def one_answer(toxic: np.ndarray) -> ToxicityModel:
    """The model for examples of one label or none: all texts are toxic, or none is."""
    return ToxicityModel(np.zeros(SIZE), 0.0, np.array([0.0, 0.0, 5.0 if len(toxic) and toxic.all() else -5.0]))


def fit(texts: pa.Array, toxic: np.ndarray, clean_share: float) -> ToxicityModel:
    """Train on labelled texts. ``clean_share`` is how many texts of the corpus
    each clean one stands for, in relation to a toxic one. Unless texts of both
    labels have words, there is nothing to tell them apart by."""
    words, at = split_words(texts, SPACES)
    worded = toxic[np.diff(at) > 0]
    if worded.all() or not worded.any():
        return one_answer(worded)
    coded = words.dictionary_encode()
    known, word = coded.dictionary, np.asarray(coded.indices)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(at))
    pairs = np.unique(owner * np.int64(len(known)) + word)
    seen = [np.bincount((pairs % len(known))[toxic[pairs // len(known)] == t], minlength=len(known)) for t in (0, 1)]
    del words, pairs
    expected = seen[0] * toxic.sum() / max(1, (~toxic).sum())
    margin = (seen[1] - expected) / np.sqrt(expected + 1)
    order = np.argsort(-margin, kind="stable")
    landmarks = np.concatenate([order[: LANDMARKS // 2], order[LANDMARKS // 2 :][-(LANDMARKS // 2) :]])
    basis = vectors(known.take(pa.array(landmarks)))
    value, vector = np.linalg.eigh(basis @ basis.T)
    strong = value > 1e-4 * value.max()
    # Landmark kernels times this are coordinates whose products approximate the kernel.
    whiten = basis.T @ (vector[:, strong] / np.sqrt(value[strong])).astype(np.float32)
    del basis
    counter = np.zeros(0, np.int64)
    places, examples = {}, []
    full = np.flatnonzero(np.diff(at))
    for _ in range(ROUNDS):
        worst = word[worst_word(margin[word], at)]
        example = np.unique(worst[toxic[full]])
        counter = np.unique(np.concatenate([counter, worst[~toxic[full]]]))
        both = np.concatenate([example[~np.isin(example, counter)], counter])
        new = np.array([w for w in both.tolist() if w not in places], np.int64)
        for i in range(0, len(new), DENSE_WORDS):
            part = new[i : i + DENSE_WORDS]
            places.update(zip(part.tolist(), range(len(places), len(places) + len(part))))
            examples.append(vectors(known.take(pa.array(part))) @ whiten)
        x = np.concatenate(examples)[[places[w] for w in both.tolist()]]
        plane = separate(x, np.where(np.isin(both, counter), -1.0, 1.0))
        model = ToxicityModel(whiten @ plane[:-1], float(plane[-1]), np.zeros(3))
        margin = model.margins(known)
    level = np.column_stack([worst_words(margin[word], at, model.bias), np.ones(len(texts))])
    weight = np.where(toxic, 1.0, clean_share)
    for _ in range(50):  # logistic regression by Newton steps
        p = 1 / (1 + np.exp(-np.clip(level @ model.scale, -30, 30)))
        slope = (level * (weight * p * (1 - p))[:, None]).T @ level + 0.01 * np.eye(3)
        model.scale = model.scale + np.linalg.solve(slope, level.T @ (weight * (toxic - p)) - 0.01 * model.scale)
    return model


def train(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> ToxicityModel:
    """Fit on a bounded sample of the texts that ``labels`` (id, ``toxic``) covers."""
    known = labels.select(F.col(id_col).alias("id"), (F.col("toxic") == 1).alias("toxic")).filter("id IS NOT NULL")
    sizes = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    sample = sample_per_label(known, "toxic", SAMPLE_TEXTS, "id")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(sample), "id").orderBy("id").toArrow()
    toxic = np.array(rows.column("toxic").to_pylist(), bool)
    if toxic.all() or not toxic.any():
        return one_answer(toxic)
    each = {k: n / min(n, SAMPLE_TEXTS) for k, n in sizes.items() if k is not None}
    return fit(rows.column("text").combine_chunks(), toxic, each[False] / each[True])


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a ``toxicity`` from 0 to 1; all columns are kept."""
    read = docs.select("*", F.col(text_col).alias("__text"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch, "__text"):
                level = pa.array(model.score(block.column("__text")))
                yield pa.RecordBatch.from_arrays([*block.columns[:-1], level], [*block.schema.names[:-1], "toxicity"])

    return read.mapInArrow(rate, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that the model finds toxic, all columns kept."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return score(docs.select(whole, F.col(text_col).alias("text")), model).filter("toxicity < 0.5").select("doc.*")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    read = lambda table: spark.read.parquet(f"{tables_dir}/{table}.parquet")
    docs = read("documents").select("doc_id", "text")
    found = score(docs, train(docs, read("labels").filter(~held_out())))
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), predicted)
