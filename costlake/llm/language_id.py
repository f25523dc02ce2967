"""Predict a text's language with error-correcting output codes.

Each language has a codeword. For every bit of the code, one linear classifier
over hashed byte trigrams predicts the bit; the language whose codeword loses
least, counting each bit by the classifier's margin, is chosen. A wrong bit or
two doesn't change the result, and two codewords at nearly the same loss mark
the text as ambiguous.

The classifiers are fitted on a bounded sample (``SAMPLE_TEXTS`` per language),
whole texts of which are read; all texts are predicted, whole. Null texts and
texts without a letter are ``und`` with score 0, and so is every text if there
is nothing to learn from. Ties go to the language first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import LOWER, raw_bytes, slices
from .samples import held_out, sample_per_label

SAMPLE_TEXTS = 500
FEATURES = 4096
RIDGE = 0.01

# Texts that are held as dense profiles at a time: their bytes and their number.
BLOCK_BYTES = 2 << 20
BLOCK_TEXTS = 256

# Two languages whose probabilities are this near make a text ambiguous.
AMBIGUOUS = 0.1
UNKNOWN = "und"


def trigram_profile(texts: pa.Array) -> np.ndarray:
    """Square roots of each text's hashed trigram counts, scaled to length 1."""
    data, at = raw_bytes(texts)
    n = len(texts)
    d = np.frombuffer(data.tobytes().translate(LOWER), np.uint8).astype(np.uint32)
    if len(d) < 3:
        return np.zeros((n, FEATURES))
    code = (d[:-2] * np.uint32(0x9E3779B1) ^ d[1:-1] * np.uint32(0x85EBCA6B) ^ d[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    owner = np.repeat(np.arange(n), np.diff(at))[: len(code)]
    inside = np.arange(len(code)) + 3 <= at[owner + 1]
    counts = np.bincount((owner * FEATURES + code)[inside], minlength=n * FEATURES).reshape(n, FEATURES)
    root = np.sqrt(counts)
    return root / np.maximum(np.sqrt(counts.sum(axis=1, keepdims=True)), 1)


def codewords(languages: int) -> np.ndarray:
    """A code of +1 and -1 with one row per language: every way to split up to
    seven languages in two, or the best spread of several random codes."""
    if languages <= 7:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        return np.where((splits >> np.arange(languages)[:, None]) & 1, 1.0, -1.0)
    draw = np.random.default_rng(languages)
    bits = 16 * int(np.ceil(np.log2(languages)))
    codes = [draw.choice([-1.0, 1.0], (languages, bits)) for _ in range(50)]
    return min(codes, key=lambda c: np.abs(c @ c.T - bits * np.eye(languages)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its probability and whether it is ambiguous."""
        margin = trigram_profile(texts) @ self.weights
        loss = np.stack([np.maximum(0, 1 - margin * code).sum(axis=1) for code in self.codes], axis=1)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        best = loss.argmin(axis=1)
        order = np.sort(share, axis=1)
        unsure = order[:, -1] - order[:, -2] < AMBIGUOUS if len(self.languages) > 1 else np.zeros(len(best), bool)
        return [self.languages[i] for i in best], share.max(axis=1), unsure


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel | None:
    """Fit one classifier per bit on a sample of ``docs``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = sample_per_label(rows.filter("text IS NOT NULL"), "lang", SAMPLE_TEXTS, "id").select("text", "lang").toArrow()
    known = np.array(sample.column("lang").to_pylist(), dtype=object)
    if not len(known):
        return None
    languages = sorted(set(known))
    codes = codewords(len(languages))
    # Each language counts alike, however many texts it has.
    number = np.searchsorted(languages, known)
    weight = np.sqrt(1 / np.bincount(number))[number, None]
    # Sums over blocks of texts: their size depends on neither texts nor languages.
    products, target, at = np.zeros((FEATURES, FEATURES)), np.zeros((FEATURES, codes.shape[1])), 0
    for batch in sample.select(["text"]).to_batches():
        for block in slices(batch, most=BLOCK_BYTES, rows=BLOCK_TEXTS):
            part = slice(at, at + len(block))
            x = weight[part] * trigram_profile(block.column(0))
            products += x.T @ x
            target += x.T @ (weight[part] * codes[number[part]])
            at = part.stop
    products[np.diag_indices(FEATURES)] += RIDGE * len(languages) / len(known)
    return LanguageModel(languages, codes, np.linalg.solve(products, target))


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its id, ``lang_pred``, ``score`` and ``ambiguous``."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch, most=BLOCK_BYTES, rows=BLOCK_TEXTS):
                texts = block.column("text")
                if model is None:
                    found, score, unsure = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
                else:
                    found, score, unsure = model.predict(texts)
                for i, text in enumerate(texts.to_pylist()):
                    if not text or not any(map(str.isalpha, text)):
                        found[i], score[i], unsure[i] = UNKNOWN, 0.0, False
                columns = [block.column("id"), pa.array(found), pa.array(score), pa.array(unsure)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score", "ambiguous"])

    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = read.schema["id"].dataType.simpleString()
    out = read.mapInArrow(predict, f"id {kind}, lang_pred string, score double, ambiguous boolean")
    return out.withColumnRenamed("id", id_col)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs.filter(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
