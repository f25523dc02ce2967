"""Trained operators: held-out accuracy, and defined results on odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from costlake.llm import language_id, language_model, toxicity
from costlake.llm.samples import held_out


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language_id.language_report(spark, sf001).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(docs, nothing):
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[4] == "en"
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(nothing)).collect()} == {"und"}


def test_many_short_texts_are_predicted_in_small_blocks(spark, monkeypatch):
    held = []
    profile = language_id.trigram_profile
    monkeypatch.setattr(language_id, "trigram_profile", lambda texts: held.append(len(texts)) or profile(texts))
    rows = [(i, ("the cat sat", "die Katze saß")[i % 2], ("en", "de")[i % 2]) for i in range(700)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sum(held) == 700 and max(held) <= language_id.BLOCK_TEXTS
    assert model.predict(pa.array(["the cat", "Katze"]))[0] == ["en", "de"]


def test_insults_are_found_with_other_endings_and_inserted_characters(spark):
    # Invented insults among invented words, for the test only.
    calm = "the morning train runs along a quiet river and people read their papers number"
    rows = [(i, f"{calm} {i}" + f" you {('grobnik', 'grobnika', 'zlatchek')[i % 3] if i % 2 else 'all'} there", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    new = [(1, f"{calm} grobniks"), (2, f"{calm} gro-b.nik"), (3, f"{calm} paper trains"), (4, None), (5, "")]
    found = {r.doc_id: r.toxicity for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert found[1] > 0.5 and found[2] > 0.5 and max(found[3], found[4], found[5]) < 0.5


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, sf001):
    found = language_model.language_model_report(spark, sf001).filter("held_out")
    score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.9 * base


def test_language_model_counts(docs, texts, nothing):
    rows = language_model.score_texts(docs, ~held_out(parts=7, part=2)).collect()
    kept = {r.doc_id: r.train for r in docs.select("doc_id", (~held_out(parts=7, part=2)).alias("train")).collect()}
    cut = lambda t: [*re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in t or "")), None]
    count = Counter(w for i, t in texts if kept[i] for w in cut(t))
    total = sum(count.values())
    want = sorted(
        (str(i), len(cut(t)), sum(count[w] > 0 for w in cut(t)), round(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in cut(t)), 4))
        for i, t in texts
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == want
    assert all(r.train_tokens == total and r.score < 0 for r in rows)
    assert language_model.score_texts(nothing, ~held_out()).count() == 0


def test_rare_words_are_placed_by_their_neighbours(spark):
    # Invented rare words. Half of either kind end alike: only their neighbours tell those apart.
    draw = random.Random(5)
    things, places = ([f"{kind}{i}{'xx' if i % 2 else kind * 2}" for i in range(2000)] for kind in ("k", "p"))
    rows = [" ".join(f"the {draw.choice(things)} of {draw.choice(places)}" for _ in range(100)) for _ in range(200)]
    right = " ".join(f"the {t} of {p}" for t, p in zip(things[1::2], places[1::2]))
    swapped = " ".join(f"the {p} of {t}" for t, p in zip(things[1::2], places[1::2]))
    docs = spark.createDataFrame([*enumerate(rows), (-1, right), (-2, swapped)], "doc_id long, text string")
    score = {r.doc_id: (r.score, r.base_score) for r in language_model.score_texts(docs, F.col("doc_id") >= 0).collect()}
    assert abs(score[-1][1] - score[-2][1]) < 1e-6 and score[-1][0] > score[-2][0] + 1000


def test_class_gains_rank_classes_as_the_likelihood_does():
    draw = np.random.default_rng(1)
    table = draw.integers(1000, 90_000, (6, 6)).astype(float)
    info = lambda x: (x * np.log(x)).sum()
    fit = lambda t: info(t) - info(t.sum(axis=0)) - info(t.sum(axis=1))
    after, before = draw.multinomial(9, np.ones(6) / 6, 20), draw.multinomial(9, np.ones(6) / 6, 20)
    for gains, a, b in zip(language_model.class_gains(after, before, table), after, before):
        exact = []
        for c in range(5):
            new = table.copy()
            new[c] += a
            new[:, c] += b
            exact.append(fit(new) - fit(table))
        assert np.allclose(np.subtract(gains, gains[0]), np.subtract(exact, exact[0]), atol=0.05)


def test_exchange_clustering_parts_words_that_follow_each_other():
    pairs = np.zeros((7, 7))
    pairs[:3, 3:6] = 10
    pairs[3:6, :3] = 10
    of = language_model.exchange(pairs, classes=3)
    assert len({*of[:3]}) == len({*of[3:6]}) == 1 and of[0] != of[3]
