"""Resampling, source mixing and spelling variants against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from costlake.llm import importance, mixing, near_dedup, spelling
from costlake.llm.running import with_total_before
from pyspark.sql import functions as F

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


# ------------------------------------------------------------------ resampling


def features(text: str | None) -> list[int]:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_resampling_draws_what_a_full_sort_draws(spark, docs, texts):
    target = [texts[3][1], None, "", "c d Ünïcode"]
    corpus, goal = Counter(), Counter()
    for _, text in texts:
        corpus.update(features(text))
    for text in target:
        goal.update(features(text))
    s, t = sum(corpus.values()) + 10_000, sum(goal.values()) + 10_000
    gain = [math.floor(1000 * math.log((goal[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(10_000)]
    rows = []
    for i, text in texts:
        found = features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    drawable = sorted((r for r in rows if r[1] >= 57), key=lambda r: (-r[3], r[0]))
    ranks = defaultdict(list)
    for n, r in enumerate(drawable[: len(drawable) * 60 // 100]):
        ranks[r].append(n + 1)
    want = Counter((*r, ranks[r].pop() if ranks[r] else None) for r in rows)
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=60)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(tuple(r) for r in got.collect()) == want


def test_resampling_an_empty_table(spark, docs, nothing):
    assert importance.resample(nothing, docs).count() == 0
    assert importance.resample(docs, nothing).filter("rank IS NOT NULL").count() == 0


@pytest.mark.parametrize("k", [1, 2, 250, 499, 500])
def test_selection_finds_the_kth_key(spark, k):
    draw = random.Random(k)
    rows = [(draw.randint(0, 9), draw.randint(0, 60)) for _ in range(500)]
    found = importance.kth_key(spark.createDataFrame(rows, "score long, tie long"), k)
    assert found == sorted(rows, key=lambda r: (-r[0], r[1]))[k - 1]


# ---------------------------------------------------------------------- mixing


def test_targets_share_what_full_sources_leave():
    assert mixing.targets([100, 100, 100], [3, 1, 2], 450) == [200, 250 / 3, 500 / 3]
    assert mixing.targets([10, 0, 1000], [1, 1, 1], 600) == [20, 0, 580]
    assert mixing.targets([10, 10], [1, 1], 40) == [20, 20]
    assert mixing.targets([], [], 0) == []


@pytest.fixture(scope="module")
def sourced(spark):
    draw = random.Random(5)
    names = ["web", "web", "web", "Buch", "news", None, "émission", "void"]
    rows = []
    for i in range(400):
        name = draw.choice(names)
        rows.append((i, None if name == "void" else "w x \t" * draw.randint(0, 200), name, 1))
    rows += [(7, "one two", "web", 1), (7, "one two", "web", 1), (None, "a\nb c", None, 1), (900, "long " * 30_000, "news", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_mix_meets_its_targets_in_every_stretch(sourced):
    docs, mix = mixing.mix_sources(sourced, block_words=50)
    rows, pieces = docs.collect(), sorted(mix.collect(), key=lambda p: (p.slot, p.offset))
    size, target = Counter(), {r.source: r.target for r in rows}
    for r in rows:
        size[r.source] += r.size
    assert all(r.source_size == size[r.source] for r in rows)
    assert len(rows) == sourced.count() and len(target) == 6
    taken, documents = Counter(), Counter()
    for p in pieces:
        taken[p.source] += p.length
        documents[p.source, p.place] += p.length
    assert all(taken[s] == int(t) for s, t in target.items())
    words = {(r.source, r.place): r.size for r in rows if r.size}
    assert all(n <= 2 * words[at] for at, n in documents.items())
    # Each slot is one source's, filled without gaps.
    end = {}
    for p in pieces:
        assert p.offset == end.get(p.slot, (0, p.source))[0] and p.source == end.get(p.slot, (0, p.source))[1]
        end[p.slot] = (p.offset + p.length, p.source)
    # Any stretch of slots holds each source in proportion, but for a few slots.
    order = [end[s][1] for s in sorted(end)]
    for source, words_wanted in target.items():
        share = words_wanted / sum(target.values())
        assert all(abs(order[:n].count(source) - share * n) <= 5 for n in range(0, len(order), 25))


def test_mix_is_the_same_again_and_takes_no_words_from_empty_tables(spark, sourced, docs, nothing):
    again = [sorted(tuple(r) for r in mixing.mix_sources(sourced.repartition(n))[1].collect() if r.id is not None) for n in (2, 5)]
    assert again[0] == again[1]
    assert mixing.mix_sources(docs)[0].count() == docs.count()
    for part in mixing.mix_sources(nothing):
        assert part.count() == 0


def test_running_totals_over_several_tasks(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("n")).repartition(5)
    found = with_total_before(rows, [F.desc("id")], "n", "total").collect()
    assert all(r.total == sum(i % 7 for i in range(r.id + 1, 1000)) for r in found) and len(found) == 1000


# -------------------------------------------------------------------- spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def vocabulary() -> Counter:
    """Words over a small alphabet, so that many are near each other."""
    draw = random.Random(11)
    words = {"".join(draw.choice("abÉé") for _ in range(draw.randint(6, 10))) for _ in range(700)}
    words |= {"a" * n for n in range(6, 14)} | {"straßenbahn", "strassenbahn", "straßenbahnen"}
    chain = {"variant": 2, "variants": 25, "variantes": 300}
    return Counter({w: draw.choice([1, 2, 3, 25, 40, 500]) for w in sorted(words)} | chain)


@pytest.mark.parametrize("group_words", [20_000, 10])
def test_spelling_variants(spark, vocabulary, group_words):
    rows = [(None, 0), ("", 0), ("x" * 5000 + " " + "x" * 5001 + " 日本語", 0), ("x" * 5000 + "-" + "x" * 5001, 0)]
    rows += [(f" {w.upper() if w.isascii() else w}1" * n, 0) for w, n in vocabulary.items()]
    docs = spark.createDataFrame(rows, "text string, word int").repartition(4)
    known = {w: n for w, n in vocabulary.items() if len(w) >= 7 and n >= 2} | {"x" * 5000: 2, "x" * 5001: 2}
    near = {w: [v for v in known if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in known}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-known[v], v), default=None)
        if best and known[best] >= 10 * known[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    got = spelling.spelling_variants(docs, group_words=group_words).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(root(w) != form[w] for w in form)


def test_spelling_without_words(spark, nothing):
    assert spelling.spelling_variants(nothing).count() == 0


# ------------------------------------------------------------- near duplicates


def shingles(text: str) -> Counter:
    words = WORD.findall(text.translate(LOWER))
    return Counter(" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_classes(texts: list[str]) -> list[set[int]]:
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = (sets[i] & sets[j]).total()
            if shared >= 0.8 * (sets[i].total() + sets[j].total() - shared):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    return sorted(({i for i, r in enumerate(root) if r == c} for c in set(root)), key=min)


def family(seed: int, texts: int, edits: tuple[int, int]) -> list[str]:
    """Texts with a common base, each with words of its own in some places."""
    draw = random.Random(seed)
    base = [f"w{draw.randint(0, 500)}" for _ in range(150)]
    found = []
    for n in range(texts):
        words = [*base]
        for at in draw.sample(range(150), draw.randint(*edits)):
            words[at] = f"own{n}x{at}"
        found.append(" ".join(words))
    return found


@pytest.mark.parametrize("group_texts", [1000, 40])
def test_near_duplicates_equal_a_search_of_all_pairs(spark, monkeypatch, group_texts):
    monkeypatch.setattr(near_dedup, "GROUP_TEXTS", group_texts)
    texts = family(1, 90, (0, 9)) + family(2, 60, (4, 5)) + [" ".join(["again"] * n) for n in (40, 44, 48, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = defaultdict(set)
    for r in near_dedup.near_duplicates(docs).collect():
        found[r.class_id].add(r.id)
    want = brute_force_classes(texts)
    assert 10 < len(want) < 140
    assert sorted(found.values(), key=min) == want


@pytest.mark.parametrize("texts", [100, 200, 400])
def test_texts_sent_for_comparison_grow_with_the_texts(spark, monkeypatch, texts):
    sent, kept = [], near_dedup.stored

    def count(df, name, **options):
        df = kept(df, name, **options)
        if name in ("likely-pairs", "undecided-texts"):
            sent.append(df.count())
        return df

    monkeypatch.setattr(near_dedup, "stored", count)
    # Five changed words leave a similarity of about 0.75 between any two.
    docs = spark.createDataFrame(list(enumerate(family(3, texts, (5, 5)))), "doc_id long, text string")
    near_dedup.near_duplicates(docs).collect()
    assert sum(sent) <= (3 + near_dedup.BANDS) * texts
