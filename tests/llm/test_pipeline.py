"""The corpus pipeline over a small corpus with columns that have the names of its own,
and the reports that each operator gives of a folder of tables."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from costlake.llm import decontamination, exact_dedup, language_id, near_dedup, packing, repeats, secret_scan, token_files, toxicity

# Insults and clean words are made up for the test.
TOXIC = ["grobnix", "flurpwit"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n, prose(n, 60) + (f" {TOXIC[n % 2]} {TOXIC[1 - n % 2]}" if n % 4 == 0 else ""), n % 4 == 0) for n in range(200)]
    labels = [(n, 1, int(t)) for n, _, t in rows]
    question = prose(900, 20)
    clean = prose(901, 100)
    rows += [(300, clean, 0), (301, clean, 0), (302, clean + " more", 0), (303, question + " " + prose(902, 50), 0), (304, None, 0), (305, "", 0)]
    docs = spark.createDataFrame([(i, t, "en", "web", 0.5, "x") for i, t, _ in rows], "doc_id long, text string, lang string, source string, toxicity double, doc string")
    docs.repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_drops_what_it_should_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        dropped.append({r.doc_id for r in docs.select("doc_id").collect()} - ids)
        docs = kept
    toxic, exact, near, contaminated = dropped
    assert toxic == set(range(0, 200, 4))
    assert exact == {300, 304} and len(near & {301, 302}) == 1 == len(near)
    assert contaminated == {303}


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert len({r.doc_id for r in packed}) == 206 - 50 - 2 - 1 - 1
    assert all(r.ids_crc32 == zlib.crc32(r.tokens) for r in packed)


REPORTS = {
    secret_scan.secret_report: ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    decontamination.contamination_report: ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    packing.packed_sequences: ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
    exact_dedup.copy_report: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    token_files.token_file_index: ["doc_id", "start", "n_tokens", "ids_crc32"],
    near_dedup.near_duplicate_report: ["doc_id", "class_id", "class_size", "kept"],
    repeats.repeat_report: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    toxicity.toxicity_report: ["doc_id", "held_out", "score", "predicted"],
    language_id.language_report: ["doc_id", "held_out", "lang_pred", "score"],
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_reports_cover_every_document(spark, folder, report):
    found = report(spark, folder)
    assert found.columns[: len(REPORTS[report])] == REPORTS[report]
    rows = found.collect()
    assert {r.doc_id for r in rows} == {*range(200), *range(300, 306)} and len(rows) == 206
    by_id = {r.doc_id: r for r in rows}
    if "held_out" in found.columns:
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    nothing = hashlib.sha256(b"").hexdigest()
    for column in ("base_sha256", "items_sha256", "text_sha256", "kept_sha256"):
        if column in found.columns:
            assert by_id[304][column] == by_id[305][column] == nothing
    if report is decontamination.contamination_report:
        assert by_id[303].items_sha256 == hashlib.sha256(b"q1").hexdigest() and by_id[303].n_hit == 20


def test_labels_of_texts_without_words_teach_nothing(spark):
    docs = spark.createDataFrame([(1, " "), (2, None), (3, "\n"), (4, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 0)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert [r.toxicity < 0.5 for r in toxicity.score(docs, model).collect()] == [True] * 4
    assert toxicity.score(docs.limit(0), model).count() == 0
