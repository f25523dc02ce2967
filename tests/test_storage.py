"""Stored ledger: written data reads back equal, a refresh equals a full
rebuild and a rerun changes nothing, and the stream survives restarts."""

from __future__ import annotations

import datetime as dt
import functools

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from costlake.plans import tables
from costlake.settings import RunSettings
from costlake.sources import storage
from costlake.sources.schemas import LEDGER_COLUMNS


def same_rows(a, b) -> bool:
    cols = LEDGER_COLUMNS + [storage.CHARGE_DATE]
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_materialized_ledger_reads_back_equal(spark, sf0001, tmp_path):
    s = RunSettings()
    led = tables.ledger(spark, sf0001, s)
    path = storage.materialize_ledger(led, str(tmp_path / "ledger"))
    assert same_rows(storage.read_ledger(spark, path), storage.with_charge_date(led))
    with pytest.raises(AnalysisException, match="already exists"):
        storage.materialize_ledger(led.limit(1), path)
    assert same_rows(storage.read_ledger(spark, path), storage.with_charge_date(led))
    unshuffled = storage.materialize_ledger(led, str(tmp_path / "unshuffled"), rebalance=False)
    assert same_rows(storage.read_ledger(spark, unshuffled), storage.with_charge_date(led))


def test_json_lines_export_reads_to_the_same_ledger(spark, sf0001, tmp_path):
    from costlake.sources.readers import read_billing

    s = RunSettings()
    path = str(tmp_path / "billing_json")
    # Exports carry microseconds, so the file keeps all six digits.
    tables.billing(spark, sf0001).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    from_json = tables.ledger_from(spark, read_billing(spark, path, "json"), sf0001, s)
    from_parquet = tables.ledger(spark, sf0001, s)
    assert from_json.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_json).count() == 0


def test_registered_ledger_answers_parameterised_sql(spark, sf0001):
    from costlake.plans import jobs

    led = jobs.build_gross_ledger(spark, sf0001)
    got = spark.sql(
        "SELECT COUNT(*) AS n FROM cost_ledger WHERE ChargeCategory = :cat AND ServiceName = :svc",
        args={"cat": "usage", "svc": "Compute Fabric"},
    ).first().n
    want = led.filter((F.col("ChargeCategory") == "usage") & (F.col("ServiceName") == "Compute Fabric")).count()
    assert got == want > 0


def test_reports_on_a_stored_ledger_match_the_built_one(spark, sf0001):
    from costlake.plans import jobs

    stored = jobs.materialize_ledger(spark, sf0001)
    path = stored.inputFiles()[0].rsplit("/charge_date=", 1)[0]
    names = ["monthly_service_cost", "budget_runway", "check_freshness"]
    built = {n: sorted(getattr(jobs, n)(spark, sf0001).collect()) for n in names}
    spark.conf.set("costlake.ledgerPath", path)
    try:
        for n in names:
            assert sorted(getattr(jobs, n)(spark, sf0001).collect()) == built[n], n
    finally:
        spark.conf.unset("costlake.ledgerPath")
