"""Published ledgers: a lasting name, whole switches, and what prices change."""

from __future__ import annotations

import pytest

from builders import charge, ledger_of, price_row, ts
from costlake.plans import checks, jobs, tables

COSTS = [charge(cost=1.0), charge(cost=2.0, start=ts(2025, 12, 3)), charge(cost=4.0, start=ts(2024, 1, 1))]


def total(df) -> float:
    return float(df.agg({"EffectiveCost": "sum"}).first()[0])


def test_a_rerun_replaces_the_stored_table(spark, sf0001):
    first = jobs.materialize_ledger(spark, sf0001).count()
    jobs.materialize_ledger(spark, sf0001)
    assert spark.table(jobs.STORED_LEDGER).count() == first > 0


def test_equal_prices_change_nothing(spark, sf0001):
    led = tables.ledger(spark, sf0001)
    for r in checks.compare_ledgers(led, led).collect():
        assert (r.old_rows, r.old_unpriced, r.old_cost, r.repriced) == (r.new_rows, r.new_unpriced, r.new_cost, 0)


def test_changed_missing_and_repeated_prices(spark):
    rows = [charge(sku={"id": s, "description": s}) for s in ("same", "moved", "gone", "twice")]
    one = lambda sku, amount: price_row(sku, [(0.0, amount)])
    old = ledger_of(spark, rows, [one("same", 1.0), one("moved", 1.0), one("gone", 1.0), one("twice", 1.0)])
    new = ledger_of(spark, rows, [one("same", 1.0), one("moved", 2.0), one("twice", 1.0), one("twice", 1.0)])
    assert [tuple(r) for r in checks.compare_ledgers(old, new).collect()] == [("Compute Fabric", 4, 5, 0, 1, 40.0, 50.0, 2)]


def test_reports_that_differ_fail(spark):
    a, b = spark.range(3), spark.range(4)
    checks.require_equal(a, a)
    for one, other in ((a, b), (b, a), (a, a.union(a))):
        with pytest.raises(ValueError, match="differ"):
            checks.require_equal(one, other)
