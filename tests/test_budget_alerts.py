"""Budget alerts depend on neither the order nor the batches of arriving files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import billing_df, charge, ts
from costlake.sources.schemas import BUDGET_SCHEMA
from costlake.streaming.budget_alerts import KNOWN_COST_SCHEMA, budget_alerts, known_cost, run_alerts_once

DEC = dt.date(2025, 12, 1)


@pytest.fixture(scope="module")
def budgets(spark):
    return spark.createDataFrame([(DEC, Decimal(100)), (dt.date(2025, 11, 1), None), (dt.date(2025, 10, 1), Decimal(5))], BUDGET_SCHEMA)


def exported(day: int, cost: float, **over) -> dict:
    return charge(start=ts(2025, 12, 1), export_time=ts(2025, 12, day), cost=cost, **over)


# 90 is reached on the 3rd, passed on the 4th; the credit of the 5th withdraws nothing.
DROPS = [
    [exported(2, 50.0), exported(2, 500.0, cost_type="tax")],
    [exported(4, 0.5), exported(6, 70.0)],
    [exported(3, 40.0), exported(5, -30.0)],
]
WANT = [(DEC, 90, dt.date(2025, 12, 4), 90.5, 100.0), (DEC, 100, dt.date(2025, 12, 6), 130.5, 100.0), (DEC, 110, dt.date(2025, 12, 6), 130.5, 100.0)]


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 0, 2]])
def test_alerts_ignore_arrival_order_and_restarts(spark, budgets, tmp_path, order):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "known", "checkpoint"))
    for n in order:
        billing_df(spark, DROPS[n]).repartition(2).write.mode("append").parquet(landing)
        alerts = run_alerts_once(spark, landing, budgets, out, ckpt, max_files_per_trigger=1)
    assert [tuple(r) for r in alerts.collect()] == WANT
    again = run_alerts_once(spark, landing, budgets, out, ckpt)
    assert [tuple(r) for r in again.collect()] == WANT


def test_a_batch_that_is_repeated_changes_nothing(spark, budgets):
    sums = known_cost(billing_df(spark, [r for drop in DROPS for r in drop])).selectExpr("*", "1L AS batch")
    old = spark.createDataFrame([(DEC, dt.date(2025, 12, 2), Decimal(9999), 0)], KNOWN_COST_SCHEMA)
    assert [tuple(r) for r in budget_alerts(sums.unionByName(sums).unionByName(old), budgets).collect()] == WANT
