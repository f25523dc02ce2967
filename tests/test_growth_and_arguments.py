"""Growing inputs, packs without a budget, two providers and presets with
arguments other than their defaults."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import charge, daily_usage, ledger_of, ts
from costlake.operators.broadcast import broadcast_if_small, row_count_once
from costlake.plans import forecasts, packs, presets, tables
from costlake.settings import RunSettings

AS_OF = dt.date(2025, 12, 15)


def test_a_grown_folder_is_counted_again(spark, tmp_path):
    path = str(tmp_path / "side")
    spark.range(5).write.parquet(path)
    assert row_count_once(spark.read.parquet(path)) == 5
    spark.range(1000).write.mode("append").parquet(path)
    assert row_count_once(spark.read.parquet(path)) == 1005


def test_a_side_above_the_bound_is_joined_without_a_hint(spark):
    side = spark.range(20)
    assert broadcast_if_small(side, 19) is side
    assert broadcast_if_small(side, 20) is not side


def test_each_provider_is_forecast_from_its_own_cost(spark):
    days = [dt.date(2025, m, 10) for m in (10, 11, 12)]
    small, large = (ledger_of(spark, daily_usage(days, cost)) for cost in (100.0, 9000.0))
    both = small.unionByName(large.withColumn("ProviderName", F.lit("Other Provider")))
    out = forecasts.amortized_forecast(both, as_of=AS_OF).filter("forecast_next_month IS NOT NULL").collect()
    assert {r.ProviderName: r.forecast_next_month for r in out} == {"Cloud Provider": 100.0, "Other Provider": 9000.0}


def test_engineering_pack_runs_without_a_budget_on_its_own_window(spark, sf0001, tmp_path):
    as_of = dt.date(2025, 7, 15)
    ledger = tables.ledger(spark, sf0001, RunSettings())
    assert packs.pack_start("engineering", as_of) == as_of - dt.timedelta(days=30)
    out = packs.report_pack(ledger, "engineering", as_of=as_of, out_dir=str(tmp_path)).collect()
    assert {r.report: r.rows for r in out} == {
        name: getattr(presets, name)(ledger, as_of=as_of).count() for name in packs.PACKS["engineering"]
    }


@pytest.mark.parametrize(("days_back", "cost"), [(3, 30.0), (10, 60.0)])
def test_preset_windows_and_keys(spark, days_back, cost):
    ledger = ledger_of(spark, [charge(start=ts(2025, 12, d), cost=10.0) for d in (6, 7, 8, 12, 13, 14)])
    assert presets.get_cost_by_region(ledger, as_of=AS_OF, days_back=days_back).first().total_cost == cost
    assert presets.get_cost_by_tag(ledger, as_of=AS_OF, tag_key="environment", days_back=days_back).first().total_cost == cost
    assert presets.get_cost_by_tag(ledger, as_of=AS_OF, tag_key="absent", days_back=days_back).count() == 0
    assert presets.get_daily_costs(ledger, as_of=AS_OF, days_back=days_back).count() == cost / 10
