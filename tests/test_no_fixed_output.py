"""Jobs whose output is not fixed row for row: the learned forecast (held-out
accuracy on a series with a known shape), report packs (exact round trip of
each written report), validation and diagnosis (agreement with the checks
they run), and the repeatable sample of yesterday's rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costlake.plans import checks, insights, packs, tables
from costlake.settings import RunSettings


def test_learned_forecast_recovers_trend_and_weekday_pattern(spark):
    # Made-up daily costs: a trend plus a weekend bump, for two services.
    as_of = dt.date(2025, 12, 30)
    rows = []
    for k in range(1, 181):
        d = as_of - dt.timedelta(days=k)
        t = 180 - k
        weekend = 20.0 if d.weekday() >= 5 else 0.0
        rows.append(("Svc A", d, 50.0 + 0.5 * t + weekend))
        rows.append(("Svc B", d, 10.0))
    feats = spark.createDataFrame(rows, "ServiceName string, usage_date date, daily_cost double")
    out = insights.learned_cost_forecast(feats, as_of=as_of, horizon=14).collect()
    a = {r.forecast_date: r for r in out if r.ServiceName == "Svc A"}
    b = [r for r in out if r.ServiceName == "Svc B"]
    assert len(a) == 14 and len(b) == 14
    first = next(iter(a.values()))
    assert first.holdout_days == 28 and first.holdout_mape < 1.0
    for d, r in a.items():
        t = (d - (as_of - dt.timedelta(days=180))).days
        expected = 50.0 + 0.5 * t + (20.0 if d.weekday() >= 5 else 0.0)
        assert abs(r.forecast_cost - expected) / expected < 0.02
    assert all(abs(r.forecast_cost - 10.0) < 0.05 for r in b)


def test_validation_agrees_with_the_checks(spark, sf001, tmp_path):
    s = RunSettings()
    led = tables.ledger(spark, sf001, s)
    billing, prices = tables.billing(spark, sf001), tables.prices(spark, sf001)
    out = {
        r.check: r
        for r in packs.deployment_validation(
            led, billing, prices, as_of=s.as_of, price_date=s.price_date, work_dir=str(tmp_path)
        ).collect()
    }
    assert len(out) == 20
    diffs = [r.cost_difference for r in checks.reconcile_costs(led, billing, as_of=s.as_of).collect()]
    assert out["reconcile_costs"].passed == all(d is not None and abs(d) < 0.01 for d in diffs)
    assert out["check_row_counts"].passed


@pytest.mark.parametrize("back", [90, 40, 0])
def test_validation_fails_when_a_day_is_lost(spark, sf0001, tmp_path, back):
    s = RunSettings()
    led, billing = tables.ledger(spark, sf0001, s), tables.billing(spark, sf0001)
    start, prices = F.to_date("ChargePeriodStart"), tables.prices(spark, sf0001)
    run = lambda rows: packs.deployment_validation(
        rows, billing, prices, as_of=s.as_of, price_date=s.price_date, work_dir=str(tmp_path)
    ).filter("check = 'reconcile_costs'").first()
    out = run(led.filter(start != F.lit(s.as_of - dt.timedelta(days=back))))
    assert not out.passed and out.detail.endswith(", 1 days on one side only")


def test_diagnosis_counts_extra_ledger_rows(spark, sf001):
    s = RunSettings()
    led = tables.ledger(spark, sf001, s)
    billing = tables.billing(spark, sf001)
    diag = packs.cost_discrepancy_diagnosis(led, billing, as_of=s.as_of).collect()
    recon = {r.usage_date: r for r in checks.reconcile_costs(led, billing, as_of=s.as_of).collect()}
    for r in diag:
        assert r.extra_ledger_rows == r.ledger_rows - r.source_rows
        if r.finding == "reconciled":
            assert abs(recon[r.usage_date].cost_difference) < 0.01


def test_yesterday_sample_is_repeatable_and_real(spark, sf001):
    s = RunSettings()
    led = tables.ledger(spark, sf001, s)
    a = checks.yesterday_sample(led, as_of=s.as_of)
    assert a.collect() == checks.yesterday_sample(led, as_of=s.as_of).collect()
    day = s.as_of - dt.timedelta(days=1)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    pool = led.filter((F.col("ChargePeriodStart") >= F.lit(start)) & (F.col("ChargePeriodStart") < F.lit(start + dt.timedelta(days=1))))
    assert a.exceptAll(pool.select(*a.columns)).count() == 0
    assert a.count() == min(10, pool.count())
