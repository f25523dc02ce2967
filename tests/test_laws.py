"""Forecast and budget laws on series built by hand, and invariants of the
ledger and reports on the sample exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import daily_usage, ledger_of
from costlake.plans import checks, forecasts, presets, reports, tables
from costlake.settings import RunSettings


def days_before(as_of: dt.date, n: int) -> list[dt.date]:
    return [as_of - dt.timedelta(days=k) for k in range(1, n + 1)]


def test_flat_series_grows_through_the_origin_fit(spark):
    # A flat 100 a day still shows a slope, as the through-origin fit defines it.
    as_of = dt.date(2025, 12, 30)
    led = ledger_of(spark, daily_usage(days_before(as_of, 90), 100.0))
    r = presets.forecast_next_month(led, as_of=as_of, history_days=90).collect()[0]
    assert r.daily_growth_rate == pytest.approx(1.676, abs=1e-4)
    assert r.avg_daily_cost_base == 100.0
    lin = forecasts.linear_forecast(led, as_of=as_of).collect()
    assert sum(x.days_in_month for x in lin) == 91


def test_budget_runway_law(spark):
    as_of = dt.date(2024, 10, 24)
    led = ledger_of(spark, daily_usage(days_before(as_of, 40), 100.0))
    r = presets.check_budget_runway(led, as_of=as_of, monthly_budget=2750.0).collect()[0]
    assert r.month_to_date_spend == 2300.0
    assert r.days_remaining_in_month == 8
    assert r.forecasted_month_end_total == 3100.0
    assert r.projected_variance == -350.0
    assert r.days_until_budget_exhausted == 4


def test_runway_on_the_first_of_a_month_has_no_month_to_date(spark):
    as_of = dt.date(2024, 11, 1)
    led = ledger_of(spark, daily_usage(days_before(as_of, 40), 100.0))
    r = presets.check_budget_runway(led, as_of=as_of, monthly_budget=2750.0).collect()[0]
    assert r.month_to_date_spend is None and r.forecasted_month_end_total is None
    assert r.days_remaining_in_month == 30


def test_gapped_series_skips_missing_days_in_moving_average(spark):
    as_of = dt.date(2025, 12, 30)
    days = [as_of - dt.timedelta(days=k) for k in (1, 3, 5)]
    rows = daily_usage(days[:1], 30.0) + daily_usage(days[1:2], 20.0) + daily_usage(days[2:], 10.0)
    out = {r.usage_date: r for r in reports.daily_trend(ledger_of(spark, rows), as_of=as_of).collect()}
    assert out[days[0]].seven_day_avg == 20.0
    assert out[days[2]].seven_day_avg == 10.0


def test_anomaly_needs_a_baseline(spark):
    as_of = dt.date(2025, 12, 30)
    base = daily_usage(days_before(as_of, 20)[1:], 10.0)
    spike = daily_usage([as_of - dt.timedelta(days=1)], 80.0)
    out = reports.cost_anomalies(ledger_of(spark, base + spike), as_of=as_of).collect()
    assert [(r.usage_date, r.anomaly_severity) for r in out] == [(as_of - dt.timedelta(days=1), "High Anomaly")]


def test_ledger_keeps_every_billing_row_and_its_cost(spark, sf001):
    s = RunSettings()
    billing = tables.billing(spark, sf001)
    led = tables.ledger(spark, sf001, s)
    assert led.count() >= billing.count()
    # Repeated price tiers are the only source of extra rows: with the
    # snapshot made unique the ledger has exactly one row per billing row.
    from costlake.operators.ledger import build_ledger, price_tiers

    tiers = price_tiers(tables.prices(spark, sf001), s.price_date).dropDuplicates(["sku_id", "start_usage_amount"])
    uniq = build_ledger(billing, tiers, tables.regions(spark, sf001), account_id="A", provider="P")
    assert uniq.count() == billing.count()
    total = uniq.agg(F.sum("ContractedCost")).first()[0]
    raw = billing.agg(F.sum(F.col("cost").cast("decimal(27,9)"))).first()[0]
    assert total == raw


def test_reports_ignore_partitioning(spark, sf001):
    s = RunSettings()
    a = reports.spend_overview(tables.ledger(spark, sf001, s), as_of=s.as_of)
    billing = tables.billing(spark, sf001).repartition(13)
    b = reports.spend_overview(tables.ledger_from(spark, billing, sf001, s), as_of=s.as_of)
    assert sorted(a.collect()) == sorted(b.collect())


def test_checks_hold_on_the_sample(spark, sf001):
    s = RunSettings()
    led = tables.ledger(spark, sf001, s)
    cats = {r.ChargeCategory: r for r in checks.check_charge_categories(led, as_of=s.as_of).collect()}
    assert max(cats, key=lambda c: cats[c].total_cost) == "usage"
    pricing = {r.PricingCategory for r in checks.check_pricing_categories(led, as_of=s.as_of).collect()}
    assert pricing <= {"standard", "committed"}
    assert {r.tag_type for r in checks.check_tags(led, as_of=s.as_of).collect()} == {
        "label",
        "system_label",
        "project_label",
        "tag",
    }
    credits = checks.check_credits(led, as_of=s.as_of).collect()
    assert all(r.total_credit_amount <= 0 for r in credits if r.total_credit_amount is not None)


def test_cluster_conf_sizes_shuffle_from_input(spark):
    from costlake.settings import TARGET_PARTITION_BYTES, cluster_conf

    conf = cluster_conf(100 * 1024**4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // TARGET_PARTITION_BYTES
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(cluster_conf(1)["spark.sql.shuffle.partitions"]) == 200


def test_least_squares_trend_keeps_a_flat_series_flat(spark):
    as_of = dt.date(2025, 12, 30)
    led = ledger_of(spark, daily_usage(days_before(as_of, 90), 100.0))
    r = presets.forecast_next_month(led, as_of=as_of, trend="ols").collect()[0]
    assert r.daily_growth_rate == 0.0 and r.forecasted_cost == 3100.0
    lin = forecasts.linear_forecast(led, as_of=as_of, trend="ols").collect()
    assert sum(x.forecasted_cost for x in lin) == pytest.approx(9100.0)


def test_least_squares_trend_follows_a_line(spark):
    as_of = dt.date(2025, 12, 30)
    days = days_before(as_of, 60)
    rows = [r for d in days for r in daily_usage([d], 200.0 - 2.0 * (as_of - d).days)]
    led = ledger_of(spark, rows)
    r = presets.forecast_next_month(led, as_of=as_of, trend="ols").collect()[0]
    assert r.daily_growth_rate == pytest.approx(2.0)
    # Day as_of + k costs 200 + 2k; January 2026 is k = 2..32.
    assert r.forecasted_cost == pytest.approx(sum(200.0 + 2.0 * k for k in range(2, 33)))


def test_dedupe_tags_counts_a_row_once_per_value(spark):
    from builders import charge

    row = charge(labels=[{"key": "team", "value": "core"}], credits=None)
    led = ledger_of(spark, [row])
    as_of = dt.date(2025, 12, 5)
    twice = presets.get_cost_by_tag(led, as_of=as_of, tag_key="team").collect()
    once = presets.get_cost_by_tag(led, as_of=as_of, tag_key="team", dedupe_tags=True).collect()
    assert [(r.tag_value, r.total_cost) for r in twice] == [("core", 20.0)]
    assert [(r.tag_value, r.total_cost) for r in once] == [("core", 10.0)]


def test_dedupe_prices_keeps_one_row_per_tier(spark):
    from builders import charge, price_row

    prices = [price_row("SKU-1", [(0.0, 0.7)], taxonomy=["B"]), price_row("SKU-1", [(0.0, 0.6)], taxonomy=["A"])]
    from costlake.operators.ledger import price_tiers
    from builders import prices_df

    tiers = price_tiers(prices_df(spark, prices), dt.date(2025, 12, 15), dedupe=True).collect()
    assert [(t.sku_id, float(t.account_currency_amount), t.product_taxonomy) for t in tiers] == [("SKU-1", 0.6, ["A"])]
    assert len(ledger_of(spark, [charge()], prices).collect()) == 2


def test_seasonal_fan_out_repeats_each_month_per_month_of_last_year(spark):
    as_of = dt.date(2025, 12, 30)
    days = [dt.date(2024, m, 10) for m in range(1, 13)] + [dt.date(2025, m, 10) for m in range(1, 13)]
    rows = [r for i, d in enumerate(days) for r in daily_usage([d], 100.0 + i)]
    led = ledger_of(spark, rows)
    matched = forecasts.seasonal_forecast(led, as_of=as_of).collect()
    assert [r.month_number for r in matched] == [1, 2, 3, 4, 5, 6]
    fanned = forecasts.seasonal_forecast(led, as_of=as_of, fan_out=True).collect()
    assert len(fanned) == 72
    first = [r for r in fanned if r.month_number == 1]
    assert len(first) == 12
    # With the month matched, January's base is January 2024's cost (100).
    g = matched[0].forecasted_cost / 100.0
    assert sorted(r.forecasted_cost for r in first)[0] == pytest.approx(100.0 * g, abs=0.01)
