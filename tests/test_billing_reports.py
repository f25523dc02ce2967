"""Invoices, chargeback, repeated charges, commitments, growth drivers and past
forecasts: laws that must hold, and cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from builders import billing_df, charge, ledger_of, ts
from costlake.plans import billing, jobs, packs, planning, presets, tables
from costlake.settings import RunSettings


def labelled(team: str | None, cost: float, **over) -> dict:
    project = {**charge()["project"], "labels": []}
    return charge(cost=cost, labels=[{"key": "team", "value": team}], project=project, **over)


# --------------------------------------------------------------------- invoices


def test_costs_and_credits_add_up_to_the_amount_due(spark, odd):
    for r in billing.invoice_statement(tables.billing(spark, odd)).collect():
        parts = r.usage_cost + r.tax_cost + r.adjustment_cost + r.error_cost + r.credits
        assert abs(parts - r.amount_due) < 0.03


def test_earlier_usage_is_judged_in_the_invoicing_zone(spark):
    rows = [charge(start=ts(2025, 12, 1, 7), cost=1.0), charge(start=ts(2025, 12, 1, 8), cost=2.0), charge(cost=4.0, invoice={"month": None})]
    found = billing.invoice_statement(billing_df(spark, rows)).collect()
    assert [(r.invoice_month, r.amount_due, r.earlier_usage, r.charges) for r in found] == [(None, 4.0, 0.0, 1), ("202512", 3.0, 1.0, 2)]


def test_an_impossible_invoice_month_fails(spark):
    with pytest.raises(Exception, match="(?i)month|parse"):
        billing.invoice_statement(billing_df(spark, [charge(invoice={"month": "202513"})])).collect()


# ------------------------------------------------------------------- chargeback


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_charged_cents_add_up_to_the_bill(spark, request, name):
    raw = tables.billing(spark, request.getfixturevalue(name))
    from costlake.operators.ledger import effective_cost

    month = F.date_format("usage_start_time", "yyyy-MM-01").alias("month")
    bill = {(str(r.month), r.currency): r.bill for r in raw.groupBy(month, "currency").agg(F.round(F.sum(effective_cost()), 2).alias("bill")).collect()}
    charged = defaultdict(int)
    for r in billing.team_chargeback(raw).collect():
        cents = round(r.charged_cost * 100)
        assert abs(cents / 100 - r.charged_cost) < 1e-9
        # Both parts are rounded by up to half a cent here.
        assert abs(r.charged_cost - r.direct_cost - r.shared_cost) < 0.0201
        charged[str(r.month), r.currency] += cents
    assert charged == {k: int(v * 100) for k, v in bill.items()}


def test_cents_that_do_not_divide_and_bills_without_teams(spark):
    rows = [labelled(t, 1.0) for t in "abc"] + [labelled(None, 0.01), labelled(None, 5.0, currency="EUR"), labelled("a", -1.0, currency="CHF")]
    got = [tuple(r)[1:] for r in billing.team_chargeback(billing_df(spark, rows)).collect()]
    assert got == [
        ("CHF", None, 0.0, 0.0, 0.0),
        ("CHF", "a", -1.0, 0.0, -1.0),
        ("EUR", None, 0.0, 5.0, 5.0),
        ("USD", "a", 1.0, 0.0, 1.01),
        ("USD", "b", 1.0, 0.0, 1.0),
        ("USD", "c", 1.0, 0.0, 1.0),
    ]


# ------------------------------------------------------------- repeated charges


def test_copies_are_set_apart_and_the_rest_has_none(spark, odd):
    raw = tables.billing(spark, odd)
    charges = billing.charges_once(raw)
    extra = billing.extra_copies(charges)
    clean = charges.drop("deliveries")
    assert extra.columns == clean.columns == raw.columns
    assert extra.count() > 0 and clean.count() == raw.distinct().count()
    together = clean.unionByName(extra)
    assert together.exceptAll(raw).isEmpty() and raw.exceptAll(together).isEmpty()
    assert billing.repeated_charges(billing.charges_once(clean)).isEmpty()


def test_one_very_frequent_charge_is_written_by_many(spark, monkeypatch):
    monkeypatch.setattr(billing, "COPIES", 100)
    same = charge(cost=0.5, credits=[{"name": "c", "amount": -0.0, "full_name": None, "id": None, "type": None}])
    signed = {**same, "credits": [{**same["credits"][0], "amount": 0.0}]}
    rows = billing_df(spark, [same, signed, {**same, "export_time": ts(2026, 1, 1)}])
    many = rows.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(1000)))).drop("_n")
    charges = billing.charges_once(many)
    assert [tuple(r) for r in billing.repeated_charges(charges).collect()] == [(dt.date(2025, 12, 1), "Compute Fabric", 2, 2998, 1499.0)]
    assert billing.extra_copies(charges).count() == 2998


def test_only_charges_that_may_be_repeated_are_shuffled(spark, monkeypatch):
    rows = [charge(cost=float(n)) for n in (1, 2, 2, 3, 3, 3)] + [charge(cost=None), charge(cost=None)]
    found = billing.charges_once(billing_df(spark, rows))
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()
    want = [(1.0, 1), (2.0, 2), (3.0, 3), (None, 2)]
    assert sorted(map(repr, ((r.cost, r.deliveries) for r in found.collect()))) == sorted(map(repr, want))
    monkeypatch.setattr(billing, "MAX_HASHES", 0)
    compared = billing.charges_once(billing_df(spark, rows))
    assert "LeftAnti" not in compared._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(repr, compared.collect())) == sorted(map(repr, found.collect()))


# ------------------------------------------------------------------ commitments


def test_best_commitment_equals_a_search_over_all_costs(spark):
    draw = random.Random(3)
    as_of, rows, costs = dt.date(2025, 12, 30), [], defaultdict(lambda: [0.0] * 90)
    for service in ("steady", "rare", "credited"):
        for day in range(90):
            if service == "rare" and day % 3:
                continue
            cost = draw.choice([1.0, 2.0, 2.5, 7.25]) * (-1 if service == "credited" else 1)
            date = as_of - dt.timedelta(days=90 - day)
            rows.append(charge(start=ts(date.year, date.month, date.day), cost=cost, service={"id": "s", "description": service}))
            costs[service][day] = max(cost, 0.0)
    saved = [{"name": "c", "amount": -4.0, "full_name": "c", "id": "c", "type": "COMMITTED_USAGE_DISCOUNT"}]
    rows.append(charge(start=ts(2025, 12, 1), cost=10.0, credits=saved, service={"id": "s", "description": "committed"}))
    got = {r.ServiceName: tuple(r)[1:] for r in planning.commitment_opportunities(ledger_of(spark, rows), as_of=as_of).collect()}
    assert set(got) == set(costs)
    for service, x in costs.items():
        saving = lambda c: sum(min(v, c) for v in x) - 90 * 0.6 * c
        best = max(sorted({0.0, *x}), key=lambda c: (round(saving(c), 6), -c))
        assert got[service] == (round(sum(x) / 90, 2), best, round(saving(best), 2), sum(v >= best for v in x) if best else None)


# --------------------------------------------------------------- growth drivers


def test_growth_is_split_into_its_causes(spark):
    def use(month: int, sku: str, quantity: float, cost: float) -> dict:
        usage = {"amount": float(quantity), "unit": "h", "amount_in_pricing_units": 1.0, "pricing_unit": "h"}
        return charge(start=ts(2025, month, 5), sku={"id": sku, "description": sku}, usage=usage, cost=cost)

    rows = [use(3, "old", 1, 5.0), use(3, "kept", 10, 20.0), use(4, "kept", 15, 45.0), use(4, "new", 1, 3.0), use(7, "kept", 1, 1.0)]
    found = planning.cost_growth_drivers(ledger_of(spark, rows)).collect()
    # 5 more hours at 2.00, then 15 hours at 1.00 more; no month follows April or precedes July.
    assert [tuple(r) for r in found] == [(dt.date(2025, 4, 1), "Compute Fabric", 25.0, 48.0, 23.0, 3.0, -5.0, 10.0, 15.0, 0.0, 0.0)]


def test_causes_add_up_to_the_change(spark, odd):
    for r in planning.cost_growth_drivers(tables.ledger(spark, odd)).collect():
        assert abs(sum(r[n] for n in planning.EFFECTS) - r.cost_change) < 0.04


# --------------------------------------------------------------- past forecasts


def test_later_exports_never_change_an_old_forecast(spark, sf001):
    as_of = RunSettings().as_of
    led = tables.ledger(spark, sf001)
    before = planning.forecast_vs_actual(led, as_of=as_of).collect()
    late = led.filter("ChargeCategory = 'usage'").withColumns({"x_ExportTime": F.lit(ts(2025, 12, 29)), "EffectiveCost": F.col("EffectiveCost") * 1})
    after = planning.forecast_vs_actual(led.unionByName(late.select(led.columns)), as_of=as_of).collect()
    forecasts = lambda rows: Counter((r.forecast_month, r.ServiceName, r.forecasted_cost, r.low_estimate, r.high_estimate) for r in rows)
    assert forecasts(before) == forecasts(after)
    assert sum(r.actual_cost for r in after) > 1.9 * sum(r.actual_cost for r in before)


# --------------------------------------------------------------- preset figures


def test_figures_are_what_the_presets_report(spark, sf0001, tmp_path):
    as_of = RunSettings().as_of
    led = tables.ledger(spark, sf0001)
    found = packs.preset_figures(led, jobs.CLOSE_LOOK, as_of=as_of, work_dir=str(tmp_path)).collect()
    want = Counter()
    for name, arguments in jobs.CLOSE_LOOK.items():
        report = getattr(presets, name)(led, as_of=as_of, **arguments)
        for row in report.collect():
            key = []
            for column in packs.PRESET_KEYS[name]:
                value = row[column]
                key += value if isinstance(value, list) else [None if value is None else str(value)]
            for column, kind in report.dtypes:
                if kind in ("double", "bigint", "int") and column not in packs.PRESET_KEYS[name]:
                    want[name, tuple(key), column, None if row[column] is None else float(row[column])] += 1
    assert Counter((r.preset, tuple(r.row_key), r.measure, r.value) for r in found) == want
    assert set(jobs.CLOSE_LOOK) == set(packs.PACKS["all"]) == {r.preset for r in found}


@pytest.mark.parametrize("name", [n for n, a in jobs.CLOSE_LOOK.items() if a])
def test_presets_refuse_numbers_that_are_not_positive(spark, sf0001, tmp_path, name):
    led = tables.ledger(spark, sf0001)
    for argument, value in jobs.CLOSE_LOOK[name].items():
        if not isinstance(value, str):
            with pytest.raises(ValueError):
                packs.preset_figures(led, {name: {argument: -1}}, as_of=RunSettings().as_of, work_dir=str(tmp_path))
