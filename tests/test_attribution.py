"""Amortized commitments, hierarchy totals, list prices and tag spellings: laws
that must hold, and cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import billing_df, charge, price_row, prices_df, ts
from costlake.operators.ledger import effective_cost
from costlake.plans import attribution, billing, tables


def in_project(project: str | None, cost: float, covered: float = 0.0, **over) -> dict:
    credits = [{"name": "c", "amount": -covered, "full_name": None, "id": None, "type": "COMMITTED_USAGE_DISCOUNT"}] if covered else []
    return charge(cost=cost, credits=credits, project={**charge()["project"], "id": project} if project else None, **over)


def fee(project: str, cost: float, **over) -> dict:
    return in_project(project, cost, sku={"id": "F", "description": "Commitment v1: cores"}, **over)


# ------------------------------------------------------------ commitment fees


def test_fees_move_to_covered_usage(spark):
    rows = [fee("payer", 0.01), in_project("a", 5.0, 2.0), in_project("b", 5.0, 2.0), in_project(None, 1.0), fee("payer", 7.0, currency="EUR")]
    projects = attribution.project_commitments(billing_df(spark, rows))
    got = [tuple(r)[2:] for r in attribution.amortize_commitments(projects).collect()]
    assert got == [
        ("EUR", "payer", 7.0, 0.0, 0.0, 7.0),
        ("USD", None, 1.0, 0.0, 0.0, 1.0),
        ("USD", "a", 3.0, 0.0, 0.01, 3.01),
        ("USD", "b", 3.0, 0.0, 0.01, 3.01),
        ("USD", "payer", 0.01, 0.01, 0.0, 0.0),
    ]


def test_every_row_is_written_and_bills_stay_the_same(spark, odd):
    raw = tables.billing(spark, odd)
    charges = attribution.amortized_charges(raw, attribution.project_commitments(raw)).cache()
    assert charges.columns == [*raw.columns, "amortized_cost"] and charges.count() == raw.count()
    bill = [F.date_format("usage_start_time", "yyyy-MM"), "billing_account_id", "currency"]
    change = F.sum("amortized_cost").cast("double") - F.coalesce(F.sum(effective_cost()), F.lit(0)).cast("double")
    assert charges.groupBy(*bill).agg(F.abs(change).alias("d")).agg(F.max("d")).first()[0] < 1e-8
    assert not charges.filter(F.col("amortized_cost") != F.coalesce(effective_cost(), F.lit(0))).isEmpty()


# ------------------------------------------------------------------ hierarchy


def test_totals_add_up_through_the_hierarchy(spark, odd):
    rows = attribution.hierarchy_costs(tables.billing(spark, odd)).collect()
    inside = defaultdict(float)
    for r in rows:
        if r.path:
            inside[r.month, tuple(r.path[1:])] += r.total_cost
    for r in rows:
        assert abs(r.total_cost - r.own_cost - inside[r.month, tuple(r.path)]) < 0.01 * (len(rows) + 2)


def test_costs_are_converted_and_unusable_rates_counted(spark):
    up = lambda *names: {**charge()["project"], "ancestors": [{"resource_name": n, "display_name": n and n.upper()} for n in names]}
    rows = [
        charge(cost=9.0, currency_conversion_rate=0.9, project=up("p", "org")),
        charge(cost=5.0, currency_conversion_rate=0.0, project=up("p", "org")),
        charge(cost=1.0, project=up(None, "org")),
        charge(cost=None, project=None),
    ]
    got = [tuple(r)[1:] for r in attribution.hierarchy_costs(billing_df(spark, rows)).collect()]
    assert got == [
        ([], None, 1, 0.0, 11.0, 1),
        (["org"], "ORG", 1, 0.0, 11.0, 1),
        ([None, "org"], None, 1, 1.0, 1.0, 0),
        (["p", "org"], "P", 1, 10.0, 10.0, 1),
    ]


# ---------------------------------------------------------------- list prices


def test_usage_is_valued_at_the_list_price_of_its_day(spark):
    prices = [
        price_row("SKU-1", [(0.0, 0.4)], dt.date(2025, 12, 1)),
        price_row("SKU-1", [(0.0, 0.7), (100.0, 0.1)], dt.date(2025, 12, 15)),
        price_row("SKU-1", [(0.0, 0.8)], dt.date(2025, 12, 15)),
        price_row("SKU-1", [(0.0, None)], dt.date(2025, 12, 20)),
        price_row("SKU-2", [], dt.date(2025, 12, 1)),
    ]
    days = [ts(2025, 11, 30, 23), ts(2025, 12, 1), ts(2025, 12, 14, 23), ts(2025, 12, 15), ts(2025, 12, 25)]
    rows = [charge(start=d) for d in days] + [charge(usage=None), charge(cost_type="Regular"), charge(price=None), charge(sku=None)]
    audit = lambda listed: [tuple(r) for r in billing.list_price_audit(billing_df(spark, rows), prices_df(spark, listed)).collect()]
    got = audit(prices)
    service = "Compute Fabric"
    assert got == [
        (dt.date(2025, 11, 1), service, "SKU-1", 1, 1, 0.0, 0.0, 0, 0.0),
        (dt.date(2025, 12, 1), service, None, 1, 1, 0.0, 0.0, 0, 0.0),
        (dt.date(2025, 12, 1), service, "SKU-1", 6, 2, 2.0, 2.4, 2, 0.2),
    ]
    assert audit([*prices, price_row("SKU-1", [(0.0, 9.0)], dt.date(2025, 12, 26))]) == got


# -------------------------------------------------------------- tag spellings


def tagged(key: str | None, value: str | None, cost: float = 1.0) -> dict:
    return charge(cost=cost, labels=[{"key": key, "value": value}], system_labels=None, tags=None, project=None)


def test_most_used_spelling_is_suggested(spark):
    composed = "équipe"
    rows = [tagged("team", "Data Core")] * 2 + [tagged("Team", "data_core"), tagged("team", "data--core "), tagged("Team", "ops", 0.005)]
    rows += [tagged(composed, "x"), tagged(unicodedata.normalize("NFD", composed), "x"), tagged(None, "x"), tagged("team", None)]
    pairs = attribution.tag_pairs_with_cost(billing_df(spark, rows))
    got = {tuple(r) for r in attribution.tag_spellings(pairs).collect()}
    # Of two spellings used alike, the first in code-point order is suggested.
    first, second = sorted([composed, unicodedata.normalize("NFD", composed)])
    assert got == {
        ("Team", "data_core", "team", "Data Core", 1, 1.0),
        ("team", "data--core ", "team", "Data Core", 1, 1.0),
        ("Team", "ops", "team", "ops", 1, 0.01),
        (second, "x", first, "x", 1, 1.0),
    }


@pytest.mark.parametrize("name", ["odd", "sf0001"])
def test_no_tags_are_left_once_renamed(spark, request, name):
    pairs = attribution.tag_pairs_with_cost(tables.billing(spark, request.getfixturevalue(name))).cache()
    new = attribution.tag_spellings(pairs).select("tag_key", "tag_value", "suggested_key", "suggested_value")
    assert not new.isEmpty()
    renamed = pairs.join(new, ["tag_key", "tag_value"], "left").select(
        F.coalesce("suggested_key", "tag_key").alias("tag_key"), F.coalesce("suggested_value", "tag_value").alias("tag_value"), "tagged_charges", "_cost", "_key", "_value"
    )
    assert attribution.tag_spellings(renamed).isEmpty()
