"""Hand-computed ledger rows: credits, cost types, billing periods, resource
types, price ids, tags, commitments and the price join."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import charge, ledger_of, price_row, ts

from costlake.operators.ledger import billing_period, tier_text


def one(spark, **over):
    rows = ledger_of(spark, [charge(**over)]).collect()
    assert len(rows) == 1
    return rows[0]


def credit(amount, ctype="PROMOTION", full_name="promo", cid="c-1"):
    return {"name": ctype.lower(), "amount": amount, "full_name": full_name, "id": cid, "type": ctype}


@pytest.mark.parametrize(
    "cost,credits,expected",
    [
        (10.0, None, Decimal("10")),
        (10.0, [], Decimal("10")),
        (10.0, [credit(None), credit(-1.25)], Decimal("8.75")),
        (None, [credit(-1.0)], None),
        (4e-9, None, Decimal("4E-9")),
        (4e-9, [credit(-1e-9), credit(-1e-9)], Decimal("2E-9")),
    ],
)
def test_effective_cost_adds_credits_as_money(spark, cost, credits, expected):
    r = one(spark, cost=cost, credits=credits)
    assert r.EffectiveCost == expected
    assert r.BilledCost == (None if cost is None else Decimal(repr(cost)))


def test_net_ledger_bills_effective_cost(spark):
    r = ledger_of(spark, [charge(credits=[credit(-2.5)])], billed="net").collect()[0]
    assert r.BilledCost == r.EffectiveCost == Decimal("7.5")
    assert r.ContractedCost == Decimal("10")


@pytest.mark.parametrize(
    "cost_type,category,regular",
    [
        ("regular", "usage", True),
        ("REGULAR", "usage", False),
        ("Regular", "usage", False),
        ("tax", "tax", False),
        ("adjustment", "adjustment", False),
        ("rounding_error", "adjustment", False),
        ("unknown", "error", False),
        (None, "error", False),
    ],
)
def test_charge_category_ignores_case_but_usage_fields_do_not(spark, cost_type, category, regular):
    r = one(spark, cost_type=cost_type)
    assert r.ChargeCategory == category
    assert (r.ConsumedQuantity is not None) == regular
    assert (r.SkuId is not None) == regular
    assert (r.PricingCategory is not None) == regular
    assert (r.ListUnitPrice is not None) == regular


def test_correction_class_needs_any_adjustment_field(spark):
    assert one(spark, adjustment_info={"id": None, "description": None, "mode": "M", "type": None}).ChargeClass == "correction"
    assert one(spark, adjustment_info={"id": None, "description": None, "mode": None, "type": None}).ChargeClass is None
    assert one(spark, adjustment_info=None).ChargeClass is None


def test_billing_period_is_los_angeles_midnight_on_first_and_last_day(spark):
    # March 2024 starts in standard time and ends in daylight time.
    r = one(spark, invoice={"month": "202403"})
    assert r.BillingPeriodStart.replace(tzinfo=None) == dt.datetime(2024, 3, 1, 8, 0)
    assert r.BillingPeriodEnd.replace(tzinfo=None) == dt.datetime(2024, 3, 31, 7, 0)


def test_invalid_invoice_month_fails(spark):
    with pytest.raises(Exception):
        ledger_of(spark, [charge(invoice={"month": "2024-3"})]).collect()


@pytest.mark.parametrize(
    "global_name,expected",
    [
        ("//compute.cloudapis.example/projects/p1/zones/z1/instances/vm1", "compute.instances"),
        ("//storage.cloudapis.example/projects/_/buckets/b1", "storage.buckets"),
        ("//compute.cloudapis.example/projects/p1/regions/r1/commitments/c1", "compute.commitments"),
        ("//compute.cloudapis.example/projects/p1/global/images/i1", "compute.images"),
        ("bare-name", None),
        (None, None),
    ],
)
def test_resource_type_from_global_name(spark, global_name, expected):
    assert one(spark, resource={"name": "n", "global_name": global_name}).ResourceType == expected


@pytest.mark.parametrize("tier,text", [("0", "0"), ("100", "100"), ("0.5", "0.5"), ("1000.250", "1000.25")])
def test_sku_price_id_prints_the_tier_without_trailing_zeros(spark, tier, text):
    price = {"effective_price": "0.5", "tier_start_amount": tier, "unit": "hour", "pricing_unit_quantity": "1"}
    r = one(spark, price=price)
    assert r.SkuPriceId == f"Billing Account ID:0A0A0A-1B1B1B-2C2C2C, SKU ID: SKU-1, Price Tier Start Amount: {text}"


def test_sku_price_id_is_null_off_regular_rows_and_without_a_price(spark):
    assert one(spark, cost_type="tax").SkuPriceId is None
    assert one(spark, price=None).SkuPriceId is None


def test_tags_concatenate_four_sources_in_order_keeping_duplicates(spark):
    r = one(
        spark,
        labels=[{"key": "team", "value": "a"}, {"key": "team", "value": "a"}],
        system_labels=None,
        tags=[{"key": "team", "value": "a", "inherited": False, "namespace": "ns"}],
    )
    got = [(t.key, t.value, t.x_type, t.x_inherited, t.x_namespace) for t in r.Tags]
    assert got == [
        ("team", "a", "label", False, "n/a"),
        ("team", "a", "label", False, "n/a"),
        ("team", "core", "project_label", True, "n/a"),
        ("team", "a", "tag", False, "ns"),
    ]


def test_account_level_rows_have_no_project_tags_and_an_empty_project(spark):
    r = one(spark, project=None, labels=None, system_labels=None, tags=None)
    assert r.Tags == []
    assert r.x_Project.id is None


def test_first_commitment_credit_names_the_commitment(spark):
    credits = [
        credit(-1.0, "SUSTAINED_USAGE_DISCOUNT", "sud"),
        credit(-2.0, "COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE", "spend-cud-1"),
        credit(-3.0, "COMMITTED_USAGE_DISCOUNT", "usage-cud-1"),
    ]
    r = one(spark, credits=credits, subscription={"instance_id": "sub-9"})
    assert r.CommitmentDiscountCategory == "Spend"
    assert r.CommitmentDiscountName == "spend-cud-1"
    assert r.CommitmentDiscountId == "sub-9"
    assert r.PricingCategory == "committed"
    assert [c.Amount for c in r.x_Credits] == [Decimal("-1"), Decimal("-2"), Decimal("-3")]


def test_commitment_sku_text_makes_committed_pricing(spark):
    r = one(spark, sku={"id": "SKU-1", "description": "Commitment v1: Core in borealis-east1"})
    assert r.PricingCategory == "committed"
    assert r.CommitmentDiscountCategory is None
    assert one(spark).PricingCategory == "standard"


def test_publisher_is_provider_for_first_party_only(spark):
    assert one(spark).PublisherName == "Cloud Provider"
    r = one(spark, transaction_type="THIRD_PARTY_RESELLER", seller_name="Vendor Ltd")
    assert r.PublisherName == "Vendor Ltd"
    assert r.ProviderName == "Cloud Provider"


def test_region_name_from_catalog_and_null_when_unknown(spark):
    assert one(spark).RegionName == "Borealis East (Nordvik)"
    loc = {"location": "borealis-lab9", "country": None, "region": "borealis-lab9", "zone": None}
    assert one(spark, location=loc).RegionName is None
    assert one(spark, location=None).RegionId is None


def test_price_join_is_an_equality_on_sku_and_tier(spark):
    prices = [
        price_row("SKU-1", [(0.0, 0.6), (100.0, 0.4)], taxonomy=["Compute", "VM"]),
        price_row("SKU-1", [(0.0, 0.7)]),  # listed twice on the snapshot date
        price_row("SKU-2", [(0.0, 9.9)], day=dt.date(2025, 12, 1)),  # another snapshot
    ]
    rows = ledger_of(spark, [charge()], prices).collect()
    assert sorted(r.ListUnitPrice for r in rows) == [Decimal("0.6"), Decimal("0.7")]
    missed = ledger_of(spark, [charge(sku={"id": "SKU-2", "description": "x"})], prices).collect()
    assert len(missed) == 1 and missed[0].ListUnitPrice is None and missed[0].ServiceCategory is None
    tier = {"effective_price": "0.4", "tier_start_amount": "100", "unit": "hour", "pricing_unit_quantity": "1"}
    hit = ledger_of(spark, [charge(price=tier)], prices).collect()
    assert [r.ListUnitPrice for r in hit] == [Decimal("0.4")]
    assert hit[0].ServiceCategory == ["Compute", "VM"]


def test_charge_times_pass_through(spark):
    r = one(spark, start=ts(2025, 6, 30, 23))
    assert r.ChargePeriodStart.replace(tzinfo=None) == dt.datetime(2025, 6, 30, 23)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_tier_text_and_invoice_month_do_not_depend_on_ansi_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        tiers = spark.sql("SELECT explode(array(0, 100, 0.5, 0.000000004, NULL)) AS t").select(F.col("t").cast("decimal(27,9)").alias("t"))
        assert [r[0] for r in tiers.select(tier_text(F.col("t"))).collect()] == ["0", "100", "0.5", "0.000000004", None]
        bad = spark.sql("SELECT named_struct('month', '202513') AS invoice")
        with pytest.raises(Exception):
            bad.select(billing_period()[0]).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
