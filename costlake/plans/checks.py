"""Data checks a user runs after building the ledger: row counts per day,
reconciliation against the raw export, field population, category and
region breakdowns, credits, tags, freshness and currencies.

The window is the last 7 days (``day >= as_of - 7``) over all charge
categories unless a check says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, last_days, on_day, utc_date
from ..functions.money import rnd, to_money
from ..operators.ledger import REGULAR, credit_total
from ..operators.series import B, DAY, E, day_col, month_col, top_k, usage_rows, with_day


def _window(ledger: DataFrame, as_of, days: int) -> DataFrame:
    return with_day(last_days(ledger, as_date(as_of), days))


def _yesterday(ledger: DataFrame, as_of) -> DataFrame:
    return with_day(on_day(ledger, as_date(as_of) - dt.timedelta(days=1)))


def check_row_counts(ledger: DataFrame, *, as_of, days: int = 7) -> DataFrame:
    """Rows and unrounded effective cost per day; a healthy ledger has no
    missing day and no zero-cost day."""
    return (
        _window(ledger, as_of, days)
        .groupBy(day_col().alias("usage_date"))
        .agg(F.count(F.lit(1)).alias("total_rows"), F.sum(E).cast("double").alias("total_effective_cost"))
        .orderBy(F.col("usage_date").desc())
    )


def reconcile_costs(ledger: DataFrame, billing: DataFrame, *, as_of, days: int = 7) -> DataFrame:
    """Daily ledger totals against the raw export; a positive difference means
    duplicated price rows, a negative one lost rows."""
    as_of = as_date(as_of)
    led = (
        _window(ledger, as_of, days)
        .groupBy(day_col().alias("usage_date"))
        .agg(F.sum(B).alias("_lb"), F.sum(E).alias("_le"))
    )
    src = (
        last_days(billing, as_of, days, "usage_start_time")
        .groupBy(utc_date("usage_start_time").alias("usage_date"))
        .agg(F.sum(to_money("cost")).alias("_sc"), F.sum(credit_total()).alias("_credits"))
        .select("usage_date", "_sc", (F.col("_sc") + F.col("_credits")).alias("_se"))
    )
    j = led.join(src, "usage_date", "full")
    return j.select(
        "usage_date",
        rnd("_lb", 2).alias("ledger_billed_cost"),
        rnd("_sc", 2).alias("source_cost"),
        rnd(F.col("_lb") - F.col("_sc"), 4).alias("cost_difference"),
        rnd("_le", 2).alias("ledger_effective_cost"),
        rnd("_se", 2).alias("source_effective_cost"),
        rnd(F.col("_le") - F.col("_se"), 4).alias("effective_cost_difference"),
    ).orderBy(F.col("usage_date").desc())


def _nulls(col: str) -> F.Column:
    return F.count_if(F.col(col).isNull())


def check_field_population(ledger: DataFrame, *, as_of, days: int = 7) -> DataFrame:
    """One row of counts: rows, distinct identifiers and NULLs in fields the
    ledger must always fill (consumed quantity and pricing category only on
    usage rows)."""
    usage = F.col("ChargeCategory") == "usage"
    return _window(ledger, as_of, days).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("BillingAccountId").alias("billing_accounts"),
        F.count_distinct("ServiceName").alias("services"),
        F.count_distinct("RegionId").alias("regions"),
        F.count_distinct("ResourceId").alias("resources"),
        _nulls("EffectiveCost").alias("null_effective_cost"),
        _nulls("BilledCost").alias("null_billed_cost"),
        _nulls("ContractedCost").alias("null_contracted_cost"),
        _nulls("ChargeCategory").alias("null_charge_category"),
        _nulls("BillingCurrency").alias("null_currency"),
        _nulls("ProviderName").alias("null_provider"),
        _nulls("ChargePeriodStart").alias("null_charge_start"),
        _nulls("ChargePeriodEnd").alias("null_charge_end"),
        _nulls("BillingPeriodStart").alias("null_billing_start"),
        F.count_if(usage & F.col("ConsumedQuantity").isNull()).alias("null_consumed_qty"),
        F.count_if(usage & F.col("PricingCategory").isNull()).alias("null_pricing_category"),
    )


def check_charge_categories(ledger: DataFrame, *, as_of, days: int = 7) -> DataFrame:
    """Rows and cost per charge category; usage should dominate."""
    g = _window(ledger, as_of, days).groupBy("ChargeCategory").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(E).alias("_e"),
        F.avg(E).alias("_avg"),
        F.count_distinct("ServiceName").alias("distinct_services"),
    )
    return g.select(
        "ChargeCategory",
        "row_count",
        F.round("_e", 2).cast("double").alias("total_cost"),
        F.round("_avg", 4).cast("double").alias("avg_cost"),
        "distinct_services",
    ).orderBy(F.col("total_cost").desc_nulls_last())


def check_pricing_categories(ledger: DataFrame, *, as_of, days: int = 7) -> DataFrame:
    """Usage rows per pricing category; ``savings`` is effective minus billed,
    so it is zero or negative under the gross ledger."""
    g = usage_rows(_window(ledger, as_of, days)).groupBy("PricingCategory").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(E).alias("_e"), F.sum(B).alias("_b")
    )
    return g.select(
        "PricingCategory",
        "row_count",
        F.round("_e", 2).cast("double").alias("total_cost"),
        F.round("_b", 2).cast("double").alias("billed_cost"),
        F.round(F.col("_e") - F.col("_b"), 2).cast("double").alias("savings"),
    ).orderBy(F.col("total_cost").desc_nulls_last())


def check_top_services(ledger: DataFrame, *, as_of, days: int = 7, limit: int = 10) -> DataFrame:
    g = usage_rows(_window(ledger, as_of, days)).groupBy("ServiceName").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(E).alias("_e"),
        F.sum(B).alias("_b"),
        F.count_distinct("RegionId").alias("regions_used"),
        F.count_distinct(DAY).alias("days_with_usage"),
    )
    return top_k(g, limit, F.col("_e"), ["ServiceName"]).select(
        "ServiceName",
        "row_count",
        F.round("_e", 2).cast("double").alias("total_cost"),
        F.round("_b", 2).cast("double").alias("billed_cost"),
        "regions_used",
        "days_with_usage",
        "_e",
    ).orderBy(F.col("_e").desc_nulls_last(), "ServiceName").drop("_e")


def check_regions(ledger: DataFrame, *, as_of, days: int = 7, limit: int = 10) -> DataFrame:
    """Top regions by cost; an unknown region id shows a NULL name."""
    g = (
        _window(ledger, as_of, days)
        .filter(F.col("RegionId").isNotNull())
        .groupBy("RegionId", "RegionName")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(E).alias("_e"), F.count_distinct("ServiceName").alias("distinct_services"))
    )
    return top_k(g, limit, F.col("_e"), ["RegionId", "RegionName"]).select(
        "RegionId", "RegionName", "row_count", F.round("_e", 2).cast("double").alias("total_cost"), "distinct_services", "_e"
    ).orderBy(F.col("_e").desc_nulls_last(), "RegionId").drop("_e")


SAMPLE_COLUMNS = [
    "usage_date",
    "ServiceName",
    "ChargeDescription",
    "RegionName",
    "consumed_qty",
    "ConsumedUnit",
    "effective_cost",
    "billed_cost",
    "ChargeCategory",
    "PricingCategory",
]


def sample_charges(ledger: DataFrame, *, as_of, limit: int = 20, min_cost: float = 1) -> DataFrame:
    """Yesterday's largest charges above ``min_cost``, for eyeballing."""
    d = _yesterday(ledger, as_of).filter(F.col(E) > F.lit(min_cost))
    proj = d.select(
        F.col(DAY).alias("usage_date"),
        "ServiceName",
        "ChargeDescription",
        "RegionName",
        F.round("ConsumedQuantity", 2).cast("double").alias("consumed_qty"),
        "ConsumedUnit",
        F.round(E, 4).cast("double").alias("effective_cost"),
        F.round(B, 4).cast("double").alias("billed_cost"),
        "ChargeCategory",
        "PricingCategory",
        F.col(E).alias("_e"),
    )
    return top_k(proj, limit, F.col("_e"), SAMPLE_COLUMNS).orderBy(
        F.col("_e").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in SAMPLE_COLUMNS]
    ).drop("_e")


def check_commitments(ledger: DataFrame, *, as_of, days: int = 7) -> DataFrame:
    """Commitment-covered rows by category (Usage or Spend)."""
    g = (
        _window(ledger, as_of, days)
        .filter(F.col("CommitmentDiscountCategory").isNotNull())
        .groupBy("CommitmentDiscountCategory")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("CommitmentDiscountId").alias("distinct_commitments"),
            F.count_distinct("CommitmentDiscountName").alias("distinct_commitment_names"),
            F.sum(E).alias("_e"),
        )
    )
    return g.select(
        "CommitmentDiscountCategory",
        "row_count",
        "distinct_commitments",
        "distinct_commitment_names",
        F.round("_e", 2).cast("double").alias("total_cost"),
    ).orderBy(F.col("total_cost").desc_nulls_last())


def check_credits(ledger: DataFrame, *, as_of, days: int = 7) -> DataFrame:
    """Daily credit totals by credit type; credits should be negative."""
    d = _window(ledger, as_of, days).withColumn("_c", F.explode("x_Credits"))
    g = d.groupBy(day_col().alias("usage_date"), F.col("_c.Type").alias("credit_type")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("_c.Amount").alias("_a"),
        F.count_distinct("ServiceName").alias("services_with_credits"),
    )
    return g.select(
        "usage_date", "credit_type", "row_count", F.round("_a", 2).cast("double").alias("total_credit_amount"), "services_with_credits"
    ).orderBy(F.col("usage_date").desc(), F.col("total_credit_amount").asc_nulls_last())


def check_tags(ledger: DataFrame, *, as_of, days: int = 7) -> DataFrame:
    """Tag elements per source; all four sources should appear."""
    d = _window(ledger, as_of, days).withColumn("_t", F.explode("Tags"))
    g = d.groupBy(F.col("_t.x_type").alias("tag_type")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("_t.key").alias("distinct_keys"), F.sum(E).alias("_e")
    )
    return g.select("tag_type", "row_count", "distinct_keys", F.round("_e", 2).cast("double").alias("tagged_cost")).orderBy(
        F.col("tagged_cost").desc_nulls_last()
    )


def check_freshness(ledger: DataFrame, *, as_of, days: int = 30) -> DataFrame:
    """How recent the data is: latest charge day and export time, the lag in
    days behind ``as_of`` and the row count of the window."""
    as_of = as_date(as_of)
    g = _window(ledger, as_of, days).agg(
        F.max(DAY).alias("latest_usage_date"),
        F.max("x_ExportTime").alias("latest_export_time"),
        F.count(F.lit(1)).alias("total_rows_last_30_days"),
    )
    return g.select(
        "latest_usage_date",
        "latest_export_time",
        F.datediff(F.lit(as_of), F.col("latest_usage_date")).alias("days_lag"),
        "total_rows_last_30_days",
    )


def check_resource_types(ledger: DataFrame, *, as_of, days: int = 7, limit: int = 20) -> DataFrame:
    g = (
        _window(ledger, as_of, days)
        .filter(F.col("ResourceType").isNotNull())
        .groupBy("ResourceType")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(E).alias("_e"), F.count_distinct("ServiceName").alias("services"))
    )
    return top_k(g, limit, F.col("_e"), ["ResourceType"]).select(
        "ResourceType", "row_count", F.round("_e", 2).cast("double").alias("total_cost"), "services", "_e"
    ).orderBy(F.col("_e").desc_nulls_last(), "ResourceType").drop("_e")


def check_currencies(ledger: DataFrame, *, as_of, days: int = 30) -> DataFrame:
    """Billing currencies of the window with their cost and date range."""
    g = _window(ledger, as_of, days).groupBy("BillingCurrency").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(E).alias("_e"),
        F.min(DAY).alias("earliest_date"),
        F.max(DAY).alias("latest_date"),
    )
    return g.select(
        "BillingCurrency", "row_count", F.round("_e", 2).cast("double").alias("total_cost"), "earliest_date", "latest_date"
    ).orderBy(F.col("total_cost").desc_nulls_last())


def monthly_service_cost(ledger: DataFrame, *, as_of, days: int = 90) -> DataFrame:
    """Monthly cost per service over the window (all charge categories;
    currencies added unconverted; the first month is partial)."""
    g = _window(ledger, as_of, days).groupBy("ServiceName", month_col().alias("month")).agg(
        F.round(F.sum(E), 2).cast("double").alias("monthly_cost")
    )
    return g.orderBy(F.col("month").desc(), F.col("monthly_cost").desc_nulls_last())


def yesterday_row_count(ledger: DataFrame, *, as_of) -> DataFrame:
    """Yesterday's ledger rows: the first smoke check after a deployment."""
    return _yesterday(ledger, as_of).agg(F.count(F.lit(1)).alias("total_rows"))


def yesterday_field_population(ledger: DataFrame, *, as_of) -> DataFrame:
    return _yesterday(ledger, as_of).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("BillingAccountId").alias("billing_accounts"),
        F.count_distinct("ServiceName").alias("services"),
        F.count_distinct("RegionId").alias("regions"),
        _nulls("EffectiveCost").alias("null_effective_cost"),
        _nulls("ChargeCategory").alias("null_charge_category"),
    )


YESTERDAY_SAMPLE_COLUMNS = [
    "ChargePeriodStart",
    "ServiceName",
    "ChargeDescription",
    "EffectiveCost",
    "BilledCost",
    "ChargeCategory",
    "PricingCategory",
]


def yesterday_sample(ledger: DataFrame, *, as_of, limit: int = 10) -> DataFrame:
    """A repeatable handful of yesterday's rows: ordered on every shown
    column before the limit, so the same input gives the same rows."""
    d = _yesterday(ledger, as_of).select(*YESTERDAY_SAMPLE_COLUMNS)
    return d.orderBy(*[F.col(c).asc_nulls_first() for c in YESTERDAY_SAMPLE_COLUMNS]).limit(limit)


def check_billing_present(billing: DataFrame, *, as_of, days: int = 7) -> DataFrame:
    """Raw billing rows of the last ``days``: the export is flowing."""
    return last_days(billing, as_date(as_of), days, "usage_start_time").agg(F.count(F.lit(1)).alias("row_count"))


def check_prices_present(prices: DataFrame, *, price_date) -> DataFrame:
    """Price rows on the snapshot date; 0 means no list prices."""
    return on_day(prices, as_date(price_date), "export_time").agg(F.count(F.lit(1)).alias("row_count"))


# ------------------------------------------------------------- two ledgers


def compare_ledgers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per service, what changed between two ledgers of the same charges:
    rows, usage without a list price, effective cost, and ``repriced``, the
    price tiers whose list prices differ (no price counts as a price).

    Charges are first combined per price tier, so a service with most of the
    charges is spread over its tiers and nothing is joined."""
    no_cost = F.lit(0).cast("decimal(38,9)")

    def side(ledger: DataFrame, is_new: bool) -> DataFrame:
        return ledger.select("ServiceName", "SkuPriceId", "ListUnitPrice", "x_CostType", E, F.lit(is_new).alias("_new"))

    unpriced = (F.col("x_CostType") == REGULAR) & F.col("ListUnitPrice").isNull()
    prices = F.struct("ListUnitPrice")
    of = {"old": ~F.col("_new"), "new": F.col("_new")}
    tiers = side(old, False).unionByName(side(new, True)).groupBy("ServiceName", "SkuPriceId").agg(
        *(F.count_if(c).alias(f"{k}_rows") for k, c in of.items()),
        *(F.count_if(c & unpriced).alias(f"{k}_unpriced") for k, c in of.items()),
        *(F.sum(F.when(c, F.col(E))).alias(f"{k}_cost") for k, c in of.items()),
        *(F.array_sort(F.collect_set(F.when(c, prices))).alias(f"{k}_prices") for k, c in of.items()),
    )
    changed = F.col("SkuPriceId").isNotNull() & (F.col("old_prices") != F.col("new_prices"))
    services = tiers.groupBy("ServiceName").agg(
        *(F.sum(f"{k}_{c}").alias(f"{k}_{c}") for c in ("rows", "unpriced", "cost") for k in of), F.count_if(changed).alias("repriced")
    )
    costs = {f"{k}_cost": rnd(F.coalesce(F.col(f"{k}_cost"), no_cost), 2) for k in of}
    return services.withColumns(costs).orderBy(F.col("ServiceName").asc_nulls_first())


def require_equal(found: DataFrame, wanted: DataFrame) -> None:
    """Fail unless two reports hold the same rows."""
    for one, other, what in ((found, wanted, "unexpected"), (wanted, found, "missing")):
        rows = one.exceptAll(other).limit(5).collect()
        if rows:
            raise ValueError(f"reports differ, {what} rows: {rows}")
