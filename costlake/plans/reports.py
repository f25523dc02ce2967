"""Cost reports over the ledger: spend, services, regions, commitments,
pricing mix, resources, trends, tags, credits, anomalies, growth, budgets.

Every function takes the ledger and an ``as_of`` date and returns a lazy
DataFrame. "Last N days" means ``day >= as_of - N`` with no upper bound, as a
live view over an export behaves. Sums are exact decimals, rounded half up
and returned as doubles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import (
    add_months,
    as_date,
    first_of_month,
    last_days,
    last_months,
    on_or_after,
    utc_hour,
)
from ..functions.money import pct, ratio, rnd
from ..functions.tags import ALLOCATION_KEYS, OWNERSHIP_KEYS, has_tag_key, tags_with_keys
from ..operators.series import B, DAY, E, QTY, day_col, month_col, share_of_all, top_k, usage_rows, with_day


def _usage_days(ledger: DataFrame, as_of, days: int) -> DataFrame:
    return with_day(last_days(usage_rows(ledger), as_of_date(as_of), days))


def as_of_date(as_of) -> dt.date:
    return as_date(as_of)


# ------------------------------------------------------------------ spend


def spend_overview(ledger: DataFrame, *, as_of, months: int = 12, currency_col: str = "BillingCurrency") -> DataFrame:
    """Monthly billed and effective usage spend, savings and active
    sub-accounts per billing currency. Currencies are never mixed."""
    d = with_day(last_months(usage_rows(ledger), as_of_date(as_of), months))
    g = d.groupBy(month_col().alias("billing_month"), F.col("BillingCurrency").alias(currency_col)).agg(
        F.sum(B).alias("_b"), F.sum(E).alias("_e"), F.count_distinct("SubAccountId").alias("number_of_accounts")
    )
    return g.select(
        "billing_month",
        currency_col,
        rnd("_b", 2).alias("total_billed_cost"),
        rnd("_e", 2).alias("total_effective_cost"),
        rnd(F.col("_b") - F.col("_e"), 2).alias("total_savings"),
        "number_of_accounts",
    ).orderBy(F.col("billing_month").desc(), F.col(currency_col).asc_nulls_first())


def cost_by_service(ledger: DataFrame, *, as_of, days: int = 30, limit: int = 20) -> DataFrame:
    """Top services by usage cost with their share of all usage cost."""
    g = _usage_days(ledger, as_of, days).groupBy("ServiceName").agg(
        F.sum(E).alias("_e"), F.avg(E).alias("_avg"), F.count(F.lit(1)).alias("number_of_charges")
    )
    g = g.withColumn("_share", pct(F.col("_e"), share_of_all(F.col("_e"))))
    top = top_k(g, limit, F.col("_e"), ["ServiceName"])
    return top.select(
        "ServiceName",
        rnd("_e", 2).alias("total_cost"),
        rnd("_avg", 4).alias("avg_cost_per_charge"),
        "number_of_charges",
        F.round("_share", 2).alias("percent_of_total"),
        "_e",
    ).orderBy(F.col("_e").desc_nulls_last(), F.col("ServiceName").asc_nulls_first()).drop("_e")


def cost_by_region(ledger: DataFrame, *, as_of, days: int = 30, with_quantity: bool = True) -> DataFrame:
    """Usage cost, quantity and service count per region."""
    d = _usage_days(ledger, as_of, days).filter(F.col("RegionId").isNotNull())
    aggs = [
        F.count_distinct("ServiceName").alias("services_used"),
        F.sum(E).alias("_e"),
        F.avg(E).alias("_avg"),
    ]
    if with_quantity:
        aggs.append(F.sum(QTY).alias("_q"))
    g = d.groupBy("RegionId", "RegionName").agg(*aggs)
    cols = ["RegionId", "RegionName", "services_used", rnd("_e", 2).alias("total_cost"), rnd("_avg", 4).alias("avg_cost")]
    if with_quantity:
        cols.append(rnd("_q", 2).alias("total_quantity_consumed"))
    return g.select(*cols, "_e").orderBy(F.col("_e").desc_nulls_last(), "RegionId").drop("_e")


def commitment_savings(ledger: DataFrame, *, as_of, months: int = 6) -> DataFrame:
    """Monthly savings on commitment-covered rows of any charge category, by
    commitment category. Savings include every credit on those rows."""
    d = with_day(last_months(ledger, as_of_date(as_of), months)).filter(
        F.col("CommitmentDiscountCategory").isNotNull()
    )
    g = d.groupBy(month_col().alias("month"), "CommitmentDiscountCategory").agg(
        F.count_distinct("CommitmentDiscountId").alias("number_of_commitments"),
        F.sum(B).alias("_b"),
        F.sum(E).alias("_e"),
    )
    sav = F.col("_b") - F.col("_e")
    return g.select(
        "month",
        "CommitmentDiscountCategory",
        "number_of_commitments",
        rnd("_b", 2).alias("billed_cost"),
        rnd("_e", 2).alias("effective_cost"),
        rnd(sav, 2).alias("commitment_savings"),
        F.round(pct(sav, F.col("_b")), 2).alias("savings_percentage"),
    ).orderBy(F.col("month").desc(), F.col("commitment_savings").desc_nulls_last())


def pricing_mix(ledger: DataFrame, *, as_of, months: int = 12) -> DataFrame:
    """Monthly split of usage cost between standard and committed pricing;
    the share is of the month's rounded totals."""
    d = with_day(last_months(usage_rows(ledger), as_of_date(as_of), months)).filter(
        F.col("PricingCategory").isNotNull()
    )
    g = d.groupBy(month_col().alias("month"), "PricingCategory").agg(
        F.round(F.sum(E), 2).alias("_tc"), F.count(F.lit(1)).alias("number_of_charges")
    )
    month_total = F.sum("_tc").over(Window.partitionBy("month"))
    return g.select(
        "month",
        "PricingCategory",
        F.col("_tc").cast("double").alias("total_cost"),
        "number_of_charges",
        F.round(pct(F.col("_tc"), month_total), 2).alias("percent_of_monthly_spend"),
    ).orderBy(F.col("month").desc(), F.col("total_cost").desc_nulls_last())


RESOURCE_GROUP = ["ResourceType", "ResourceId", "ResourceName", "ServiceName", "RegionName"]


def top_resources(ledger: DataFrame, *, as_of, days: int = 30, limit: int = 50) -> DataFrame:
    """The costliest resources; ``avg_daily_cost`` is the mean per ledger row."""
    d = _usage_days(ledger, as_of, days).filter(F.col("ResourceId").isNotNull())
    g = d.groupBy(*RESOURCE_GROUP).agg(
        F.sum(E).alias("_e"), F.avg(E).alias("_avg"), F.count_distinct(DAY).alias("days_active")
    )
    ties = ["ResourceId", "ResourceType", "ResourceName", "ServiceName", "RegionName"]
    top = top_k(g, limit, F.col("_e"), ties)
    return top.select(
        *RESOURCE_GROUP,
        rnd("_e", 2).alias("total_cost"),
        rnd("_avg", 4).alias("avg_daily_cost"),
        "days_active",
        "_e",
    ).orderBy(F.col("_e").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ties]).drop("_e")


def daily_trend(ledger: DataFrame, *, as_of, days: int = 90) -> DataFrame:
    """Daily usage cost with a moving average of the rounded daily costs over
    this and the six preceding dates that have rows."""
    g = _usage_days(ledger, as_of, days).groupBy(F.col(DAY).alias("usage_date")).agg(
        F.round(F.sum(E), 2).alias("_dc"),
        F.count_distinct("ServiceName").alias("services_used"),
        F.count(F.lit(1)).alias("number_of_charges"),
    )
    w = Window.orderBy("usage_date").rowsBetween(-6, 0)
    return g.select(
        "usage_date",
        F.col("_dc").cast("double").alias("daily_cost"),
        rnd(F.avg("_dc").over(w), 2).alias("seven_day_avg"),
        "services_used",
        "number_of_charges",
    ).orderBy(F.col("usage_date").desc())


SKU_GROUP = ["ServiceName", "ChargeDescription", "SkuId", "PricingCategory", "ConsumedUnit"]


def top_skus(ledger: DataFrame, *, as_of, days: int = 30, limit: int = 30) -> DataFrame:
    """The costliest SKUs with quantity and mean contracted unit price."""
    d = _usage_days(ledger, as_of, days).filter(F.col("SkuId").isNotNull())
    g = d.groupBy(*SKU_GROUP).agg(
        F.count(F.lit(1)).alias("usage_count"),
        F.sum(QTY).alias("_q"),
        F.avg("ContractedUnitPrice").alias("_p"),
        F.sum(E).alias("_e"),
    )
    ties = ["SkuId", "ServiceName", "ChargeDescription", "PricingCategory", "ConsumedUnit"]
    top = top_k(g, limit, F.col("_e"), ties)
    return top.select(
        *SKU_GROUP,
        "usage_count",
        rnd("_q", 2).alias("total_quantity"),
        rnd("_p", 6).alias("avg_unit_price"),
        rnd("_e", 2).alias("total_cost"),
        "_e",
    ).orderBy(F.col("_e").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ties]).drop("_e")


def _tag_elements(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per matching tag element; the array is filtered before the
    explode so other tags never become rows."""
    return df.withColumn("_tag", F.explode(tags_with_keys(keys)))


def tag_allocation(ledger: DataFrame, *, as_of, days: int = 30, keys: Sequence[str] = ALLOCATION_KEYS) -> DataFrame:
    """Usage cost allocated to tag keys and values by tag source. Each matching
    element carries its row's whole cost."""
    d = _tag_elements(_usage_days(ledger, as_of, days), keys)
    g = d.groupBy(
        F.col("_tag.key").alias("tag_key"), F.col("_tag.value").alias("tag_value"), F.col("_tag.x_type").alias("tag_type")
    ).agg(
        F.count_distinct("ResourceId").alias("tagged_resources"),
        F.sum(E).alias("_e"),
        F.avg(E).alias("_avg"),
        F.count_distinct("ServiceName").alias("services_used"),
    )
    return g.select(
        "tag_key",
        "tag_value",
        "tag_type",
        "tagged_resources",
        rnd("_e", 2).alias("total_cost"),
        rnd("_avg", 4).alias("avg_cost_per_charge"),
        "services_used",
    ).orderBy(F.col("total_cost").desc_nulls_last(), "tag_key", "tag_value", "tag_type")


UNTAGGED_GROUP = ["ServiceName", "ResourceType", "ResourceId", "ResourceName", "RegionName"]


def untagged_resources(
    ledger: DataFrame, *, as_of, days: int = 7, keys: Sequence[str] = OWNERSHIP_KEYS, limit: int = 50
) -> DataFrame:
    """The costliest resources whose (resource, day) carries no ownership tag
    on any row of any charge category.

    Rather than anti-joining raw charges to the tagged pairs, rows are first
    combined per resource, day and descriptive columns (map-side, so a hot
    resource collapses early); a window over each (resource, day) then spreads
    the "tagged" flag, and a final aggregate sums the untagged usage.
    """
    d = with_day(last_days(ledger, as_of_date(as_of), days)).filter(F.col("ResourceId").isNotNull())
    is_usage = F.col("ChargeCategory") == "usage"
    pre = d.groupBy("ResourceId", DAY, "ServiceName", "ResourceType", "ResourceName", "RegionName").agg(
        F.sum(F.when(is_usage, F.col(E))).alias("_ue"),
        F.count_if(is_usage).alias("_un"),
        F.max(has_tag_key(keys)).alias("_t"),
    )
    pair_tagged = F.max("_t").over(Window.partitionBy("ResourceId", DAY))
    untagged = pre.withColumn("_pair_tagged", pair_tagged).filter(~F.col("_pair_tagged") & (F.col("_un") > 0))
    g = untagged.groupBy(*UNTAGGED_GROUP).agg(F.sum("_ue").alias("_e"), F.count_distinct(DAY).alias("days_active"))
    ties = ["ResourceId", "ServiceName", "ResourceType", "ResourceName", "RegionName"]
    top = top_k(g, limit, F.col("_e"), ties)
    return top.select(*UNTAGGED_GROUP, rnd("_e", 2).alias("untagged_cost"), "days_active", "_e").orderBy(
        F.col("_e").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ties]
    ).drop("_e")


def _credit_elements(df: DataFrame) -> DataFrame:
    return df.withColumn("_c", F.explode("x_Credits"))


def credit_analysis(ledger: DataFrame, *, as_of, months: int = 12, with_average: bool = True) -> DataFrame:
    """Monthly credit totals by credit type (rows of every charge category)."""
    d = _credit_elements(with_day(last_months(ledger, as_of_date(as_of), months)))
    aggs = [
        F.count(F.lit(1)).alias("number_of_credits"),
        F.sum("_c.Amount").alias("_a"),
        F.count_distinct("ServiceName").alias("services_receiving_credits"),
    ]
    if with_average:
        aggs.append(F.avg("_c.Amount").alias("_avg"))
    g = d.groupBy(month_col().alias("month"), F.col("_c.Type").alias("credit_type")).agg(*aggs)
    cols = ["month", "credit_type", "number_of_credits", rnd("_a", 2).alias("total_credit_amount"), "services_receiving_credits"]
    if with_average:
        cols.append(rnd("_avg", 4).alias("avg_credit_per_charge"))
    return g.select(*cols).orderBy(F.col("month").desc(), F.col("total_credit_amount").asc_nulls_last())


def daily_service_cost(ledger: DataFrame, *, as_of, days: int) -> DataFrame:
    """Usage cost per service and day: ``daily_cost`` rounded to cents and
    ``_day_total`` exact."""
    return _usage_days(ledger, as_of, days).groupBy(F.col(DAY).alias("usage_date"), "ServiceName").agg(
        F.sum(E).alias("_day_total")
    ).withColumn("daily_cost", F.round("_day_total", 2))


def flagged_service_days(
    ledger: DataFrame, *, as_of, days: int = 30, recent_days: int = 7, threshold: float = 1.5
) -> DataFrame:
    """The anomalous service-days with their z-score ``_z``, the service's
    mean ``_m`` and the day's exact usage cost ``_day_total``.

    The windows run per service over at most ``days + 1`` daily rows."""
    as_of = as_of_date(as_of)
    daily = daily_service_cost(ledger, as_of=as_of, days=days)
    w = Window.partitionBy("ServiceName")
    m = F.avg("daily_cost").over(w)
    s = F.stddev_samp(F.col("daily_cost").cast("double")).over(w)
    scored = daily.select(
        "usage_date",
        "ServiceName",
        "daily_cost",
        "_day_total",
        m.alias("_m"),
        F.try_divide(F.col("daily_cost").cast("double") - m.cast("double"), F.nullif(s, F.lit(0.0))).alias("_z"),
    )
    return scored.filter((F.col("usage_date") >= F.lit(as_of - dt.timedelta(days=recent_days))) & (F.col("_z") > threshold))


def cost_anomalies(ledger: DataFrame, *, as_of, days: int = 30, recent_days: int = 7, threshold: float = 1.5) -> DataFrame:
    """Service-days of the last ``recent_days`` whose usage cost is more than
    ``threshold`` sample standard deviations above the service's mean daily
    cost over ``days``. Days without rows are absent, not zero; only rises
    are flagged."""
    recent = flagged_service_days(ledger, as_of=as_of, days=days, recent_days=recent_days, threshold=threshold)
    return recent.select(
        "usage_date",
        "ServiceName",
        F.col("daily_cost").cast("double").alias("daily_cost"),
        rnd("_m", 2).alias("avg_daily_cost"),
        F.round("_z", 2).alias("z_score"),
        F.when(F.col("_z") > 2, "High Anomaly").otherwise("Moderate Anomaly").alias("anomaly_severity"),
    ).orderBy(F.col("z_score").desc(), "usage_date", "ServiceName")


def _monthly_change(monthly: DataFrame) -> DataFrame:
    w = Window.partitionBy("ServiceName").orderBy("month")
    prev = F.lag("_mc").over(w)
    change = F.col("_mc") - F.col("_prev")
    return (
        monthly.withColumn("_prev", prev)
        .select(
            "month",
            "ServiceName",
            F.col("_mc").cast("double").alias("monthly_cost"),
            F.col("_prev").cast("double").alias("previous_month_cost"),
            rnd(change, 2).alias("month_over_month_change"),
            F.round(pct(change, F.col("_prev")), 2).alias("percent_change"),
        )
        .orderBy(F.col("month").desc(), F.col("monthly_cost").desc_nulls_last())
    )


def mom_growth(ledger: DataFrame, *, as_of, months: int = 12, show_months: int = 6) -> DataFrame:
    """Month-over-month usage cost change per service. Months before the shown
    range are cut before the lag, so the first shown month has no predecessor."""
    as_of = as_of_date(as_of)
    start = max(add_months(as_of, -months), first_of_month(add_months(as_of, -show_months)))
    d = with_day(on_or_after(usage_rows(ledger), start))
    monthly = d.groupBy(month_col().alias("month"), "ServiceName").agg(F.round(F.sum(E), 2).alias("_mc"))
    return _monthly_change(monthly)


def publisher_spend(ledger: DataFrame, *, as_of, days: int = 30) -> DataFrame:
    """Usage cost by publisher and provider: first-party versus marketplace."""
    g = _usage_days(ledger, as_of, days).groupBy("PublisherName", "ProviderName").agg(
        F.count_distinct("ServiceName").alias("number_of_services"), F.sum(E).alias("_e")
    )
    return g.select(
        "PublisherName",
        "ProviderName",
        "number_of_services",
        rnd("_e", 2).alias("total_cost"),
        F.round(pct(F.col("_e"), share_of_all(F.col("_e"))), 2).alias("percent_of_total_spend"),
    ).orderBy(F.col("total_cost").desc_nulls_last())


def charge_breakdown(ledger: DataFrame, *, as_of, months: int = 6) -> DataFrame:
    """Monthly billed and effective cost by charge category and class."""
    d = with_day(last_months(ledger, as_of_date(as_of), months))
    g = d.groupBy(month_col().alias("month"), "ChargeCategory", "ChargeClass").agg(
        F.sum(B).alias("_b"), F.sum(E).alias("_e"), F.count(F.lit(1)).alias("number_of_charges")
    )
    return g.select(
        "month",
        "ChargeCategory",
        "ChargeClass",
        rnd("_b", 2).alias("total_billed"),
        rnd("_e", 2).alias("total_effective"),
        "number_of_charges",
    ).orderBy(F.col("month").desc(), F.col("total_effective").desc_nulls_last())


def unit_economics(ledger: DataFrame, *, as_of, days: int = 30) -> DataFrame:
    """Cost per consumed unit by service and unit."""
    d = _usage_days(ledger, as_of, days).filter(F.col(QTY).isNotNull() & F.col("ConsumedUnit").isNotNull())
    g = d.groupBy("ServiceName", "ConsumedUnit").agg(
        F.count_distinct("ResourceId").alias("unique_resources"),
        F.sum(QTY).alias("_q"),
        F.avg(QTY).alias("_aq"),
        F.sum(E).alias("_e"),
    )
    return g.select(
        "ServiceName",
        "ConsumedUnit",
        "unique_resources",
        rnd("_q", 2).alias("total_quantity_consumed"),
        rnd("_aq", 4).alias("avg_quantity_per_charge"),
        rnd("_e", 2).alias("total_cost"),
        F.round(ratio(F.col("_e"), F.col("_q")), 6).alias("cost_per_unit"),
    ).orderBy(F.col("total_cost").desc_nulls_last())


def regional_efficiency(
    ledger: DataFrame,
    *,
    as_of,
    days: int = 30,
    min_cost: float = 10,
    service_name: str | None = None,
    with_unit_price: bool = True,
) -> DataFrame:
    """Unit cost of each service across named regions, for groups whose usage
    cost exceeds ``min_cost``."""
    d = _usage_days(ledger, as_of, days).filter(F.col("RegionName").isNotNull() & (F.col(QTY) > 0))
    if service_name is not None:
        d = d.filter(F.col("ServiceName") == service_name)
    aggs = [F.sum(QTY).alias("_q"), F.sum(E).alias("_e")]
    if with_unit_price:
        aggs.append(F.avg("ContractedUnitPrice").alias("_p"))
    g = d.groupBy("ServiceName", "RegionName", "ConsumedUnit").agg(*aggs).filter(F.col("_e") > F.lit(min_cost))
    cols = [
        "ServiceName",
        "RegionName",
        "ConsumedUnit",
        rnd("_q", 2).alias("total_usage"),
        rnd("_e", 2).alias("total_cost"),
        F.round(ratio(F.col("_e"), F.col("_q")), 6).alias("cost_per_unit"),
    ]
    if with_unit_price:
        cols.append(rnd("_p", 6).alias("avg_unit_price"))
    return g.select(*cols).orderBy("ServiceName", "cost_per_unit")


def weekend_split(ledger: DataFrame, *, as_of, days: int = 90) -> DataFrame:
    """Weekday versus weekend usage cost and volume per service (UTC days)."""
    d = _usage_days(ledger, as_of, days)
    day_type = F.when(F.dayofweek(DAY).isin(1, 7), "Weekend").otherwise("Weekday")
    g = d.groupBy("ServiceName", day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("number_of_charges"), F.sum(E).alias("_e"), F.avg(E).alias("_avg"), F.sum(QTY).alias("_q")
    )
    return g.select(
        "ServiceName",
        "day_type",
        "number_of_charges",
        rnd("_e", 2).alias("total_cost"),
        rnd("_avg", 4).alias("avg_cost_per_charge"),
        rnd("_q", 2).alias("total_quantity"),
    ).orderBy("ServiceName", F.col("total_cost").desc_nulls_last())


def hourly_pattern(ledger: DataFrame, *, as_of, days: int = 30) -> DataFrame:
    """Usage cost by UTC hour of day and service."""
    d = _usage_days(ledger, as_of, days)
    g = d.groupBy(utc_hour("ChargePeriodStart").alias("hour_of_day"), "ServiceName").agg(
        F.count(F.lit(1)).alias("number_of_charges"), F.sum(E).alias("_e"), F.avg(E).alias("_avg")
    )
    return g.select(
        "hour_of_day",
        "ServiceName",
        "number_of_charges",
        rnd("_e", 2).alias("total_cost"),
        rnd("_avg", 4).alias("avg_cost"),
    ).orderBy("hour_of_day", F.col("total_cost").desc_nulls_last())


def budget_status(actual, budget):
    return (
        F.when(actual > budget * F.lit(1.1), "Over Budget (>10%)")
        .when(actual > budget, "Over Budget")
        .when(actual > budget * F.lit(0.9), "Near Budget")
        .otherwise("Under Budget")
    )


def budget_tracking(ledger: DataFrame, budgets: DataFrame, *, as_of, months: int = 6) -> DataFrame:
    """Each recent month's usage cost against its budget. Months from the first
    of the month ``months`` back to ``as_of``'s month; months without cost or
    without a budget row drop out."""
    as_of = as_of_date(as_of)
    first = first_of_month(add_months(as_of, -months))
    actual = (
        with_day(on_or_after(usage_rows(ledger), first))
        .groupBy(month_col().alias("month"))
        .agg(F.round(F.sum(E), 2).alias("_a"))
    )
    b = budgets.filter((F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(first_of_month(as_of)))).select(
        "month", F.col("monthly_budget").alias("_b")
    )
    j = actual.join(b, "month", "inner")
    a, bud = F.col("_a"), F.col("_b")
    return j.select(
        "month",
        a.cast("double").alias("actual_cost"),
        bud.cast("double").alias("monthly_budget"),
        rnd(a - bud, 2).alias("variance"),
        F.round(pct(a, bud), 2).alias("percent_of_budget"),
        budget_status(a, bud).alias("budget_status"),
    ).orderBy(F.col("month").desc())
