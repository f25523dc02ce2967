"""Normalise the nested billing export into the 44-column cost ledger.

The ledger is one projection of the billing rows left-joined to two bounded
dimensions (one day's price tiers and the region names), so building it is a
map-only job: no shuffle of the billing fact table at any scale. Each stage
below is a column expression; ``build_ledger`` puts them into one ``select``.

One billing row gives one ledger row per matching price tier. Repeated billing
rows are kept (the export has no row key), and a SKU listed twice in the
snapshot duplicates its charges, which ``reconcile_costs`` exposes.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..functions.dates import as_date, ts_lit
from ..functions.money import MONEY, MONEY_ACC
from ..sources.schemas import CREDIT, LEDGER_COLUMNS, LEDGER_CREDIT, LEDGER_TAG, QUANTITY
from .broadcast import broadcast_if_small

GROSS = "gross"
NET = "net"

# Credit types that carry a commitment discount, and the category each gives.
COMMITMENT_CREDIT_TYPES = {
    "COMMITTED_USAGE_DISCOUNT": "Usage",
    "COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE": "Spend",
}

# The billing period is defined in the invoicing time zone.
INVOICE_TIME_ZONE = "America/Los_Angeles"

# Domain that resource global names use for service APIs.
DEFAULT_API_DOMAIN = "cloudapis.example"

# Text is matched against the exact (case-sensitive) value "regular" for the
# fields that only make sense on usage rows, as the export defines them.
REGULAR = "regular"


def resource_type_pattern(api_domain: str = DEFAULT_API_DOMAIN) -> str:
    """Pieces deleted from a resource's global name to leave its type, e.g.
    ``//compute.<domain>/projects/p/zones/z/instances/vm`` -> ``compute.instances``.
    Alternatives are tried in this order at each position."""
    x = "[^/]+"
    parts = [
        "//",
        re.escape(api_domain + "/"),
        f"projects/{x}/",
        f"project_commitments/{x}/",
        f"locations/{x}/",
        f"regions/{x}/",
        f"zones/{x}/",
        "global/",
        f"/{x}",
    ]
    return "|".join(f"({p})" for p in parts)


# ---------------------------------------------------------------- price tiers


def price_tiers(prices: DataFrame, price_date: dt.date | str, dedupe: bool = False) -> DataFrame:
    """One row per SKU and tier of the snapshot exported on ``price_date`` (UTC).

    SKUs with an empty or NULL tier list give no row; a SKU listed twice gives
    its tiers twice, which repeats its charges in the ledger. With ``dedupe``
    each SKU and tier start keeps one row, the lowest listed amount (and that
    row's category). The date filter is a timestamp range, so it reaches the scan.
    """
    day = as_date(price_date)
    snap = prices.filter(
        (F.col("export_time") >= ts_lit(day)) & (F.col("export_time") < ts_lit(day + dt.timedelta(days=1)))
    )
    tiers = snap.select(
        F.col("sku.id").alias("sku_id"),
        F.col("product_taxonomy"),
        F.explode(F.col("list_price.tiered_rates")).alias("tier"),
    ).select(
        "sku_id",
        F.col("tier.start_usage_amount").cast(MONEY).alias("start_usage_amount"),
        F.col("tier.account_currency_amount").cast(MONEY).alias("account_currency_amount"),
        "product_taxonomy",
    )
    if not dedupe:
        return tiers
    cheapest = F.min_by(
        F.struct("account_currency_amount", "product_taxonomy"),
        F.struct(F.col("account_currency_amount").isNull(), "account_currency_amount", F.to_json("product_taxonomy")),
    )
    return (
        tiers.groupBy("sku_id", "start_usage_amount")
        .agg(cheapest.alias("_t"))
        .select("sku_id", "start_usage_amount", "_t.account_currency_amount", "_t.product_taxonomy")
    )


# ------------------------------------------------------------ stage columns


def _empty(array_type: ArrayType) -> Column:
    return F.array().cast(array_type)


def credit_total(credits: Column | None = None) -> Column:
    """Sum of a row's credit amounts as money; NULL amounts are skipped and no
    credits give 0. Each amount is cast to money before adding."""
    credits = F.col("credits") if credits is None else credits
    return F.aggregate(
        F.coalesce(credits, _empty(ArrayType(CREDIT))),
        F.lit(0).cast(MONEY_ACC),
        lambda acc, c: (acc + F.coalesce(c["amount"].cast(MONEY), F.lit(0).cast(MONEY))).cast(MONEY_ACC),
    )


def effective_cost() -> Column:
    """Cost after credits; NULL when the cost is NULL."""
    return (F.col("cost").cast(MONEY) + credit_total()).cast(MONEY)


def unified_tags() -> Column:
    """Labels, system labels, project labels and resource tags in one array,
    duplicates kept, each element marked with its source."""

    def from_kv(src: Column, x_type: str, inherited: bool) -> Column:
        return F.coalesce(
            F.transform(
                src,
                lambda t: F.struct(
                    t["key"].alias("key"),
                    t["value"].alias("value"),
                    F.lit(x_type).alias("x_type"),
                    F.lit(inherited).alias("x_inherited"),
                    F.lit("n/a").alias("x_namespace"),
                ),
            ),
            _empty(ArrayType(LEDGER_TAG)),
        )

    own_tags = F.coalesce(
        F.transform(
            F.col("tags"),
            lambda t: F.struct(
                t["key"].alias("key"),
                t["value"].alias("value"),
                F.lit("tag").alias("x_type"),
                t["inherited"].alias("x_inherited"),
                t["namespace"].alias("x_namespace"),
            ),
        ),
        _empty(ArrayType(LEDGER_TAG)),
    )
    return F.concat(
        from_kv(F.col("labels"), "label", False),
        from_kv(F.col("system_labels"), "system_label", False),
        from_kv(F.col("project.labels"), "project_label", True),
        own_tags,
    )


def commitment_credit() -> Column:
    """The first credit, in array order, that is a commitment discount."""
    types = list(COMMITMENT_CREDIT_TYPES)
    return F.get(F.filter(F.coalesce(F.col("credits"), _empty(ArrayType(CREDIT))), lambda c: c["type"].isin(types)), 0)


def commitment_category(cud: Column) -> Column:
    out = None
    for credit_type, category in COMMITMENT_CREDIT_TYPES.items():
        out = (F.when if out is None else out.when)(cud["type"] == credit_type, F.lit(category))
    return out


def charge_category() -> Column:
    ct = F.lower(F.col("cost_type"))
    return (
        F.when(ct == "regular", "usage")
        .when(ct == "tax", "tax")
        .when(ct.isin("rounding_error", "adjustment"), "adjustment")
        .otherwise("error")
    )


def charge_class() -> Column:
    a = F.col("adjustment_info")
    any_set = F.coalesce(a["id"], a["description"], a["type"], a["mode"]).isNotNull()
    return F.when(any_set, F.lit("correction"))


def is_regular() -> Column:
    return F.col("cost_type") == REGULAR


def pricing_category(cud: Column) -> Column:
    committed = F.lower(F.col("sku.description")).startswith("commitment") | cud.isNotNull()
    return F.when(is_regular(), F.when(committed, "committed").otherwise("standard"))


def billing_period() -> tuple[Column, Column]:
    """Midnight in the invoicing zone on the first and on the last day of the
    invoice month (``yyyyMM``). An invalid month fails the job."""
    month = F.col("invoice.month")
    invalid = F.raise_error(F.concat(F.lit("invalid invoice month: "), month))
    first = F.when(month.isNotNull(), F.coalesce(F.to_date(month, "yyyyMM"), invalid.cast("date")))
    last = F.last_day(first)
    zone = F.lit(INVOICE_TIME_ZONE)
    zero = F.lit(0)

    def midnight(d: Column) -> Column:
        return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), zero, zero, zero, zone)

    return midnight(first), midnight(last)


def resource_type(api_domain: str = DEFAULT_API_DOMAIN) -> Column:
    gn = F.col("resource.global_name")
    return F.when(gn.startswith("//"), F.regexp_replace(gn, resource_type_pattern(api_domain), ""))


def tier_text(amount: Column) -> Column:
    """A tier amount printed without trailing zeros: 0, 100, 0.5. It is put
    together from whole billionths, whose text has no exponent in any mode."""
    billionths = F.lpad((F.abs(amount) * 1_000_000_000).cast("decimal(38,0)").cast("string"), 38, "0")
    whole = F.regexp_replace(F.substring(billionths, 1, 29), "^0+(?=.)", "")
    part = F.regexp_replace(F.substring(billionths, 30, 9), "0+$", "")
    sign = F.when(amount < 0, "-").otherwise("")
    return F.when(amount.isNotNull(), F.concat(sign, whole, F.when(part != "", F.concat(F.lit("."), part)).otherwise("")))


def sku_price_id() -> Column:
    text = F.concat(
        F.lit("Billing Account ID:"),
        F.col("billing_account_id"),
        F.lit(", SKU ID: "),
        F.col("sku.id"),
        F.lit(", Price Tier Start Amount: "),
        tier_text(F.col("price.tier_start_amount")),
    )
    return F.when(is_regular(), text)


def publisher(provider: str) -> Column:
    return F.when(F.col("transaction_type") == "FIRST_PARTY", F.lit(provider)).otherwise(F.col("seller_name"))


def ledger_credits() -> Column:
    return F.coalesce(
        F.transform(
            F.col("credits"),
            lambda c: F.struct(
                c["name"].alias("Name"),
                c["amount"].cast(MONEY).alias("Amount"),
                c["full_name"].alias("FullName"),
                c["id"].alias("Id"),
                c["type"].alias("Type"),
            ),
        ),
        _empty(ArrayType(LEDGER_CREDIT)),
    )


def project_struct() -> Column:
    """The project without its labels; fields are NULL on account-level rows."""
    p = F.col("project")
    return F.struct(
        p["id"].alias("id"),
        p["number"].alias("number"),
        p["name"].alias("name"),
        p["ancestry_numbers"].alias("ancestry_numbers"),
        p["ancestors"].alias("ancestors"),
    )


# ------------------------------------------------------------------ builder


def build_ledger(
    billing: DataFrame,
    tiers: DataFrame,
    regions: DataFrame,
    *,
    account_id: str,
    provider: str,
    billed: str = GROSS,
    api_domain: str = DEFAULT_API_DOMAIN,
) -> DataFrame:
    """The 44-column ledger.

    ``billed="gross"`` sets BilledCost to the cost before credits;
    ``billed="net"`` sets it to the cost after credits (= EffectiveCost).
    ``tiers`` is the output of :func:`price_tiers`; ``regions`` has
    ``region_id`` and ``region_name``.
    """
    if billed not in (GROSS, NET):
        raise ValueError(f"billed must be 'gross' or 'net', not {billed!r}")

    t = broadcast_if_small(tiers.select(
        F.col("sku_id").alias("_t_sku"),
        F.col("start_usage_amount").alias("_t_start"),
        F.col("account_currency_amount").alias("_t_amount"),
        F.col("product_taxonomy").alias("_t_taxonomy"),
    ))
    r = broadcast_if_small(regions.select(F.col("region_id").alias("_r_id"), F.col("region_name").alias("_r_name")))

    joined = billing.join(
        t,
        (F.col("sku.id") == F.col("_t_sku")) & (F.col("price.tier_start_amount") == F.col("_t_start")),
        "left",
    ).join(r, F.col("location.region") == F.col("_r_id"), "left")

    cud = commitment_credit()
    period_start, period_end = billing_period()
    contracted = F.col("cost").cast(MONEY)
    effective = effective_cost()
    regular = is_regular()

    cols = {
        "AvailabilityZone": F.col("location.zone"),
        "BilledCost": contracted if billed == GROSS else effective,
        "BillingAccountId": F.lit(account_id),
        "BillingCurrency": F.col("currency"),
        "BillingPeriodStart": period_start,
        "BillingPeriodEnd": period_end,
        "ChargeCategory": charge_category(),
        "ChargeClass": charge_class(),
        "ChargeDescription": F.col("sku.description"),
        "ChargePeriodStart": F.col("usage_start_time"),
        "ChargePeriodEnd": F.col("usage_end_time"),
        "CommitmentDiscountCategory": commitment_category(cud),
        "CommitmentDiscountId": F.col("subscription.instance_id"),
        "CommitmentDiscountName": cud["full_name"],
        "ConsumedQuantity": F.when(regular, F.col("usage.amount").cast(QUANTITY)),
        "ConsumedUnit": F.when(regular, F.col("usage.unit")),
        "ContractedCost": contracted,
        "ContractedUnitPrice": F.col("price.effective_price").cast(MONEY),
        "EffectiveCost": effective,
        "ListCost": F.col("cost_at_list").cast(MONEY),
        "ListUnitPrice": F.when(regular, F.col("_t_amount")),
        "PricingCategory": pricing_category(cud),
        "PricingQuantity": F.when(regular, F.col("price.pricing_unit_quantity").cast(MONEY)),
        "PricingUnit": F.when(regular, F.col("price.unit")),
        "ProviderName": F.lit(provider),
        "PublisherName": publisher(provider),
        "RegionId": F.col("location.region"),
        "RegionName": F.col("_r_name"),
        "ResourceId": F.col("resource.global_name"),
        "ResourceName": F.col("resource.name"),
        "ResourceType": resource_type(api_domain),
        "ServiceCategory": F.col("_t_taxonomy"),
        "ServiceName": F.col("service.description"),
        "SkuId": F.when(regular, F.col("sku.id")),
        "SkuPriceId": sku_price_id(),
        "SubAccountId": F.col("billing_account_id"),
        "Tags": unified_tags(),
        "x_Credits": ledger_credits(),
        "x_CostType": F.col("cost_type"),
        "x_CurrencyConversionRate": F.col("currency_conversion_rate").cast(MONEY),
        "x_ExportTime": F.col("export_time"),
        "x_Location": F.col("location.location"),
        "x_Project": project_struct(),
        "x_ServiceId": F.col("service.id"),
    }
    return joined.select(*[cols[name].alias(name) for name in LEDGER_COLUMNS])


def with_money_quantity(ledger: DataFrame) -> DataFrame:
    """The ledger with ``ConsumedQuantity`` in the type of its money columns,
    for readers that expect it. A quantity of 1e18 or more has no such value and
    fails the job, rather than being lost."""
    return ledger.withColumn("ConsumedQuantity", F.col("ConsumedQuantity").cast(MONEY))


__all__ = [
    "GROSS",
    "NET",
    "build_ledger",
    "with_money_quantity",
    "price_tiers",
    "credit_total",
    "effective_cost",
    "unified_tags",
    "commitment_credit",
    "charge_category",
    "charge_class",
    "pricing_category",
    "billing_period",
    "resource_type",
    "resource_type_pattern",
    "sku_price_id",
    "publisher",
]
