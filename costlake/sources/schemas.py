"""Declared schemas of the inputs and of the cost ledger.

Inputs are read with these schemas rather than inferred, so extra columns in
an export are ignored and a missing optional column reads as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(27, 9)
# Storage is metered in byte-seconds: a petabyte kept for an hour is 3.6e18,
# more than money's 18 whole digits.
QUANTITY = DecimalType(38, 9)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


KEY_VALUE = _s(("key", StringType()), ("value", StringType()))
ID_DESC = _s(("id", StringType()), ("description", StringType()))
ANCESTOR = _s(("resource_name", StringType()), ("display_name", StringType()))
CREDIT = _s(
    ("name", StringType()),
    ("amount", DoubleType()),
    ("full_name", StringType()),
    ("id", StringType()),
    ("type", StringType()),
)
RESOURCE_TAG = _s(
    ("key", StringType()),
    ("value", StringType()),
    ("inherited", BooleanType()),
    ("namespace", StringType()),
)

BILLING_SCHEMA = _s(
    ("billing_account_id", StringType()),
    ("service", ID_DESC),
    ("sku", ID_DESC),
    ("usage_start_time", TimestampType()),
    ("usage_end_time", TimestampType()),
    (
        "project",
        _s(
            ("id", StringType()),
            ("number", StringType()),
            ("name", StringType()),
            ("ancestry_numbers", StringType()),
            ("ancestors", ArrayType(ANCESTOR)),
            ("labels", ArrayType(KEY_VALUE)),
        ),
    ),
    ("labels", ArrayType(KEY_VALUE)),
    ("system_labels", ArrayType(KEY_VALUE)),
    (
        "location",
        _s(("location", StringType()), ("country", StringType()), ("region", StringType()), ("zone", StringType())),
    ),
    ("resource", _s(("name", StringType()), ("global_name", StringType()))),
    ("tags", ArrayType(RESOURCE_TAG)),
    ("transaction_type", StringType()),
    ("seller_name", StringType()),
    ("export_time", TimestampType()),
    ("cost", DoubleType()),
    ("currency", StringType()),
    ("currency_conversion_rate", DoubleType()),
    (
        "usage",
        _s(
            ("amount", DoubleType()),
            ("unit", StringType()),
            ("amount_in_pricing_units", DoubleType()),
            ("pricing_unit", StringType()),
        ),
    ),
    ("credits", ArrayType(CREDIT)),
    ("invoice", _s(("month", StringType()))),
    ("cost_type", StringType()),
    (
        "adjustment_info",
        _s(("id", StringType()), ("description", StringType()), ("mode", StringType()), ("type", StringType())),
    ),
    (
        "price",
        _s(
            ("effective_price", MONEY),
            ("tier_start_amount", MONEY),
            ("unit", StringType()),
            ("pricing_unit_quantity", MONEY),
        ),
    ),
    ("cost_at_list", DoubleType()),
    ("subscription", _s(("instance_id", StringType()))),
)

TIER = _s(
    ("pricing_unit_quantity", DoubleType()),
    ("start_usage_amount", DoubleType()),
    ("usd_amount", DoubleType()),
    ("account_currency_amount", DoubleType()),
)

PRICE_SCHEMA = _s(
    ("export_time", TimestampType()),
    ("billing_account_id", StringType()),
    ("sku", ID_DESC),
    ("service", ID_DESC),
    ("product_taxonomy", ArrayType(StringType())),
    ("list_price", _s(("pricing_unit", StringType()), ("tiered_rates", ArrayType(TIER)))),
)

BUDGET_SCHEMA = _s(("month", DateType()), ("monthly_budget", MONEY))

REGION_SCHEMA = _s(("region_id", StringType()), ("region_name", StringType()))

LEDGER_TAG = _s(
    ("key", StringType()),
    ("value", StringType()),
    ("x_type", StringType()),
    ("x_inherited", BooleanType()),
    ("x_namespace", StringType()),
)
LEDGER_CREDIT = _s(
    ("Name", StringType()),
    ("Amount", MONEY),
    ("FullName", StringType()),
    ("Id", StringType()),
    ("Type", StringType()),
)
LEDGER_PROJECT = _s(
    ("id", StringType()),
    ("number", StringType()),
    ("name", StringType()),
    ("ancestry_numbers", StringType()),
    ("ancestors", ArrayType(ANCESTOR)),
)

# The 44 ledger columns, in order.
LEDGER_SCHEMA = _s(
    ("AvailabilityZone", StringType()),
    ("BilledCost", MONEY),
    ("BillingAccountId", StringType()),
    ("BillingCurrency", StringType()),
    ("BillingPeriodStart", TimestampType()),
    ("BillingPeriodEnd", TimestampType()),
    ("ChargeCategory", StringType()),
    ("ChargeClass", StringType()),
    ("ChargeDescription", StringType()),
    ("ChargePeriodStart", TimestampType()),
    ("ChargePeriodEnd", TimestampType()),
    ("CommitmentDiscountCategory", StringType()),
    ("CommitmentDiscountId", StringType()),
    ("CommitmentDiscountName", StringType()),
    ("ConsumedQuantity", QUANTITY),
    ("ConsumedUnit", StringType()),
    ("ContractedCost", MONEY),
    ("ContractedUnitPrice", MONEY),
    ("EffectiveCost", MONEY),
    ("ListCost", MONEY),
    ("ListUnitPrice", MONEY),
    ("PricingCategory", StringType()),
    ("PricingQuantity", MONEY),
    ("PricingUnit", StringType()),
    ("ProviderName", StringType()),
    ("PublisherName", StringType()),
    ("RegionId", StringType()),
    ("RegionName", StringType()),
    ("ResourceId", StringType()),
    ("ResourceName", StringType()),
    ("ResourceType", StringType()),
    ("ServiceCategory", ArrayType(StringType())),
    ("ServiceName", StringType()),
    ("SkuId", StringType()),
    ("SkuPriceId", StringType()),
    ("SubAccountId", StringType()),
    ("Tags", ArrayType(LEDGER_TAG)),
    ("x_Credits", ArrayType(LEDGER_CREDIT)),
    ("x_CostType", StringType()),
    ("x_CurrencyConversionRate", MONEY),
    ("x_ExportTime", TimestampType()),
    ("x_Location", StringType()),
    ("x_Project", LEDGER_PROJECT),
    ("x_ServiceId", StringType()),
)

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
