"""Small billing exports built row by row for hand-computed cases.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from costlake.operators.ledger import build_ledger
from costlake.sources.schemas import BILLING_SCHEMA, PRICE_SCHEMA, REGION_SCHEMA

UTC = dt.timezone.utc


def ts(y: int, m: int, d: int, h: int = 0) -> dt.datetime:
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def charge(**over) -> dict:
    """One regular hourly charge with every field filled; ``over`` replaces fields."""
    start = over.pop("start", ts(2025, 12, 1, 10))
    row = {
        "billing_account_id": "0A0A0A-1B1B1B-2C2C2C",
        "service": {"id": "AAAA-BBBB-CCCC", "description": "Compute Fabric"},
        "sku": {"id": "SKU-1", "description": "Standard Core running in borealis-east1"},
        "usage_start_time": start,
        "usage_end_time": start + dt.timedelta(hours=1),
        "project": {
            "id": "proj-1",
            "number": "123",
            "name": "Project One",
            "ancestry_numbers": "/1/123/",
            "ancestors": [{"resource_name": "projects/123", "display_name": "Project One"}],
            "labels": [{"key": "team", "value": "core"}],
        },
        "labels": [{"key": "environment", "value": "prod"}],
        "system_labels": [{"key": "machine_type", "value": "std-4"}],
        "location": {"location": "borealis-east1", "country": "XX", "region": "borealis-east1", "zone": "borealis-east1-a"},
        "resource": {
            "name": "vm-1",
            "global_name": "//compute.cloudapis.example/projects/proj-1/zones/borealis-east1-a/instances/vm-1",
        },
        "tags": [{"key": "cost-center", "value": "cc1", "inherited": True, "namespace": "org/1"}],
        "transaction_type": "FIRST_PARTY",
        "seller_name": None,
        "export_time": start + dt.timedelta(hours=6),
        "cost": 10.0,
        "currency": "USD",
        "currency_conversion_rate": 1.0,
        "usage": {"amount": 3600.0, "unit": "seconds", "amount_in_pricing_units": 1.0, "pricing_unit": "hour"},
        "credits": [],
        "invoice": {"month": f"{start.year}{start.month:02d}"},
        "cost_type": "regular",
        "adjustment_info": None,
        "price": {
            "effective_price": "0.5",
            "tier_start_amount": "0",
            "unit": "hour",
            "pricing_unit_quantity": "1",
        },
        "cost_at_list": 12.0,
        "subscription": None,
    }
    row.update(over)
    return row


def _decimalise(row: dict) -> dict:
    from decimal import Decimal

    p = row.get("price")
    if p is not None:
        row = dict(row)
        row["price"] = {k: (Decimal(v) if k != "unit" and v is not None else v) for k, v in p.items()}
    return row


def billing_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([_decimalise(r) for r in rows], BILLING_SCHEMA)


def price_row(sku: str, tiers: list[tuple[float, float]], day: dt.date = dt.date(2025, 12, 15), taxonomy=None) -> dict:
    return {
        "export_time": dt.datetime(day.year, day.month, day.day, 1, tzinfo=UTC),
        "billing_account_id": "0A0A0A-1B1B1B-2C2C2C",
        "sku": {"id": sku, "description": "sku"},
        "service": {"id": "AAAA-BBBB-CCCC", "description": "Compute Fabric"},
        "product_taxonomy": taxonomy,
        "list_price": {
            "pricing_unit": "hour",
            "tiered_rates": [
                {"pricing_unit_quantity": 1.0, "start_usage_amount": s, "usd_amount": a, "account_currency_amount": a}
                for s, a in tiers
            ],
        },
    }


def prices_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def regions_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("borealis-east1", "Borealis East (Nordvik)")], REGION_SCHEMA)


def ledger_of(spark: SparkSession, rows: list[dict], prices: list[dict] | None = None, billed: str = "gross") -> DataFrame:
    from costlake.operators.ledger import price_tiers

    tiers = price_tiers(prices_df(spark, prices or [price_row("SKU-1", [(0.0, 0.6)])]), dt.date(2025, 12, 15))
    return build_ledger(
        billing_df(spark, rows), tiers, regions_df(spark), account_id="ACCT-ROOT", provider="Cloud Provider", billed=billed
    )


def daily_usage(days: list[dt.date], cost: float) -> list[dict]:
    """One usage charge of ``cost`` on each day."""
    return [charge(start=ts(d.year, d.month, d.day, 12), cost=cost, credits=None) for d in days]
