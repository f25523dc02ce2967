"""Load the exports from a folder of Parquet tables and build the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.ledger import GROSS, build_ledger, price_tiers
from ..settings import RunSettings
from ..sources.readers import (
    BILLING_TABLE,
    BUDGET_TABLE,
    PRICE_TABLE,
    REGION_TABLE,
    read_billing,
    read_budgets,
    read_prices,
    read_regions,
    table_path,
)


def billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_billing(spark, table_path(tables_dir, BILLING_TABLE))


def prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_prices(spark, table_path(tables_dir, PRICE_TABLE))


def budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_budgets(spark, table_path(tables_dir, BUDGET_TABLE))


def regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_regions(spark, table_path(tables_dir, REGION_TABLE))


def ledger_from(
    spark: SparkSession,
    billing_df: DataFrame,
    tables_dir: str,
    settings: RunSettings,
    billed: str = GROSS,
) -> DataFrame:
    """The ledger of ``billing_df`` priced from the folder's price snapshot."""
    return build_ledger(
        billing_df,
        price_tiers(prices(spark, tables_dir), settings.price_date, dedupe=settings.dedupe_prices),
        regions(spark, tables_dir),
        account_id=settings.account_id,
        provider=settings.provider,
        billed=billed,
        api_domain=settings.api_domain,
    )


def ledger(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None, billed: str = GROSS) -> DataFrame:
    """The ledger over every billing row in ``tables_dir``.

    When ``settings.ledger_table`` or ``settings.ledger_path`` names a stored
    gross ledger, the gross ledger is read from it (with its ``charge_date`` partition column, which
    report windows prune on) instead of being rebuilt from the export.
    """
    settings = settings or RunSettings.from_conf(spark)
    if settings.ledger_table and billed == GROSS:
        return spark.table(settings.ledger_table)
    if settings.ledger_path and billed == GROSS:
        from ..sources.storage import read_ledger

        return read_ledger(spark, settings.ledger_path)
    return ledger_from(spark, billing(spark, tables_dir), tables_dir, settings, billed)
