"""Scans of the billing export, the price export, budgets and region names.

Each reader applies a declared schema, so a wider export still reads and the
plan only asks Parquet for the columns a query uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import BILLING_SCHEMA, BUDGET_SCHEMA, PRICE_SCHEMA, REGION_SCHEMA

BILLING_TABLE = "billing_export"
PRICE_TABLE = "price_export"
BUDGET_TABLE = "monthly_budgets"
REGION_TABLE = "region_catalog"


def _read(spark: SparkSession, source: str, schema, fmt: str) -> DataFrame:
    if fmt == "table":
        return spark.table(source).select(*schema.fieldNames())
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(source)
    if fmt == "json":
        return reader.json(source)
    return reader.format(fmt).load(source)


def read_billing(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """The nested billing export: one row per charge, no row key."""
    return _read(spark, source, BILLING_SCHEMA, fmt)


def read_prices(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """The price export: point-in-time SKU snapshots with tiered rates."""
    return _read(spark, source, PRICE_SCHEMA, fmt)


def read_budgets(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Monthly budgets: ``month`` (first day) and ``monthly_budget``."""
    return _read(spark, source, BUDGET_SCHEMA, fmt)


def read_regions(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Region display names keyed by region id."""
    return _read(spark, source, REGION_SCHEMA, fmt)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of exports."""
    return os.path.join(tables_dir, f"{name}.parquet")
