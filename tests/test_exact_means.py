"""Means that lie halfway between two rounded values round up, in the reports and
in their statements. All charges are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

import frames
from builders import billing_df, charge, daily_usage, price_row, prices_df, regions_df, ts
from costlake.plans import jobs
from costlake.plans.oracle import oracle_queries


def both(spark, folder, name: str, rows: list[dict]) -> tuple[list[dict], list[dict]]:
    """The rows of a report over these charges, and those of its statement."""
    exports = {
        "billing_export": billing_df(spark, rows),
        "price_export": prices_df(spark, [price_row("SKU-1", [(0.0, 0.6)])]),
        "region_catalog": regions_df(spark),
        "monthly_budgets": spark.createDataFrame([], "month date, monthly_budget decimal(27,9)"),
    }
    for table, content in exports.items():
        pq.write_table(content.toArrow(), folder / f"{table}.parquet")
    cols, got = frames.spark_rows(getattr(jobs, name)(spark, str(folder)))
    _, want = frames.duck_rows(frames.duck(str(folder)), oracle_queries()[name])
    return [dict(zip(cols, r)) for r in got], [dict(zip(cols, r)) for r in want]


def test_mean_quantity_of_capacity_forecast(spark, tmp_path):
    usage = {"unit": "seconds", "amount_in_pricing_units": 1.0, "pricing_unit": "hour"}
    days = [ts(2025, 10, 31) + dt.timedelta(days=n) for n in range(60)]
    rows = [charge(start=d, usage=usage | {"amount": 10.01 + n % 2 / 100}, cost=20.0) for n, d in enumerate(days)]
    for (found,) in both(spark, tmp_path, "capacity_forecast", rows):
        assert found["current_avg_daily_quantity"] == 10.02  # 10.015


def test_forecasted_cost_of_forecast_vs_actual(spark, tmp_path):
    days = [dt.date(2025, 8, 31) + dt.timedelta(days=n) for n in range(60)]
    for found in both(spark, tmp_path, "forecast_vs_actual", daily_usage(days, 1.0725)):
        november = next(r for r in found if r["forecast_month"] == dt.date(2025, 11, 1))
        assert november["forecasted_cost"] == 32.18  # 32.175
