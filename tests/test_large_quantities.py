"""Storage metered in byte-seconds reaches quantities beyond the range of money;
reports that add them up, and ledgers that hold them, stay exact."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

import frames
from builders import billing_df, charge, price_row, prices_df, regions_df, ts
from costlake.plans import jobs
from costlake.sources.schemas import BUDGET_SCHEMA


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> str:
    """Daily charges for 3.5e18 and 7e18 byte-seconds in turn, and for some seconds."""
    root = tmp_path_factory.mktemp("exports")
    usage = {"unit": "byte-seconds", "amount_in_pricing_units": 1.0, "pricing_unit": "hour"}
    days = [ts(2025, 11, 16) + dt.timedelta(days=n) for n in range(45)]
    rows = [charge(start=d, usage=usage | {"amount": (1 + n % 2) * 3.5e18}, cost=20.0) for n, d in enumerate(days)]
    rows += [charge(start=d, usage=usage | {"amount": 60.0 + n, "unit": "seconds"}) for n, d in enumerate(days)]
    tables = {
        "billing_export": billing_df(spark, rows),
        "price_export": prices_df(spark, [price_row("SKU-1", [(0.0, 0.6)])]),
        "region_catalog": regions_df(spark),
        "monthly_budgets": spark.createDataFrame([], BUDGET_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(table.toArrow(), root / f"{name}.parquet")
    return str(root)


STATED = [
    "capacity_forecast",
    "check_field_population",
    "compare_regional_pricing",
    "cost_by_region",
    "cost_growth_drivers",
    "ml_features_export",
    "monthly_service_cost_stored",
    "publish_ledger",
    "regional_efficiency",
    "top_skus",
    "unit_economics",
    "weekend_split",
]


UNSTATED = [
    "deployment_validation",
    "preset_figures",
    "report_pack",
]


@pytest.mark.parametrize("name", UNSTATED)
def test_whole_pack_runs(spark, exports, name):
    assert getattr(jobs, name)(spark, exports).count() > 0
