"""Physical plans: no Python in the hot path, no shuffle of the billing rows
to build the ledger, filters and column pruning down to the Parquet scan,
and partition pruning on a stored ledger."""

from __future__ import annotations

import contextlib
import io
import re

from costlake.plans import jobs, reports, tables
from costlake.settings import RunSettings
from costlake.sources import storage


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def billing_scans(text: str) -> list[str]:
    """The formatted details of each scan of the billing export."""
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and "billing_export" in b]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_no_python_in_report_plans(spark, sf0001):
    for name in ("build_gross_ledger", "spend_overview", "untagged_resources", "amortized_forecast", "reconcile_costs",
                 "team_forecast", "capacity_forecast", "credit_distribution"):
        text = plan(getattr(jobs, name)(spark, sf0001))
        assert not any(n in text for n in PYTHON_NODES), name


def test_ledger_build_does_not_shuffle_billing_rows(spark, sf0001):
    text = plan(jobs.build_gross_ledger(spark, sf0001))
    assert "BroadcastExchange" in text
    assert "hashpartitioning" not in text
    assert "SortMergeJoin" not in text


def test_report_window_and_columns_reach_the_scan(spark, sf0001):
    text = plan(jobs.spend_overview(spark, sf0001))
    scans = billing_scans(text)
    assert scans
    for scan in scans:
        pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
        assert "usage_start_time" in pushed
        schema = re.search(r"ReadSchema: (.*)", scan).group(1)
        for unused in ("labels", "tags", "resource", "adjustment_info", "system_labels"):
            assert f",{unused}:" not in schema and f"<{unused}:" not in schema, unused


def test_stored_ledger_prunes_date_partitions(spark, sf0001, tmp_path):
    s = RunSettings()
    path = storage.materialize_ledger(tables.ledger(spark, sf0001, s), str(tmp_path / "ledger"))
    stored = storage.read_ledger(spark, path)
    text = plan(reports.cost_by_service(stored, as_of=s.as_of))
    assert re.search(r"PartitionFilters: \[.*charge_date.*\]", text)


PASS_THROUGH = ("Sort", "Exchange", "Project", "Filter", "AQEShuffleRead", "ShuffleQueryStage", "WindowGroupLimit", "Window")


def window_inputs(text: str) -> list[str]:
    """For each Window node of a physical plan tree, the first operator below
    it that is not a sort, exchange, projection, filter or another window."""
    lines = [ln for ln in text.splitlines() if ln.strip()]

    def node(ln: str) -> tuple[int, str]:
        body = ln.lstrip(" :+-")
        return len(ln) - len(body), body.split(" ")[0].split("(")[0]

    found = []
    for i, ln in enumerate(lines):
        depth, name = node(ln)
        if name != "Window":
            continue
        for nxt in lines[i + 1 :]:
            d, n = node(nxt)
            if d <= depth:
                break
            if not n.startswith(PASS_THROUGH):
                found.append(n)
                break
    return found


WINDOWED = [
    "daily_trend", "cost_anomalies", "mom_growth", "pricing_mix", "untagged_resources", "cost_by_service",
    "publisher_spend", "amortized_forecast", "forecast_amortized_costs", "get_daily_costs", "seasonal_forecast",
    "quarterly_forecast", "get_month_over_month_growth", "commitment_opportunities", "cost_growth_drivers",
]


def test_windows_run_over_aggregated_rows_only(spark, sf0001):
    reports_ = {name: getattr(jobs, name)(spark, sf0001) for name in WINDOWED}
    # The anomaly follow-up stores its flags, so the windows are in the plan of the flags.
    as_of = RunSettings().as_of
    reports_["flagged_service_days"] = reports.flagged_service_days(tables.ledger(spark, sf0001), as_of=as_of, days=30, recent_days=7)
    for name, df in reports_.items():
        text = df._jdf.queryExecution().executedPlan().toString()
        inputs = window_inputs(text)
        assert inputs, name
        assert all(n in ("HashAggregate", "ObjectHashAggregate", "SortAggregate") for n in inputs), (name, inputs)
