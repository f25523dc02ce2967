"""Batch jobs that run many reports over one ledger slice: report packs for
a team, the post-deployment validation and the cost discrepancy diagnosis.

The slice a pack needs (its widest date window) is written once to the
shared folder and every report reads it back, so the raw export is scanned
and normalised once per pack, and a lost executor only re-reads files.
"""

from __future__ import annotations

import datetime as dt
import functools
import inspect
import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from ..functions.dates import add_months, as_date, last_days, on_or_after
from ..sources.storage import materialize_ledger, read_ledger, stored
from ..sources.writers import export_report, read_csv
from . import checks, diagnostics, forecasts, presets

# Members of each report pack, in the order they are written.
PACKS: dict[str, list[str]] = {
    "finance": [
        "get_total_spend",
        "get_daily_costs",
        "check_budget_runway",
        "forecast_next_month",
        "forecast_amortized_costs",
        "get_month_over_month_growth",
        "analyze_credit_usage",
    ],
    "engineering": [
        "get_cost_by_service",
        "get_cost_by_region",
        "get_top_resources",
        "compare_regional_pricing",
        "find_cost_anomalies",
        "get_cost_by_tag",
    ],
    "finops": [
        "get_total_spend",
        "forecast_by_service",
        "forecast_amortized_costs",
        "find_commitment_savings",
        "find_untagged_resources",
        "find_cost_anomalies",
        "check_budget_runway",
    ],
    "executive": [
        "get_total_spend",
        "get_month_over_month_growth",
        "forecast_next_month",
        "forecast_amortized_costs",
        "find_commitment_savings",
        "get_cost_by_service",
    ],
}
PACKS["all"] = [
    "get_total_spend",
    "get_cost_by_service",
    "get_cost_by_region",
    "get_daily_costs",
    "find_cost_anomalies",
    "forecast_next_month",
    "forecast_by_service",
    "check_budget_runway",
    "find_commitment_savings",
    "find_untagged_resources",
    "get_cost_by_tag",
    "compare_regional_pricing",
    "get_month_over_month_growth",
    "get_top_resources",
    "analyze_credit_usage",
    "forecast_amortized_costs",
]
PACKS["cost_operations"] = PACKS["finops"]


def report_start(report: str, as_of: dt.date, **arguments) -> dt.date:
    """Earliest charge date that a preset reads with these arguments and its
    defaults. The budget runway has no window argument: it reads from the
    month's start or 30 days back."""
    known = {k: p.default for k, p in inspect.signature(getattr(presets, report)).parameters.items()} | arguments
    if "months_back" in known:
        return add_months(as_of, -known["months_back"])
    days = [known[k] for k in ("days_back", "history_days", "lookback_days") if k in known]
    return as_of - dt.timedelta(days=days[0] if days else 31)


def pack_start(pack: str, as_of: dt.date) -> dt.date:
    """Earliest charge date that any report of the pack reads."""
    return min(report_start(report, as_of) for report in PACKS[pack])


def write_slice(ledger: DataFrame, start: dt.date, path: str) -> DataFrame:
    """Write the ledger rows from ``start`` on and return the stored slice."""
    materialize_ledger(on_or_after(ledger, start), path)
    return read_ledger(ledger.sparkSession, path)


def report_pack(
    ledger: DataFrame,
    pack: str,
    *,
    as_of,
    out_dir: str,
    monthly_budget: float | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """Write each report of ``pack`` to ``out_dir/<report>`` and return a
    manifest (pack, report, path, rows) read back from the written files.
    Without a budget, the budget runway is written with NULL budget columns."""
    if pack not in PACKS:
        raise ValueError(f"unknown pack {pack!r}; choose from {sorted(PACKS)}")
    as_of = as_date(as_of)
    spark = ledger.sparkSession
    sl = write_slice(ledger, pack_start(pack, as_of), os.path.join(out_dir, "_ledger_slice"))
    makers: dict[str, Callable[[], DataFrame]] = {
        "check_budget_runway": lambda: forecasts.budget_runway(sl, monthly_budget, as_of=as_of, with_metric=False),
    }
    manifest = []
    for name in PACKS[pack]:
        make = makers.get(name) or (lambda fn=getattr(presets, name): fn(sl, as_of=as_of))
        path = os.path.join(out_dir, name)
        export_report(make(), path, fmt)
        manifest.append((pack, name, path))
    frames = []
    for pack_name, name, path in manifest:
        reader = read_csv(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
        frames.append(
            reader.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(pack_name).alias("pack"), F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------- figures

# Columns that name a row of each preset's result; the budget runway has one row.
PRESET_KEYS = {
    "get_total_spend": ["billing_month", "currency"],
    "get_cost_by_service": ["ServiceName"],
    "get_cost_by_region": ["RegionId", "RegionName"],
    "get_daily_costs": ["usage_date"],
    "find_cost_anomalies": ["usage_date", "ServiceName"],
    "forecast_next_month": ["forecast_month"],
    "forecast_by_service": ["ServiceName"],
    "check_budget_runway": [],
    "find_commitment_savings": ["month", "CommitmentDiscountCategory"],
    "find_untagged_resources": ["ServiceName", "ResourceType", "ResourceId", "ResourceName", "RegionName"],
    "get_cost_by_tag": ["tag_key", "tag_value"],
    "compare_regional_pricing": ["ServiceName", "RegionName", "ConsumedUnit"],
    "get_month_over_month_growth": ["month", "ServiceName"],
    "get_top_resources": ["ResourceType", "ResourceId", "ResourceName", "ServiceName", "RegionName"],
    "analyze_credit_usage": ["month", "credit_type"],
    "forecast_amortized_costs": ["billing_month", "ProviderName", "ServiceCategory", "ServiceName", "ChargeCategory"],
}


def figures(report: DataFrame, keys: list[str]) -> DataFrame:
    """A report in long form: ``row_key`` (the key columns as text, an array's
    elements in its place), ``measure`` and ``value`` for each numeric column."""
    parts = []
    for key in keys:
        if isinstance(report.schema[key].dataType, ArrayType):
            parts.append(F.coalesce(F.col(key).cast("array<string>"), F.array(F.lit(None).cast("string"))))
        else:
            parts.append(F.array(F.col(key).cast("string")))
    numbers = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name not in keys]
    measures = F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers]))
    row_key = F.flatten(F.array(*parts)) if parts else F.array().cast("array<string>")
    return report.select(row_key.alias("row_key"), measures.alias("_m")).select("row_key", "_m.measure", "_m.value")


def preset_figures(ledger: DataFrame, arguments: dict[str, dict], *, as_of, work_dir: str) -> DataFrame:
    """Run presets, each with its own arguments, and return every figure they
    report, e.g. to compare two runs or ledgers. The rows that the widest
    window needs are stored once in ``work_dir``. A window, limit or budget
    that is not positive fails."""
    as_of = as_date(as_of)
    # Wrong arguments fail here, before anything is written.
    for name, chosen in arguments.items():
        getattr(presets, name)(ledger, as_of=as_of, **chosen)
    start = min(report_start(name, as_of, **chosen) for name, chosen in arguments.items())
    kept = write_slice(ledger, start, os.path.join(work_dir, "_ledger_slice"))
    found = [
        figures(getattr(presets, name)(kept, as_of=as_of, **chosen), PRESET_KEYS[name]).select(F.lit(name).alias("preset"), "*")
        for name, chosen in arguments.items()
    ]
    return functools.reduce(DataFrame.unionByName, found)


# --------------------------------------------------------- validation


def _outcome(name: str, df: DataFrame, passed, detail) -> DataFrame:
    return df.agg(passed.alias("passed"), detail.alias("detail")).select(
        F.lit(name).alias("check"), F.coalesce(F.col("passed"), F.lit(False)).alias("passed"), F.col("detail")
    )


def _has_rows(name: str, df: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return _outcome(name, df, n > 0, F.concat(n.cast("string"), F.lit(" rows")))


def deployment_validation(
    ledger: DataFrame,
    billing: DataFrame,
    prices: DataFrame,
    *,
    as_of,
    price_date,
    work_dir: str,
) -> DataFrame:
    """Run the twenty ledger and source checks and say which pass.

    The last 90 days of the ledger are written once to ``work_dir``; every
    check reads that slice. Each outcome is one aggregate row, and the rows
    are unioned, so nothing but the outcomes reaches the Spark driver.
    """
    as_of = as_date(as_of)
    sl = write_slice(ledger, as_of - dt.timedelta(days=90), os.path.join(work_dir, "_ledger_slice"))
    c = checks
    rows = c.check_row_counts(sl, as_of=as_of)
    span = F.datediff(F.max("usage_date"), F.min("usage_date")) + 1
    # Every day of the window is compared, so a day that only one side has fails; costs are compared for the last week.
    daily = c.reconcile_costs(sl, billing, as_of=as_of, days=90)
    recent = F.col("usage_date") >= F.lit(as_of - dt.timedelta(days=7))
    difference = F.when(recent, F.greatest(F.abs("cost_difference"), F.abs("effective_cost_difference")))
    lost = F.count_if(F.col("cost_difference").isNull())
    out = [
        _outcome(
            "check_row_counts",
            rows,
            (F.count(F.lit(1)) == span) & (F.min("total_effective_cost") > 0),
            F.concat(F.count(F.lit(1)).cast("string"), F.lit(" days, minimum cost "), F.min("total_effective_cost").cast("string")),
        ),
        _outcome(
            "reconcile_costs",
            daily,
            (lost == 0) & (F.max(difference) < 0.01),
            F.concat(F.max(difference).cast("string"), F.lit(" largest daily difference, "), lost.cast("string"), F.lit(" days on one side only")),
        ),
    ]
    pop = c.check_field_population(sl, as_of=as_of)
    required = [
        "null_effective_cost",
        "null_billed_cost",
        "null_contracted_cost",
        "null_charge_category",
        "null_currency",
        "null_provider",
        "null_charge_start",
        "null_charge_end",
        "null_billing_start",
    ]
    total_nulls = sum((F.first(n) for n in required), F.lit(0))
    out.append(_outcome("check_field_population", pop, total_nulls == 0, F.concat(total_nulls.cast("string"), F.lit(" NULLs in required fields"))))
    cats = c.check_charge_categories(sl, as_of=as_of)
    out.append(
        _outcome(
            "check_charge_categories",
            cats,
            (F.max_by("ChargeCategory", "total_cost") == "usage")
            & (F.count_if(~F.col("ChargeCategory").isin("usage", "tax", "adjustment")) == 0),
            F.concat_ws(",", F.collect_list("ChargeCategory")),
        )
    )
    pcats = c.check_pricing_categories(sl, as_of=as_of)
    out.append(
        _outcome(
            "check_pricing_categories",
            pcats,
            F.count_if(~F.coalesce(F.col("PricingCategory").isin("standard", "committed"), F.lit(False))) == 0,
            F.concat_ws(",", F.collect_list("PricingCategory")),
        )
    )
    out.append(_has_rows("check_top_services", c.check_top_services(sl, as_of=as_of)))
    regions = c.check_regions(sl, as_of=as_of)
    out.append(
        _outcome(
            "check_regions",
            regions,
            F.count_if(F.col("RegionName").isNotNull()) > 0,
            F.concat(F.count_if(F.col("RegionName").isNull()).cast("string"), F.lit(" region ids without a name")),
        )
    )
    out.append(_has_rows("sample_charges", c.sample_charges(sl, as_of=as_of)))
    com = c.check_commitments(sl, as_of=as_of)
    out.append(
        _outcome(
            "check_commitments",
            com,
            F.count_if(~F.col("CommitmentDiscountCategory").isin("Spend", "Usage")) == 0,
            F.concat_ws(",", F.collect_list("CommitmentDiscountCategory")),
        )
    )
    cr = c.check_credits(sl, as_of=as_of)
    out.append(
        _outcome("check_credits", cr, F.count_if(F.col("total_credit_amount") > 0) == 0, F.concat(F.lit("largest daily credit total "), F.max("total_credit_amount").cast("string")))
    )
    tags = c.check_tags(sl, as_of=as_of)
    out.append(
        _outcome("check_tags", tags, F.count_distinct("tag_type") == 4, F.concat_ws(",", F.collect_list("tag_type")))
    )
    fr = c.check_freshness(sl, as_of=as_of)
    out.append(_outcome("check_freshness", fr, F.first("days_lag") <= 2, F.concat(F.lit("lag "), F.first("days_lag").cast("string"), F.lit(" days"))))
    out.append(_has_rows("check_resource_types", c.check_resource_types(sl, as_of=as_of)))
    cur = c.check_currencies(sl, as_of=as_of)
    out.append(_outcome("check_currencies", cur, F.count(F.lit(1)) >= 1, F.concat_ws(",", F.collect_list("BillingCurrency"))))
    out.append(_has_rows("monthly_service_cost", c.monthly_service_cost(sl, as_of=as_of)))
    yc = c.yesterday_row_count(sl, as_of=as_of)
    out.append(_outcome("yesterday_row_count", yc, F.first("total_rows") > 0, F.concat(F.first("total_rows").cast("string"), F.lit(" rows"))))
    yp = c.yesterday_field_population(sl, as_of=as_of)
    out.append(
        _outcome(
            "yesterday_field_population",
            yp,
            (F.first("null_effective_cost") == 0) & (F.first("null_charge_category") == 0),
            F.concat(F.first("null_effective_cost").cast("string"), F.lit(" NULL costs")),
        )
    )
    out.append(_has_rows("yesterday_sample", c.yesterday_sample(sl, as_of=as_of)))
    bp = c.check_billing_present(billing, as_of=as_of)
    out.append(_outcome("check_billing_present", bp, F.first("row_count") > 0, F.concat(F.first("row_count").cast("string"), F.lit(" rows"))))
    pp = c.check_prices_present(prices, price_date=price_date)
    out.append(_outcome("check_prices_present", pp, F.first("row_count") > 0, F.concat(F.first("row_count").cast("string"), F.lit(" rows"))))
    result = out[0]
    for f in out[1:]:
        result = result.unionByName(f)
    return result


def cost_discrepancy_diagnosis(ledger: DataFrame, billing: DataFrame, *, as_of, days: int = 7) -> DataFrame:
    """One row per day explaining the gap between ledger and export: row
    counts on both sides (extra ledger rows mean duplicated price rows), cost
    with and without credits on both sides, credits, cost outside regular
    usage, the largest credited charges, and a short finding.

    The window's raw rows are stored once, with the columns that the
    diagnostics use, so the export is scanned once and the ledger once."""
    as_of = as_date(as_of)
    used = ["usage_start_time", "export_time", "service", "sku", "cost", "cost_type", "credits"]
    billing = stored(last_days(billing, as_of, days, "usage_start_time").select(*used), "diagnosed-charges")
    dist = diagnostics.credit_distribution(billing, as_of=as_of, days=days).select(
        "usage_date", F.col("total_rows").alias("source_rows"), "rows_with_credits", "total_credits"
    )
    meth = diagnostics.compare_cost_methods(billing, as_of=as_of, days=days).select(
        "usage_date",
        F.col("expected_billed_cost").alias("source_cost"),
        F.col("expected_effective_cost").alias("source_effective_cost"),
    )
    gap = diagnostics.ledger_cost_gap(ledger, as_of=as_of, days=days).select(
        "usage_date",
        F.col("row_count").alias("ledger_rows"),
        "ledger_billed_cost",
        "ledger_effective_cost",
    )
    types = (
        diagnostics.cost_type_breakdown(billing, as_of=as_of, days=days)
        .filter(F.col("cost_type").isNull() | (F.col("cost_type") != "regular"))
        .groupBy("usage_date")
        .agg(F.round(F.sum("total_cost"), 4).alias("non_regular_cost"), F.count(F.lit(1)).alias("non_regular_types"))
    )
    kinds = (
        diagnostics.credit_type_breakdown(billing, as_of=as_of, days=days)
        .groupBy("usage_date")
        .agg(F.count(F.lit(1)).alias("credit_types"))
    )
    sample = diagnostics.sample_credited_rows(billing, as_of=as_of, days=days)
    charge = F.struct(F.abs("cost").alias("size"), "service", "sku", "cost", "total_credits", "effective_cost")
    largest = sample.groupBy("usage_date").agg(F.sort_array(F.collect_list(charge), asc=False).alias("largest_credited_charges"))
    j = dist.join(meth, "usage_date", "full").join(gap, "usage_date", "full")
    for part in (types, kinds, largest):
        j = j.join(part, "usage_date", "left")
    billed_gap = F.round(F.col("ledger_billed_cost") - F.col("source_cost"), 4)
    eff_gap = F.round(F.col("ledger_effective_cost") - F.col("source_effective_cost"), 4)
    extra = F.col("ledger_rows") - F.col("source_rows")
    finding = (
        F.when(F.col("ledger_rows").isNull(), "no ledger rows for this day")
        .when(F.col("source_rows").isNull(), "no export rows for this day")
        .when(extra > 0, "duplicated price rows repeat charges")
        .when(extra < 0, "ledger lost rows")
        .when(F.abs(eff_gap) >= 0.01, "effective cost differs from cost plus credits")
        .when(F.abs(billed_gap) >= 0.01, "billed cost includes credits")
        .otherwise("reconciled")
    )
    return j.select(
        "usage_date",
        "source_rows",
        "ledger_rows",
        extra.alias("extra_ledger_rows"),
        "source_cost",
        "ledger_billed_cost",
        billed_gap.alias("billed_gap"),
        "source_effective_cost",
        "ledger_effective_cost",
        eff_gap.alias("effective_gap"),
        "rows_with_credits",
        "total_credits",
        F.coalesce("credit_types", F.lit(0)).alias("credit_types"),
        F.coalesce("non_regular_cost", F.lit(0.0)).alias("non_regular_cost"),
        F.coalesce("non_regular_types", F.lit(0)).alias("non_regular_types"),
        F.transform("largest_credited_charges", lambda c: c.dropFields("size")).alias("largest_credited_charges"),
        finding.alias("finding"),
    ).orderBy(F.col("usage_date").desc())


__all__ = ["PACKS", "report_pack", "deployment_validation", "cost_discrepancy_diagnosis"]
