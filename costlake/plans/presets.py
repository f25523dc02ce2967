"""Parameterised reports: the questions a cost assistant or a scheduled job
asks with a few typed arguments (days back, a tag key, a service name).

Each checks its arguments (windows must be positive integers, strings are
matched case-sensitively) and reuses the report and forecast plans, with the
small differences these presets have always had (e.g. the daily moving
average here is over unrounded daily sums).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import add_months, as_date, first_of_month, last_days, on_or_after
from ..functions.money import rnd
from ..functions.tags import tag_pairs
from ..operators.series import DAY, E, usage_rows, with_day
from . import forecasts, reports


def _positive(name: str, value) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"{name} must be a positive integer, got {value!r}")
    return value


def _positive_number(name: str, value) -> float:
    if isinstance(value, bool) or not isinstance(value, (int, float)) or value <= 0:
        raise ValueError(f"{name} must be a positive number, got {value!r}")
    return float(value)


def _text(name: str, value) -> str:
    if not isinstance(value, str) or not value:
        raise ValueError(f"{name} must be a non-empty string, got {value!r}")
    return value


def get_total_spend(ledger: DataFrame, *, as_of, days_back: int = 90) -> DataFrame:
    """Monthly billed and effective spend, savings and accounts per currency
    over ``days_back`` days (the oldest month is usually partial)."""
    _positive("days_back", days_back)
    d = with_day(last_days(usage_rows(ledger), as_date(as_of), days_back))
    g = d.groupBy(F.trunc(DAY, "month").alias("billing_month"), F.col("BillingCurrency").alias("currency")).agg(
        F.sum("BilledCost").alias("_b"), F.sum(E).alias("_e"), F.count_distinct("SubAccountId").alias("number_of_accounts")
    )
    return g.select(
        "billing_month",
        "currency",
        rnd("_b", 2).alias("total_billed_cost"),
        rnd("_e", 2).alias("total_effective_cost"),
        rnd(F.col("_b") - F.col("_e"), 2).alias("total_savings"),
        "number_of_accounts",
    ).orderBy(F.col("billing_month").desc(), "currency")


def get_cost_by_service(ledger: DataFrame, *, as_of, days_back: int = 30, limit_results: int = 20) -> DataFrame:
    _positive("days_back", days_back)
    _positive("limit_results", limit_results)
    return reports.cost_by_service(ledger, as_of=as_of, days=days_back, limit=limit_results)


def get_cost_by_region(ledger: DataFrame, *, as_of, days_back: int = 30) -> DataFrame:
    _positive("days_back", days_back)
    return reports.cost_by_region(ledger, as_of=as_of, days=days_back, with_quantity=False)


def get_daily_costs(ledger: DataFrame, *, as_of, days_back: int = 30) -> DataFrame:
    """Daily usage cost with a moving average of the unrounded daily sums of
    this and the six preceding dates that have rows."""
    _positive("days_back", days_back)
    d = with_day(last_days(usage_rows(ledger), as_date(as_of), days_back))
    g = d.groupBy(F.col(DAY).alias("usage_date")).agg(F.sum(E).alias("_s"), F.count_distinct("ServiceName").alias("services_used"))
    w = Window.orderBy("usage_date").rowsBetween(-6, 0)
    return g.select(
        "usage_date",
        rnd("_s", 2).alias("daily_cost"),
        rnd(F.avg("_s").over(w), 2).alias("seven_day_avg"),
        "services_used",
    ).orderBy(F.col("usage_date").desc())


def find_cost_anomalies(ledger: DataFrame, *, as_of, lookback_days: int = 30, recent_days: int = 7) -> DataFrame:
    _positive("lookback_days", lookback_days)
    _positive("recent_days", recent_days)
    return reports.cost_anomalies(ledger, as_of=as_of, days=lookback_days, recent_days=recent_days)


def forecast_next_month(ledger: DataFrame, *, as_of, history_days: int = 90, trend: str = "origin") -> DataFrame:
    """Next calendar month's usage cost from the trend of the last
    ``history_days`` complete days; day offsets count from ``as_of``.
    ``trend="ols"`` uses a least-squares line instead of the slope through
    the origin (see :func:`costlake.plans.forecasts.trend_fit`)."""
    _positive("history_days", history_days)
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=history_days)
    fit = forecasts.trend_fit(forecasts.daily_usage_cost(ledger, start, as_of), start, trend=trend, at=as_of)
    nxt = add_months(first_of_month(as_of), 1)
    nxt_end = add_months(nxt, 1)
    offsets = F.sequence(F.lit((nxt - as_of).days), F.lit((nxt_end - as_of).days - 1))
    per_day = fit.select("ybar", "level", "g", F.explode(offsets).alias("k")).select(
        "ybar", "g", (F.col("level") + F.col("g") * F.col("k")).alias("_c")
    )
    return per_day.groupBy().agg(
        F.round(F.sum("_c"), 2).alias("forecasted_cost"),
        rnd(F.first("ybar"), 2).alias("avg_daily_cost_base"),
        F.round(F.first("g"), 4).alias("daily_growth_rate"),
    ).select(F.lit(nxt).alias("forecast_month"), "forecasted_cost", "avg_daily_cost_base", "daily_growth_rate")


def forecast_by_service(ledger: DataFrame, *, as_of, history_days: int = 60) -> DataFrame:
    _positive("history_days", history_days)
    return forecasts.service_forecast(ledger, as_of=as_of, days=history_days, fixed_days=30)


def check_budget_runway(ledger: DataFrame, *, as_of, monthly_budget: float) -> DataFrame:
    _positive_number("monthly_budget", monthly_budget)
    return forecasts.budget_runway(ledger, monthly_budget, as_of=as_of, with_metric=False)


def find_commitment_savings(ledger: DataFrame, *, as_of, months_back: int = 6) -> DataFrame:
    _positive("months_back", months_back)
    return reports.commitment_savings(ledger, as_of=as_of, months=months_back)


def find_untagged_resources(ledger: DataFrame, *, as_of, days_back: int = 7) -> DataFrame:
    _positive("days_back", days_back)
    return reports.untagged_resources(ledger, as_of=as_of, days=days_back)


def get_cost_by_tag(
    ledger: DataFrame, *, as_of, tag_key: str = "team", days_back: int = 30, dedupe_tags: bool = False
) -> DataFrame:
    """Usage cost per value of one tag key across all tag sources (a row whose
    label and project label both carry the value counts twice, unless
    ``dedupe_tags`` counts each row once per value)."""
    _text("tag_key", tag_key)
    _positive("days_back", days_back)
    d = with_day(last_days(usage_rows(ledger), as_date(as_of), days_back)).withColumn(
        "_tag", F.explode(tag_pairs([tag_key], distinct=dedupe_tags))
    )
    g = d.groupBy(F.col("_tag.key").alias("tag_key"), F.col("_tag.value").alias("tag_value")).agg(
        F.count_distinct("ResourceId").alias("tagged_resources"),
        F.sum(E).alias("_e"),
        F.count_distinct("ServiceName").alias("services_used"),
    )
    return g.select("tag_key", "tag_value", "tagged_resources", rnd("_e", 2).alias("total_cost"), "services_used").orderBy(
        F.col("total_cost").desc_nulls_last()
    )


def compare_regional_pricing(
    ledger: DataFrame, *, as_of, service_name: str = "Compute Fabric", days_back: int = 30, min_cost: float = 10
) -> DataFrame:
    _text("service_name", service_name)
    _positive("days_back", days_back)
    return reports.regional_efficiency(
        ledger, as_of=as_of, days=days_back, min_cost=min_cost, service_name=service_name, with_unit_price=False
    ).orderBy("cost_per_unit")


def get_month_over_month_growth(ledger: DataFrame, *, as_of, months_back: int = 6) -> DataFrame:
    """Monthly usage cost per service over one window of ``months_back``
    months, with change from the previous shown month (the oldest, partial
    month is shown with no predecessor)."""
    _positive("months_back", months_back)
    as_of = as_date(as_of)
    d = with_day(on_or_after(usage_rows(ledger), add_months(as_of, -months_back)))
    monthly = d.groupBy(F.trunc(DAY, "month").alias("month"), "ServiceName").agg(F.round(F.sum(E), 2).alias("_mc"))
    return reports._monthly_change(monthly)


def get_top_resources(ledger: DataFrame, *, as_of, days_back: int = 30, limit_results: int = 50) -> DataFrame:
    _positive("days_back", days_back)
    _positive("limit_results", limit_results)
    return reports.top_resources(ledger, as_of=as_of, days=days_back, limit=limit_results)


def analyze_credit_usage(ledger: DataFrame, *, as_of, months_back: int = 6) -> DataFrame:
    _positive("months_back", months_back)
    return reports.credit_analysis(ledger, as_of=as_of, months=months_back, with_average=False)


def forecast_amortized_costs(
    ledger: DataFrame, *, as_of, months_back: int = 12, min_cost_threshold: float = 10, limit: int = 100
) -> DataFrame:
    """The amortized series keyed on the raw service category (series without
    a category get no forecast), first ``limit`` rows."""
    _positive("months_back", months_back)
    if isinstance(min_cost_threshold, bool) or not isinstance(min_cost_threshold, (int, float)) or min_cost_threshold < 0:
        raise ValueError(f"min_cost_threshold must be a non-negative number, got {min_cost_threshold!r}")
    out = forecasts.amortized_forecast(
        ledger, as_of=as_of, months=months_back, min_cost=min_cost_threshold, category_as_text=False, with_variance=False
    )
    return out.limit(limit)
