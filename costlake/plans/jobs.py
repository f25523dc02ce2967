"""Named jobs: each takes a Spark session and a folder of exported tables
(``billing_export``, ``price_export``, ``region_catalog``, ``monthly_budgets``
as Parquet) and returns the report as a lazy DataFrame.

Run settings (``as_of``, price snapshot date, account id, provider) come from
:class:`costlake.settings.RunSettings`, overridable through the Spark conf.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ..functions.dates import as_date, first_of_month
from ..operators.ledger import GROSS, NET, with_money_quantity
from ..settings import RunSettings
from ..sources import publishing, storage
from ..sources.storage import new_run_dir
from ..sources.writers import export_report, read_csv
from . import attribution, billing, checks, diagnostics, forecasts, insights, packs, planning, presets, reports, tables


# Name of the table that the materialised ledger is kept under.
STORED_LEDGER = "stored_ledger"


def _ctx(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, RunSettings]:
    s = RunSettings.from_conf(spark)
    return tables.ledger(spark, tables_dir, s, GROSS), s


# ----------------------------------------------------------------- ledger


def build_gross_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 44-column ledger with billed cost before credits, published as the
    temp view ``cost_ledger`` for ad hoc SQL."""
    from ..sources.schemas import LEDGER_COLUMNS
    from ..sources.writers import register_ledger

    led = tables.ledger(spark, tables_dir, billed=GROSS).select(*LEDGER_COLUMNS)
    register_ledger(led, "cost_ledger")
    return with_money_quantity(led)


def build_net_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with billed cost equal to effective cost."""
    return with_money_quantity(tables.ledger(spark, tables_dir, billed=NET))


def price_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..operators.ledger import price_tiers as tiers

    return tiers(tables.prices(spark, tables_dir), RunSettings.from_conf(spark).price_date)


# ---------------------------------------------------------------- reports


def spend_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.spend_overview(led, as_of=s.as_of)


def cost_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.cost_by_service(led, as_of=s.as_of)


def cost_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.cost_by_region(led, as_of=s.as_of)


def commitment_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.commitment_savings(led, as_of=s.as_of)


def pricing_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.pricing_mix(led, as_of=s.as_of)


def top_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.top_resources(led, as_of=s.as_of)


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.daily_trend(led, as_of=s.as_of)


def top_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.top_skus(led, as_of=s.as_of)


def tag_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.tag_allocation(led, as_of=s.as_of)


def untagged_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.untagged_resources(led, as_of=s.as_of)


def credit_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.credit_analysis(led, as_of=s.as_of)


def cost_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.cost_anomalies(led, as_of=s.as_of)


def mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.mom_growth(led, as_of=s.as_of)


def publisher_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.publisher_spend(led, as_of=s.as_of)


def charge_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.charge_breakdown(led, as_of=s.as_of)


def unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.unit_economics(led, as_of=s.as_of)


def regional_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.regional_efficiency(led, as_of=s.as_of)


def weekend_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.weekend_split(led, as_of=s.as_of)


def hourly_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.hourly_pattern(led, as_of=s.as_of)


def budget_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return reports.budget_tracking(led, tables.budgets(spark, tables_dir), as_of=s.as_of)


# -------------------------------------------------------------- forecasts


def linear_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return forecasts.linear_forecast(led, as_of=s.as_of)


def service_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return forecasts.service_forecast(led, as_of=s.as_of)


def seasonal_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return forecasts.seasonal_forecast(led, as_of=s.as_of)


def commitment_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return forecasts.commitment_expiry(led, as_of=s.as_of)


def growth_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return forecasts.growth_forecast(led, as_of=s.as_of)


def capacity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return forecasts.capacity_forecast(led, as_of=s.as_of)


def budget_runway(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return forecasts.budget_runway(led, tables.budgets(spark, tables_dir), as_of=s.as_of)


def team_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return forecasts.team_forecast(led, as_of=s.as_of)


def quarterly_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return forecasts.quarterly_forecast(led, as_of=s.as_of)


def amortized_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return forecasts.amortized_forecast(led, as_of=s.as_of)


FEATURE_SCHEMA = (
    "usage_date date, ServiceName string, RegionId string, PricingCategory string, year int, month int, "
    "day_of_week int, day_of_year int, is_weekend int, daily_cost double, daily_billed_cost double, "
    "daily_quantity double, daily_credits double, charge_count bigint, unique_resources bigint, "
    "cost_7day_avg double, cost_30day_avg double"
)


def ml_features_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily feature table as CSV with a header row (a fresh folder
    in the shared checkpoint folder) and return the rows read back from it."""
    led, s = _ctx(spark, tables_dir)
    path = new_run_dir(spark, "ml_features")
    export_report(forecasts.ml_features(led, as_of=s.as_of), path, "csv")
    return read_csv(spark, path, FEATURE_SCHEMA)


def learned_cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return insights.learned_cost_forecast(forecasts.ml_features(led, as_of=s.as_of), as_of=s.as_of)


# ---------------------------------------------------------------- presets


def _budget_if_set(spark: SparkSession, tables_dir: str, s: RunSettings) -> float | None:
    """The monthly budget of ``as_of``'s month, or None if it has none."""
    row = (
        tables.budgets(spark, tables_dir)
        .filter(F.col("month") == F.lit(first_of_month(s.as_of)))
        .select(F.col("monthly_budget").cast("double").alias("b"))
        .first()
    )
    return row and row["b"]


def _budget_for_month(spark: SparkSession, tables_dir: str, s: RunSettings) -> float:
    """The monthly budget of ``as_of``'s month; an error if it has none."""
    budget = _budget_if_set(spark, tables_dir, s)
    if budget is None:
        raise ValueError(f"no monthly budget for {first_of_month(s.as_of)}")
    return budget


def get_total_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.get_total_spend(led, as_of=s.as_of, days_back=90)


def get_cost_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.get_cost_by_service(led, as_of=s.as_of, days_back=30, limit_results=20)


def get_cost_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.get_cost_by_region(led, as_of=s.as_of, days_back=30)


def get_daily_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.get_daily_costs(led, as_of=s.as_of, days_back=30)


def find_cost_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.find_cost_anomalies(led, as_of=s.as_of, lookback_days=30, recent_days=7)


def forecast_next_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.forecast_next_month(led, as_of=s.as_of, history_days=90)


def forecast_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.forecast_by_service(led, as_of=s.as_of, history_days=60)


def check_budget_runway(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.check_budget_runway(led, as_of=s.as_of, monthly_budget=_budget_for_month(spark, tables_dir, s))


def find_commitment_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.find_commitment_savings(led, as_of=s.as_of, months_back=6)


def find_untagged_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.find_untagged_resources(led, as_of=s.as_of, days_back=7)


def get_cost_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.get_cost_by_tag(led, as_of=s.as_of, tag_key="team", days_back=30)


def compare_regional_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.compare_regional_pricing(led, as_of=s.as_of, service_name="Compute Fabric", days_back=30)


def get_month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.get_month_over_month_growth(led, as_of=s.as_of, months_back=6)


def get_top_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.get_top_resources(led, as_of=s.as_of, days_back=30, limit_results=50)


def analyze_credit_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.analyze_credit_usage(led, as_of=s.as_of, months_back=6)


def forecast_amortized_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return presets.forecast_amortized_costs(led, as_of=s.as_of, months_back=12, min_cost_threshold=10)


# ----------------------------------------------------------------- checks


def _check(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        led, s = _ctx(spark, tables_dir)
        return getattr(checks, name)(led, as_of=s.as_of)

    job.__name__ = name
    job.__doc__ = getattr(checks, name).__doc__
    return job


check_row_counts = _check("check_row_counts")
check_field_population = _check("check_field_population")
check_charge_categories = _check("check_charge_categories")
check_pricing_categories = _check("check_pricing_categories")
check_top_services = _check("check_top_services")
check_regions = _check("check_regions")
sample_charges = _check("sample_charges")
check_commitments = _check("check_commitments")
check_credits = _check("check_credits")
check_tags = _check("check_tags")
check_freshness = _check("check_freshness")
check_resource_types = _check("check_resource_types")
check_currencies = _check("check_currencies")
monthly_service_cost = _check("monthly_service_cost")
yesterday_row_count = _check("yesterday_row_count")
yesterday_field_population = _check("yesterday_field_population")
yesterday_sample = _check("yesterday_sample")


def reconcile_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return checks.reconcile_costs(led, tables.billing(spark, tables_dir), as_of=s.as_of)


def check_billing_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = RunSettings.from_conf(spark)
    return checks.check_billing_present(tables.billing(spark, tables_dir), as_of=s.as_of)


def check_prices_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = RunSettings.from_conf(spark)
    return checks.check_prices_present(tables.prices(spark, tables_dir), price_date=s.price_date)


# ------------------------------------------------------------ diagnostics


def _raw(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        s = RunSettings.from_conf(spark)
        return getattr(diagnostics, name)(tables.billing(spark, tables_dir), as_of=s.as_of)

    job.__name__ = name
    job.__doc__ = getattr(diagnostics, name).__doc__
    return job


credit_distribution = _raw("credit_distribution")
compare_cost_methods = _raw("compare_cost_methods")
sample_credited_rows = _raw("sample_credited_rows")
cost_type_breakdown = _raw("cost_type_breakdown")
credit_type_breakdown = _raw("credit_type_breakdown")


def ledger_cost_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return diagnostics.ledger_cost_gap(led, as_of=s.as_of)


# --------------------------------------------------------------- insights


def forecast_backtest_mape(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return insights.forecast_backtest(led, as_of=s.as_of)


def anomaly_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return insights.anomaly_resources(led, as_of=s.as_of)


def tagged_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return insights.tagged_spend_share(led, as_of=s.as_of)


# ------------------------------------------------------ billing and planning


def invoice_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.invoice_statement(tables.billing(spark, tables_dir))


def team_chargeback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.team_chargeback(tables.billing(spark, tables_dir))


def repeated_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the export with each charge once, and the extra copies apart for
    review, as ``charges-once`` and ``extra-copies`` in the shared folder.
    Return what the copies overstate. The cleaned export has the number of
    deliveries as one more column, which readers of exports leave out."""
    charges = storage.stored(billing.charges_once(tables.billing(spark, tables_dir)), "charges-once")
    storage.stored(billing.extra_copies(charges), "extra-copies")
    return billing.repeated_charges(charges)


def list_price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.list_price_audit(tables.billing(spark, tables_dir), tables.prices(spark, tables_dir))


def amortize_commitments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every billing row with its amortized cost, as ``amortized-charges``
    in the shared folder, and return each project's share of the fees."""
    charges = tables.billing(spark, tables_dir)
    projects = storage.stored(attribution.project_commitments(charges), "project-commitments")
    storage.stored(attribution.amortized_charges(charges, projects), "amortized-charges")
    return attribution.amortize_commitments(projects)


def hierarchy_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.hierarchy_costs(tables.billing(spark, tables_dir))


def tag_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = attribution.tag_pairs_with_cost(tables.billing(spark, tables_dir))
    return attribution.tag_spellings(storage.stored(pairs, "tag-pairs"))


def commitment_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return planning.commitment_opportunities(led, as_of=s.as_of)


def cost_growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.cost_growth_drivers(_ctx(spark, tables_dir)[0])


def forecast_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return planning.forecast_vs_actual(led, as_of=s.as_of)


# ------------------------------------------------------- storage and packs


def _store_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publishing.publish(tables.ledger(spark, tables_dir, billed=GROSS), STORED_LEDGER)


def materialize_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the gross ledger, partitioned by charge date, as the table
    ``stored_ledger`` and return it. A rerun replaces the table."""
    return with_money_quantity(_store_ledger(spark, tables_dir))


def publish_ledger(spark: SparkSession, tables_dir: str, old_price_date: str = "2025-06-15") -> DataFrame:
    """Move the published ledger from the prices of ``old_price_date`` to those
    of ``costlake.priceDate``, and report per service what that changed.

    The name stands for the old ledger until the new one is stored whole."""
    s = RunSettings.from_conf(spark)
    charges = tables.billing(spark, tables_dir)
    old = publishing.publish(tables.ledger_from(spark, charges, tables_dir, dataclasses.replace(s, price_date=as_date(old_price_date))))
    version = publishing.store_version(tables.ledger_from(spark, charges, tables_dir, s))
    changes = storage.stored(checks.compare_ledgers(old, spark.table(version)), "ledger-changes")
    publishing.switch_to(spark, version)
    return changes


def monthly_service_cost_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly cost per service, answered from the stored ledger's charge
    dates alone. Fails if the ledger built from the exports gives other rows."""
    as_of = RunSettings.from_conf(spark).as_of
    fresh = storage.stored(monthly_service_cost(spark, tables_dir), "monthly-cost")
    kept = storage.stored(checks.monthly_service_cost(_store_ledger(spark, tables_dir), as_of=as_of), "monthly-cost")
    checks.require_equal(kept, fresh)
    return kept.orderBy(F.col("month").desc(), F.col("monthly_cost").desc_nulls_last())


# Arguments for a closer look than the presets' defaults: short windows, few
# rows, another tag key and service.
CLOSE_LOOK = {
    "get_total_spend": {"days_back": 7},
    "get_cost_by_service": {"days_back": 7, "limit_results": 5},
    "get_cost_by_region": {"days_back": 7},
    "get_daily_costs": {"days_back": 7},
    "find_cost_anomalies": {"lookback_days": 60, "recent_days": 14},
    "forecast_next_month": {"history_days": 30},
    "forecast_by_service": {"history_days": 30},
    "check_budget_runway": {"monthly_budget": 2000},
    "find_commitment_savings": {"months_back": 3},
    "find_untagged_resources": {"days_back": 14},
    "get_cost_by_tag": {"tag_key": "environment", "days_back": 7},
    "compare_regional_pricing": {"service_name": "Warehouse Query", "days_back": 60},
    "get_month_over_month_growth": {"months_back": 3},
    "get_top_resources": {"days_back": 7, "limit_results": 5},
    "analyze_credit_usage": {"months_back": 3},
    "forecast_amortized_costs": {"months_back": 6, "min_cost_threshold": 50},
}


def preset_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure of the presets, run with the arguments of a closer look."""
    led, s = _ctx(spark, tables_dir)
    return packs.preset_figures(led, CLOSE_LOOK, as_of=s.as_of, work_dir=new_run_dir(spark, "preset-figures"))


def report_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pack named by ``costlake.pack`` (every preset by default) and
    return its manifest. Budgets are read only for packs that report on them."""
    led, s = _ctx(spark, tables_dir)
    pack = spark.conf.get("costlake.pack", "all")
    budgeted = "check_budget_runway" in packs.PACKS[pack]
    return packs.report_pack(
        led,
        pack,
        as_of=s.as_of,
        out_dir=new_run_dir(spark, "report_pack"),
        monthly_budget=_budget_if_set(spark, tables_dir, s) if budgeted else None,
    )


def deployment_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return packs.deployment_validation(
        led,
        tables.billing(spark, tables_dir),
        tables.prices(spark, tables_dir),
        as_of=s.as_of,
        price_date=s.price_date,
        work_dir=new_run_dir(spark, "validation"),
    )


def cost_discrepancy_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    led, s = _ctx(spark, tables_dir)
    return packs.cost_discrepancy_diagnosis(led, tables.billing(spark, tables_dir), as_of=s.as_of)
