"""Forecasts from the ledger: linear trend, per-service bands, seasonal,
commitment expiry, compound growth, capacity, budget runway, team, quarterly,
amortized series and a daily feature table for outside models.

Every model is fitted on aggregates (one row per day, month or quarter and
series), so the charge table is scanned and reduced once and the fitting
works on a number of rows bounded by the calendar and the service catalog.
Models are kept as the classic FinOps queries define them; where that is
statistically odd (the trend slope is fitted through the origin and then
added to the mean) the docstring says so.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import (
    add_months,
    as_date,
    closed_days,
    days_in_month,
    first_of_month,
    last_days,
    last_months,
    on_or_after,
    quarter_start,
    between_days,
)
from ..functions.money import pct, rnd
from ..functions.tags import TEAM_KEYS, tag_pairs
from ..operators.series import B, DAY, E, QTY, day_col, month_col, usage_rows, with_day


def _days_from(start: dt.date) -> Column:
    return F.datediff(day_col(), F.lit(start))


def daily_usage_cost(ledger: DataFrame, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """Usage cost per day in ``[start, end)``: ``_s`` exact, ``y`` rounded to cents."""
    return (
        with_day(between_days(usage_rows(ledger), start, end_exclusive))
        .groupBy(day_col().alias(DAY))
        .agg(F.sum(E).alias("_s"))
        .withColumn("y", F.round("_s", 2))
    )


TRENDS = ("origin", "ols")


def trend_fit(daily: DataFrame, origin: dt.date, trend: str = "origin", at: dt.date | None = None) -> DataFrame:
    """One row: mean daily cost ``ybar``, slope ``g`` and ``level``, the
    fitted cost on day ``at`` (so day ``at + k`` costs ``level + g*k``), with
    ``x`` = days since ``origin``.

    ``trend="origin"`` (the default) takes ``g = sum(x*y)/sum(x*x)``, a slope
    through the origin, and ``level = ybar``: a flat series still shows
    growth. ``trend="ols"`` fits a least-squares line, whose level is its
    value at ``at``; a flat series then stays flat."""
    if trend not in TRENDS:
        raise ValueError(f"trend must be one of {TRENDS}, not {trend!r}")
    x = _days_from(origin).cast("double")
    y = F.col("y").cast("double")
    # ``ybar`` is the exact decimal mean, for display; ``ybar_d`` the same
    # mean in double precision for the forecast arithmetic (a decimal mean of
    # cents keeps only six places).
    if trend == "origin":
        g = F.try_divide(F.sum(x * y), F.nullif(F.sum(x * x), F.lit(0.0)))
    else:
        g = F.regr_slope(y, x)
    fit = daily.agg(
        F.avg("y").alias("ybar"),
        F.avg(y).alias("ybar_d"),
        F.avg(x).alias("_xbar"),
        g.alias("g"),
        F.count(F.lit(1)).alias("n_days"),
    )
    if trend == "origin":
        level = F.col("ybar_d")
    else:
        x_at = float(((at or origin) - origin).days)
        level = F.col("ybar_d") + F.col("g") * (F.lit(x_at) - F.col("_xbar"))
    return fit.withColumn("level", level).drop("_xbar")


def linear_forecast(ledger: DataFrame, *, as_of, days: int = 90, horizon: int = 90, trend: str = "origin") -> DataFrame:
    """Daily cost ``level + g*k`` for ``k = 0..horizon`` from ``as_of``,
    summed by calendar month (``days_in_month`` counts forecast days); see
    :func:`trend_fit` for the two trends."""
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=days)
    fit = trend_fit(daily_usage_cost(ledger, start, as_of), start, trend=trend, at=as_of)
    k = F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("k")
    days_out = fit.select("level", "g", k).select(
        F.date_add(F.lit(as_of), F.col("k")).alias("_d"),
        (F.col("level") + F.col("g") * F.col("k")).alias("_c"),
    )
    return (
        days_out.groupBy(F.trunc("_d", "month").alias("forecast_month"))
        .agg(F.round(F.sum("_c"), 2).alias("forecasted_cost"), F.count(F.lit(1)).alias("days_in_month"))
        .orderBy("forecast_month")
    )


def _service_daily_stats(ledger: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    d = with_day(closed_days(usage_rows(ledger), as_of, days))
    daily = d.groupBy("ServiceName", DAY).agg(F.sum(E).alias("_s"))
    return daily.groupBy("ServiceName").agg(
        F.avg("_s").alias("m"), F.stddev_samp(F.col("_s").cast("double")).alias("sd")
    )


def service_forecast(ledger: DataFrame, *, as_of, days: int = 60, min_avg: float = 1, fixed_days: int | None = None) -> DataFrame:
    """Next month's usage cost per service, mean daily cost times the days of
    next month, with a one-standard-deviation band (the low end may be
    negative). ``fixed_days`` replaces the month length with a constant."""
    as_of = as_date(as_of)
    nxt = add_months(first_of_month(as_of), 1)
    d = fixed_days if fixed_days is not None else days_in_month(nxt)
    st = _service_daily_stats(ledger, as_of, days).filter(F.col("m") > F.lit(min_avg))
    m = F.col("m").cast("double")
    cols = [
        "ServiceName",
        rnd("m", 2).alias("avg_daily_cost"),
    ]
    if fixed_days is None:
        cols.append(F.lit(d).cast("int").alias("days_in_next_month"))
    cols += [
        rnd(F.col("m") * F.lit(d), 2).alias("forecasted_monthly_cost"),
        F.round((m - F.col("sd")) * F.lit(d), 2).alias("low_estimate"),
        F.round((m + F.col("sd")) * F.lit(d), 2).alias("high_estimate"),
    ]
    if fixed_days is None:
        cols.append(F.lit(nxt).alias("next_month"))
    return st.select(*cols).orderBy(F.col("forecasted_monthly_cost").desc_nulls_last())


def seasonal_forecast(
    ledger: DataFrame, *, as_of, months: int = 24, horizon: int = 6, fan_out: bool = False
) -> DataFrame:
    """Monthly forecasts from last year's same month (or the month number's
    average) grown by the mean month-over-month growth of the last six months.
    The base is matched on month number, one row per forecast month.

    ``fan_out=True`` joins without matching the month: each forecast month
    is repeated once per month of last year, with that month's cost as its
    base (up to 12 rows per forecast month; the month number's average when
    last year is empty).

    The charges are aggregated once, to one row per month; the pattern per
    month number, the growth rate and last year's base are windows over
    those few rows, so the export is scanned a single time."""
    as_of = as_date(as_of)
    monthly = (
        with_day(last_months(usage_rows(ledger), as_of, months))
        .groupBy(month_col().alias("month"))
        .agg(F.round(F.sum(E), 2).alias("mc"))
        .withColumn("month_number", F.month("month"))
    )
    by_number = Window.partitionBy("month_number")
    in_order = Window.orderBy("month")
    prev_mc = F.lag("mc").over(in_order)
    consecutive = (F.lag("month").over(in_order) == F.add_months("month", -1)) & (
        F.col("month") >= F.lit(add_months(as_of, -6))
    )
    rate = F.when(
        consecutive, F.try_divide((F.col("mc") - prev_mc).cast("double"), F.nullif(prev_mc.cast("double"), F.lit(0.0)))
    )
    base_year = add_months(as_of, -12).year
    rows = monthly.select(
        "month_number",
        F.avg("mc").over(by_number).alias("_avg"),
        F.stddev_samp(F.col("mc").cast("double")).over(by_number).alias("_sd"),
        F.max(F.when(F.year("month") == base_year, F.col("mc"))).over(by_number).alias("_ly"),
        F.collect_list(F.when(F.year("month") == base_year, F.col("mc"))).over(Window.partitionBy()).alias("_ly_all"),
        rate.alias("_rate"),
    ).withColumn("gr", F.avg("_rate").over(Window.partitionBy()))
    pattern = rows.groupBy("month_number").agg(
        F.first("_avg").alias("_avg"),
        F.first("_sd").alias("_sd"),
        F.first("_ly").alias("_ly"),
        F.first("_ly_all").alias("_ly_all"),
        F.first("gr").alias("gr"),
    )
    steps = pattern.sparkSession.createDataFrame(
        [(k, first_of_month(add_months(as_of, k)), add_months(as_of, k).month) for k in range(1, horizon + 1)],
        "k int, forecast_month date, month_number int",
    )
    j = F.broadcast(steps).join(pattern, "month_number", "inner")
    if fan_out:
        j = j.withColumn("_ly", F.explode_outer("_ly_all"))
    base = F.coalesce(F.col("_ly"), F.col("_avg")).cast("double")
    return j.select(
        "forecast_month",
        F.col("month_number").cast("int").alias("month_number"),
        F.round(base * F.pow(F.lit(1.0) + F.col("gr"), F.col("k")), 2).alias("forecasted_cost"),
        rnd("_avg", 2).alias("historical_avg_for_month"),
        F.round("_sd", 2).alias("historical_stddev"),
    ).orderBy("forecast_month")


def commitment_expiry(ledger: DataFrame, *, as_of, days: int = 90, recent_days: int = 30, min_savings: float = 10) -> DataFrame:
    """Commitments that have lapsed (not seen in the last 7 days) or run over
    330 days, or whose daily savings exceed ``min_savings``, with the cost of
    losing them. Daily figures are means per ledger row of the last 30 days."""
    as_of = as_date(as_of)
    d = with_day(last_days(usage_rows(ledger), as_of, days)).filter(F.col("CommitmentDiscountId").isNotNull())
    recent = day_col() >= F.lit(as_of - dt.timedelta(days=recent_days))
    g = d.groupBy("ServiceName", "CommitmentDiscountId", "CommitmentDiscountName").agg(
        F.min(DAY).alias("_first"),
        F.max(DAY).alias("last_seen"),
        F.round(F.avg(F.when(recent, F.col(E))), 2).alias("_e"),
        F.round(F.avg(F.when(recent, F.col(B))), 2).alias("_b"),
    )
    status = (
        F.when(F.col("last_seen") < F.lit(as_of - dt.timedelta(days=7)), "Expired")
        .when(F.datediff("last_seen", "_first") > 330, "Expiring Soon")
        .otherwise("Active")
    )
    savings = F.round(F.col("_b") - F.col("_e"), 2)
    out = g.select(
        "ServiceName",
        "CommitmentDiscountId",
        "CommitmentDiscountName",
        status.alias("commitment_status"),
        "last_seen",
        F.col("_e").cast("double").alias("current_daily_cost"),
        F.col("_b").cast("double").alias("cost_without_commitment"),
        savings.cast("double").alias("daily_savings"),
        F.round(savings * 30, 2).cast("double").alias("monthly_impact_if_expires"),
        F.round((F.col("_b") - F.col("_e")) * 365, 2).cast("double").alias("annual_savings"),
    )
    return out.filter((F.col("commitment_status") != "Active") | (F.col("daily_savings") > F.lit(min_savings))).orderBy(
        F.col("monthly_impact_if_expires").desc_nulls_last()
    )


def growth_forecast(ledger: DataFrame, *, as_of, months: int = 12, min_months: int = 3, min_last: float = 10) -> DataFrame:
    """Compound monthly growth per service from its first and latest observed
    months, and the next three months and twelve-month total at that rate.
    The rate is rounded to 4 places before compounding."""
    as_of = as_date(as_of)
    monthly = (
        with_day(last_months(usage_rows(ledger), as_of, months))
        .groupBy("ServiceName", month_col().alias("month"))
        .agg(F.round(F.sum(E), 2).alias("mc"))
    )
    s = monthly.groupBy("ServiceName").agg(
        F.count(F.lit(1)).alias("months_of_data"),
        F.min_by("mc", "month").alias("_first"),
        F.max_by("mc", "month").alias("_last"),
    ).filter((F.col("months_of_data") >= min_months) & (F.col("_last") > F.lit(min_last)))
    ratio = F.try_divide(F.col("_last").cast("double"), F.nullif(F.col("_first").cast("double"), F.lit(0.0)))
    c = F.when(ratio >= 0, F.round(F.pow(ratio, F.lit(1.0) / (F.col("months_of_data") - 1)) - 1, 4))
    s = s.withColumn("_c", c)
    last = F.col("_last").cast("double")
    one_c = F.lit(1.0) + F.col("_c")
    return s.select(
        "ServiceName",
        rnd("_last", 2).alias("current_monthly_cost"),
        F.round(F.col("_c") * 100, 2).alias("monthly_growth_pct"),
        F.round(last * F.pow(one_c, 1), 2).alias("forecast_month_1"),
        F.round(last * F.pow(one_c, 2), 2).alias("forecast_month_2"),
        F.round(last * F.pow(one_c, 3), 2).alias("forecast_month_3"),
        F.round(F.try_divide(last * (F.pow(one_c, 12) - 1), F.nullif(F.col("_c"), F.lit(0.0))), 2).alias(
            "forecast_next_12_months"
        ),
        "months_of_data",
    ).orderBy(F.col("monthly_growth_pct").desc_nulls_last())


def capacity_forecast(ledger: DataFrame, *, as_of, days: int = 60, min_days: int = 30, min_daily_cost: float = 1) -> DataFrame:
    """Consumed quantity and its cost 30 and 90 days ahead per service,
    resource type and unit, from the least-squares slope of daily quantity
    (NULL for a constant series). The end-of-horizon rate is applied to the
    whole horizon."""
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=days)
    d = with_day(closed_days(usage_rows(ledger), as_of, days)).filter(
        (F.col(QTY) > 0) & F.col("ResourceType").isNotNull()
    )
    keys = ["ServiceName", "ResourceType", "ConsumedUnit"]
    daily = d.groupBy(*keys, DAY).agg(F.sum(QTY).alias("_q"), F.sum(E).alias("_e")).select(
        *keys,
        DAY,
        F.round("_q", 2).alias("q"),
        F.round(F.try_divide(F.col("_e").cast("double"), F.nullif(F.col("_q").cast("double"), F.lit(0.0))), 6).alias("u"),
    )
    x = _days_from(start).cast("double")
    g = daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("q").alias("Q"),
        F.avg(F.col("q").cast("double")).alias("_Qd"),
        F.avg("u").alias("P"),
        F.regr_slope(F.col("q").cast("double"), x).alias("_slope"),
        F.min("q").alias("_qmin"),
        F.max("q").alias("_qmax"),
    )
    g = g.withColumn("g", F.when(F.col("_qmin") != F.col("_qmax"), F.col("_slope")))
    g = g.filter((F.col("_n") >= min_days) & (F.col("Q").cast("double") * F.col("P") > F.lit(min_daily_cost)))
    q = F.col("_Qd")
    p = F.col("P")

    def qty(h: int) -> Column:
        return (q + F.col("g") * h) * h

    return g.select(
        *keys,
        rnd("Q", 2).alias("current_avg_daily_quantity"),
        F.round("g", 4).alias("daily_quantity_growth"),
        F.round(p, 6).alias("cost_per_unit"),
        F.round(qty(30), 2).alias("forecast_next_30d_quantity"),
        F.round(qty(30) * p, 2).alias("forecast_next_30d_cost"),
        F.round(qty(90), 2).alias("forecast_next_90d_quantity"),
        F.round(qty(90) * p, 2).alias("forecast_next_90d_cost"),
    ).orderBy(F.col("forecast_next_30d_cost").desc_nulls_last())


def budget_runway(
    ledger: DataFrame,
    budget: DataFrame | float | None,
    *,
    as_of,
    days: int = 30,
    with_metric: bool = True,
) -> DataFrame:
    """Project this month's closing usage cost from the mean daily burn of the
    last ``days`` complete days and compare it with the month's budget.

    ``budget`` is a number or a budgets table (``month``, ``monthly_budget``).
    On the first day of a month there is no month-to-date spend, so the
    projections are NULL. The runway goes negative once overspent.
    """
    as_of = as_date(as_of)
    month0 = first_of_month(as_of)
    burn_start = as_of - dt.timedelta(days=days)
    rem = days_in_month(as_of) - as_of.day + 1
    daily = daily_usage_cost(ledger, min(burn_start, month0), as_of)
    one = daily.agg(
        F.avg(F.when(day_col() >= F.lit(burn_start), F.col("y"))).alias("_burn_exact"),
        F.avg(F.when(day_col() >= F.lit(burn_start), F.col("y").cast("double"))).alias("burn"),
        F.round(F.sum(F.when(day_col() >= F.lit(month0), F.col("_s"))), 2).alias("mtd"),
    ).withColumn("month", F.lit(month0))
    if isinstance(budget, DataFrame):
        b = budget.filter(F.col("month") == F.lit(month0)).select("month", F.col("monthly_budget").cast("double").alias("bud"))
        one = one.join(b, "month", "left")
    else:
        one = one.withColumn("bud", F.lit(None if budget is None else float(budget)).cast("double"))
    burn = F.col("burn")
    total = F.col("mtd") + burn * F.lit(rem)
    bud = F.col("bud")
    exhausted = F.when(
        total.cast("double") > bud,
        F.floor(F.try_divide((bud - F.col("mtd").cast("double")), F.nullif(burn.cast("double"), F.lit(0.0)))),
    ).otherwise(F.lit(rem))
    cols = []
    if with_metric:
        cols.append(F.lit("Current Month Forecast").alias("metric"))
    cols += [
        rnd("_burn_exact", 2).alias("avg_daily_burn_rate"),
        F.lit(rem).cast("int").alias("days_remaining" if with_metric else "days_remaining_in_month"),
        F.col("mtd").cast("double").alias("month_to_date_spend"),
        rnd(burn * F.lit(rem), 2).alias("forecasted_remaining_spend"),
        rnd(total, 2).alias("forecasted_month_end_total"),
        bud.alias("monthly_budget"),
        F.round(bud - total.cast("double"), 2).alias("projected_variance"),
        exhausted.cast("long").alias("days_until_budget_exhausted"),
    ]
    return one.select(*cols)


def team_forecast(
    ledger: DataFrame,
    *,
    as_of,
    days: int = 90,
    keys: Sequence[str] = TEAM_KEYS,
    min_days: int = 30,
    min_avg: float = 1,
    dedupe_tags: bool = False,
) -> DataFrame:
    """Next month and quarter of usage cost per team (or department, project,
    cost-center) tag value, from the through-origin trend of its daily cost,
    with a one-standard-deviation band that ignores the trend. A row whose
    sources repeat a key and value counts once per copy, unless
    ``dedupe_tags`` counts it once."""
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=days)
    d = with_day(closed_days(usage_rows(ledger), as_of, days)).withColumn(
        "_tag", F.explode(tag_pairs(keys, distinct=dedupe_tags))
    )
    daily = d.groupBy(F.col("_tag.key").alias("tag_key"), F.col("_tag.value").alias("team_name"), DAY).agg(
        F.round(F.sum(E), 2).alias("y")
    )
    x = _days_from(start).cast("double")
    y = F.col("y").cast("double")
    s = daily.groupBy("tag_key", "team_name").agg(
        F.avg("y").alias("m"),
        F.avg(y).alias("_md"),
        F.stddev_samp(y).alias("sd"),
        F.try_divide(F.sum(x * y), F.nullif(F.sum(x * x), F.lit(0.0))).alias("g"),
        F.count(F.lit(1)).alias("days_of_data"),
    ).filter((F.col("days_of_data") >= min_days) & (F.col("m") > F.lit(min_avg)))
    m = F.col("_md")
    g = F.col("g")
    return s.select(
        "tag_key",
        "team_name",
        rnd("m", 2).alias("current_avg_daily_cost"),
        F.round(g, 4).alias("daily_growth_rate"),
        F.round((m + g * 30) * 30, 2).alias("forecast_next_month"),
        F.round((m + g * 90) * 90, 2).alias("forecast_next_quarter"),
        F.round((m - F.col("sd")) * 30, 2).alias("next_month_low_estimate"),
        F.round((m + F.col("sd")) * 30, 2).alias("next_month_high_estimate"),
        "days_of_data",
    ).orderBy(F.col("forecast_next_quarter").desc_nulls_last())


def quarterly_forecast(ledger: DataFrame, *, as_of) -> DataFrame:
    """Quarterly usage cost for the past year plus a run-rate forecast of the
    current quarter (cost to date / days with data * days in the quarter)."""
    as_of = as_date(as_of)
    q0 = quarter_start(as_of)
    q_end = add_months(q0, 3)
    total_days = (q_end - q0).days
    d = with_day(on_or_after(usage_rows(ledger), add_months(q0, -12)))
    before = (day_col() >= F.lit(q0)) & (day_col() < F.lit(as_of))
    g = d.groupBy(F.trunc(DAY, "quarter").alias("quarter_start")).agg(
        F.round(F.sum(E), 2).alias("qc"),
        F.round(F.sum(F.when(before, F.col(E))), 2).alias("_t"),
        F.count_distinct(F.when(before, day_col())).alias("_n"),
    )
    is_cur = F.col("quarter_start") == F.lit(q0)
    fc = F.try_divide(F.col("_t").cast("double"), F.nullif(F.col("_n").cast("double"), F.lit(0.0))) * F.lit(float(total_days))
    forecast = F.when(is_cur, fc).otherwise(F.col("qc").cast("double"))
    prev = F.lag("qc").over(Window.orderBy("quarter_start")).cast("double")
    label = F.concat(F.lit("Q"), F.quarter("quarter_start").cast("string"), F.lit(" "), F.year("quarter_start").cast("string"))
    out = g.select(
        label.alias("quarter"),
        "quarter_start",
        F.when(is_cur, "Current (In Progress)").otherwise("Historical").alias("quarter_status"),
        F.when(is_cur, F.coalesce(F.col("_t"), F.col("qc"))).otherwise(F.col("qc")).cast("double").alias("actual_cost"),
        F.round(forecast, 2).alias("forecasted_quarterly_cost"),
        F.when(is_cur, F.round(F.col("_n") * 100.0 / F.lit(float(total_days)), 1)).otherwise(F.lit(100.0)).alias(
            "percent_complete"
        ),
        prev.alias("previous_quarter_cost"),
        F.round(forecast - prev, 2).alias("qoq_change"),
        F.round(pct(forecast - prev, prev), 2).alias("qoq_change_pct"),
    )
    return out.orderBy(F.col("quarter_start").desc())


def amortized_forecast(
    ledger: DataFrame,
    *,
    as_of,
    months: int = 12,
    min_cost: float = 10,
    category_as_text: bool = True,
    with_variance: bool = True,
) -> DataFrame:
    """Monthly amortized (effective) cost per provider, service category,
    service and charge category, with month-over-month change, a three-month
    average and, on the latest month, a next-month forecast grown by the mean
    change of the last six months.

    With ``category_as_text`` the category is keyed as JSON text, so a missing
    category is the text ``null`` and still forecasts; otherwise the raw array
    is the key and series without a category get no forecast.
    """
    as_of = as_date(as_of)
    d = with_day(last_months(ledger, as_of, months))
    if category_as_text:
        cat = F.coalesce(F.to_json("ServiceCategory"), F.lit("null")).alias("service_category")
        cat_col = "service_category"
    else:
        cat = F.col("ServiceCategory")
        cat_col = "ServiceCategory"
    series = ["ProviderName", cat_col, "ServiceName", "ChargeCategory"]
    monthly = d.groupBy(month_col().alias("billing_month"), "ProviderName", cat, "ServiceName", "ChargeCategory").agg(
        F.round(F.sum(E), 2).alias("cost")
    )
    w = Window.partitionBy(*series).orderBy("billing_month")
    t = monthly.select(
        "*",
        F.lag("cost").over(w).alias("prev"),
        F.lag("billing_month").over(w).alias("_prev_month"),
        F.avg("cost").over(w.rowsBetween(-2, 0)).alias("avg3"),
    ).filter(F.col("_prev_month").isNotNull())
    change = F.col("cost") - F.col("prev")
    t = t.withColumn("mom_change_pct", F.round(pct(change, F.col("prev")), 2))
    latest = F.max("billing_month").over(Window.partitionBy())
    t = t.withColumn("_M", latest)
    fkey = [cat_col, "ServiceName", "ChargeCategory"]
    fw = Window.partitionBy(*fkey)
    p = F.avg(F.when(F.col("billing_month") >= F.add_months(F.col("_M"), -6), F.col("mom_change_pct"))).over(fw)
    forecast = F.round(F.col("cost").cast("double") * (F.lit(1.0) + p / 100), 2)
    forecast = F.when(F.col("billing_month") == F.col("_M"), forecast)
    if not category_as_text:
        forecast = F.when(F.col(cat_col).isNotNull(), forecast)
    avg3 = F.col("avg3")
    cols = [
        "billing_month",
        "ProviderName",
        cat_col,
        "ServiceName",
        "ChargeCategory",
        F.col("cost").cast("double").alias("amortized_cost"),
        F.col("prev").cast("double").alias("prev_month_cost"),
        rnd(avg3, 2).alias("three_month_avg"),
        rnd(change, 2).alias("mom_change"),
        "mom_change_pct",
    ]
    if with_variance:
        cols += [
            rnd(F.col("cost") - avg3, 2).alias("variance_from_avg"),
            F.round(pct(F.col("cost") - avg3, avg3), 2).alias("variance_from_avg_pct"),
        ]
    cols.append(forecast.alias("forecast_next_month"))
    out = t.select(*cols).filter(F.col("amortized_cost") > F.lit(float(min_cost)))
    return out.orderBy(
        F.col("billing_month").desc(),
        F.col("amortized_cost").desc(),
        F.col("ServiceName").asc_nulls_first(),
        F.col("ChargeCategory").asc_nulls_first(),
        F.col("ProviderName").asc_nulls_first(),
    )


def ml_features(ledger: DataFrame, *, as_of, days: int = 365) -> DataFrame:
    """Daily features per service, region and pricing category for outside
    forecasting models. Moving averages are over the service's preceding 7 and
    30 rows ordered by date, region and pricing category (NULLs first), so
    they count rows, not days."""
    as_of = as_date(as_of)
    d = with_day(last_days(usage_rows(ledger), as_of, days))
    keys = [F.col(DAY).alias("usage_date"), "ServiceName", "RegionId", "PricingCategory"]
    g = d.groupBy(*keys).agg(
        F.round(F.sum(E), 2).alias("_dc"),
        F.round(F.sum(B), 2).alias("_db"),
        F.round(F.sum(QTY), 2).alias("_dq"),
        F.round(F.sum(B) - F.sum(E), 2).alias("_dcr"),
        F.count(F.lit(1)).alias("charge_count"),
        F.count_distinct("ResourceId").alias("unique_resources"),
    )
    w = Window.partitionBy("ServiceName").orderBy(
        F.col("usage_date").asc_nulls_first(), F.col("RegionId").asc_nulls_first(), F.col("PricingCategory").asc_nulls_first()
    )
    dow = F.dayofweek("usage_date")
    return g.select(
        "usage_date",
        "ServiceName",
        "RegionId",
        "PricingCategory",
        F.year("usage_date").alias("year"),
        F.month("usage_date").alias("month"),
        dow.alias("day_of_week"),
        F.dayofyear("usage_date").alias("day_of_year"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.col("_dc").cast("double").alias("daily_cost"),
        F.col("_db").cast("double").alias("daily_billed_cost"),
        F.col("_dq").cast("double").alias("daily_quantity"),
        F.col("_dcr").cast("double").alias("daily_credits"),
        "charge_count",
        "unique_resources",
        rnd(F.avg("_dc").over(w.rowsBetween(-7, -1)), 2).alias("cost_7day_avg"),
        rnd(F.avg("_dc").over(w.rowsBetween(-30, -1)), 2).alias("cost_30day_avg"),
    ).orderBy(F.col("usage_date").desc(), "ServiceName")
