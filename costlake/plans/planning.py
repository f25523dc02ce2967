"""Reports for planning spend: which commitments to buy, what drives growth,
and how good past forecasts were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import add_months, as_date, between_days, closed_days, first_of_month, ts_lit
from ..functions.money import pct, rnd_double
from ..operators.series import B, DAY, E, QTY, month_col, share_of_all, usage_rows, with_day


def _at_least_zero(amount):
    return F.greatest(F.coalesce(amount, F.lit(0)), F.lit(0)).cast("decimal(37,9)")


def commitment_opportunities(ledger: DataFrame, *, as_of, days: int = 90) -> DataFrame:
    """The daily spend to commit per service that would have saved most.

    A commitment ``c`` costs ``(1 - r) * c`` every day and replaces up to ``c``
    of the day's on-demand cost, where ``r`` is the rate that today's
    commitments save. The saving rises as long as more days reach ``c`` than
    the committed price pays for, so with daily costs in falling order the best
    ``c`` is the one after that many days. One row per service and day is kept."""
    d = with_day(closed_days(usage_rows(ledger), as_date(as_of), days))
    on_demand = F.col("PricingCategory") == "standard"
    committed = F.col("CommitmentDiscountCategory").isNotNull()
    daily = d.groupBy("ServiceName", DAY).agg(
        F.sum(F.when(on_demand, F.col(E))).alias("_x"),
        F.count_if(on_demand).alias("_n"),
        F.sum(F.when(committed, F.col(B))).alias("_b"),
        F.sum(F.when(committed, F.col(E))).alias("_e"),
    )
    services = daily.groupBy("ServiceName").agg(
        F.sort_array(F.collect_list(_at_least_zero(F.col("_x"))), asc=False).alias("_costs"), *(F.sum(c).alias(c) for c in ("_n", "_b", "_e"))
    )
    paid, billed = (share_of_all(F.col(c)).cast("double") for c in ("_e", "_b"))
    paid_days = F.least(F.greatest(F.try_divide(paid * days, F.nullif(billed, F.lit(0.0))), F.lit(0.0)), F.lit(float(days)))
    services = services.withColumn("_paid", F.when(billed != 0, paid_days).otherwise(float(days))).filter("_n > 0")
    services = services.withColumn("_c", F.coalesce(F.get("_costs", F.floor("_paid").cast("int")), F.lit(0).cast("decimal(37,9)")))
    total = lambda xs: F.aggregate(xs, F.lit(0).cast("decimal(38,9)"), lambda a, x: (a + x).cast("decimal(38,9)")).cast("double")
    replaced = total(F.transform("_costs", lambda x: F.least(x, F.col("_c"))))
    reached = F.size(F.filter("_costs", lambda x: x >= F.col("_c"))).cast("long")
    return services.select(
        "ServiceName",
        rnd_double(total(F.col("_costs")) / days, 2).alias("avg_on_demand_cost"),
        rnd_double("_c", 2).alias("recommended_daily_commitment"),
        rnd_double(replaced - F.col("_paid") * F.col("_c").cast("double"), 2).alias("estimated_saving"),
        F.when(F.col("_c") > 0, reached).alias("days_fully_used"),
    ).orderBy(F.col("estimated_saving").desc(), F.col("ServiceName").asc_nulls_first())


EFFECTS = ["new_cost", "ended_cost", "volume_effect", "rate_effect", "credit_effect", "other_effect"]


def cost_growth_drivers(ledger: DataFrame) -> DataFrame:
    """Split each service's change in monthly usage cost into what is new, what
    ended, and the effects of volume, rates and credits on what stayed.

    Use is compared per SKU, region and unit. Charges are summed per month
    first; each sum then stands for its own month and as the one before the
    next, so months meet in one grouping and nothing is joined. Months without
    usage rows, and those after them, have no comparison."""
    item = ["ServiceName", "SkuId", "RegionId", "ConsumedUnit"]
    sums = with_day(usage_rows(ledger)).groupBy(month_col().alias("_m"), *item).agg(
        *(F.coalesce(F.sum(c), F.lit(0).cast("decimal(37,9)")).alias(c) for c in (QTY, B, E))
    )
    sides = F.array(
        F.struct(F.col("_m").alias("month"), F.lit(True).alias("now")), F.struct(F.add_months("_m", 1).alias("month"), F.lit(False).alias("now"))
    )
    both = sums.select(*item, QTY, B, E, F.explode(sides).alias("_s")).select(*item, QTY, B, E, "_s.*")
    at = {"0": ~F.col("now"), "1": F.col("now")}
    pairs = both.groupBy("month", *item).agg(
        *(F.max(F.when(c, F.col(v))).alias(k + n) for n, c in at.items() for k, v in (("q", QTY), ("b", B), ("e", E)))
    )
    q0, q1, b0, b1, e0, e1 = (F.col(c).cast("double") for c in ("q0", "q1", "b0", "b1", "e0", "e1"))
    stayed = e0.isNotNull() & e1.isNotNull()
    used = stayed & (q0 > 0) & (q1 > 0)
    volume = (q1 - q0) * b0 / F.nullif(q0, F.lit(0.0))
    effects = [
        F.when(e0.isNull(), e1),
        F.when(e1.isNull(), -e0),
        F.when(used, volume),
        F.when(used, b1 - b0 - volume),
        F.when(used, (e1 - b1) - (e0 - b0)),
        F.when(stayed & ~used, e1 - e0),
    ]
    services = pairs.groupBy("month", "ServiceName").agg(
        *(F.coalesce(F.sum(c), F.lit(0).cast("decimal(38,9)")).alias(c) for c in ("e0", "e1")),
        *(F.coalesce(F.sum(x), F.lit(0.0)).alias(n) for n, x in zip(EFFECTS, effects)),
        *(F.max(F.col(c).isNotNull()).alias(f"_{c}") for c in ("e0", "e1")),
    )
    month = Window.partitionBy("month")
    compared = services.withColumn("_both", F.max("_e0").over(month) & F.max("_e1").over(month)).filter("_both")
    cost = {"previous_cost": F.col("e0"), "current_cost": F.col("e1"), "cost_change": F.col("e1") - F.col("e0")}
    return compared.select(
        "month", "ServiceName", *(F.round(c, 2).cast("double").alias(n) for n, c in cost.items()), *(F.round(n, 2).alias(n) for n in EFFECTS)
    ).orderBy(F.col("month").desc(), F.abs("cost_change").desc(), F.col("ServiceName").asc_nulls_first())


def forecast_vs_actual(ledger: DataFrame, *, as_of, months: int = 12, history_days: int = 60, min_avg: float = 1) -> DataFrame:
    """Compare each month's usage cost per service with its forecast of a month
    earlier, made from only the charges that had been exported by then.

    Charges are summed per service, day and the first forecast that knew them.
    These sums are fanned out to the forecasts whose history holds their day
    and to the actual cost of their month, so all forecasts come from one scan."""
    as_of = as_date(as_of)
    origins = sorted(add_months(as_of, -k) for k in range(1, months + 1))
    targets = [add_months(first_of_month(o), 1) for o in origins]
    days = [(min(add_months(t, 1), as_of) - t).days for t in targets]
    d = with_day(between_days(usage_rows(ledger), origins[0] - dt.timedelta(days=history_days), as_of))
    # Position of the first forecast that was made after the row's export.
    known = sum((F.col("x_ExportTime") >= ts_lit(o)).cast("int") for o in origins)
    sums = d.groupBy("ServiceName", DAY, F.coalesce(known, F.lit(months)).alias("_known")).agg(F.sum(E).alias("_s"))

    def use(n: int, past: bool):
        return F.struct(F.lit(n).alias("n"), F.lit(past).alias("past"))

    uses = []
    for n, (o, t) in enumerate(zip(origins, targets)):
        in_history = (F.col(DAY) >= F.lit(o - dt.timedelta(days=history_days))) & (F.col(DAY) < F.lit(o)) & (F.col("_known") <= n)
        in_month = (F.col(DAY) >= F.lit(t)) & (F.col(DAY) < F.lit(add_months(t, 1)))
        uses += [F.when(in_history, use(n, True)), F.when(in_month, use(n, False))]
    fanned = sums.withColumn("_use", F.explode(F.array_compact(F.array(*uses)))).select("ServiceName", DAY, "_s", "_use.*")
    daily = fanned.groupBy("n", "ServiceName", DAY).agg(
        F.sum(F.when(F.col("past"), F.col("_s"))).alias("_h"), F.sum(F.when(~F.col("past"), F.col("_s"))).alias("_a"), F.max(~F.col("past")).alias("_used")
    )
    stats = daily.groupBy("n", "ServiceName").agg(
        F.avg("_h").alias("_m"),
        F.stddev_samp(F.col("_h").cast("double")).alias("_sd"),
        F.coalesce(F.sum("_a").cast("double"), F.lit(0.0)).alias("_actual"),
        F.max("_used").alias("_used"),
    )
    forecast = F.col("_m") > min_avg
    month = F.get(F.array(*[F.lit(t) for t in targets]), F.col("n"))
    length = F.get(F.array(*[F.lit(n) for n in days]), F.col("n"))
    m, sd, actual = F.when(forecast, F.col("_m").cast("double")), F.col("_sd"), F.col("_actual")
    cost, low, high = m * length, (m - sd) * length, (m + sd) * length
    return stats.filter(forecast | F.col("_used")).select(
        month.alias("forecast_month"),
        "ServiceName",
        rnd_double(cost, 2).alias("forecasted_cost"),
        rnd_double(low, 2).alias("low_estimate"),
        rnd_double(high, 2).alias("high_estimate"),
        rnd_double(actual, 2).alias("actual_cost"),
        rnd_double(actual - cost, 2).alias("difference"),
        rnd_double(pct(F.abs(actual - cost), F.abs(actual)), 2).alias("error_pct"),
        ((low <= actual) & (actual <= high)).alias("within_band"),
    ).orderBy(F.col("forecast_month").desc(), F.col("actual_cost").desc(), F.col("ServiceName").asc_nulls_first())
