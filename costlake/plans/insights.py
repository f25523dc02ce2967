"""Follow-up analyses: how accurate the linear forecast has been, which
resources drove an anomaly, how much spend carries an ownership tag, and a
learned per-service daily forecast.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, last_days
from ..functions.money import pct, rnd
from ..functions.tags import OWNERSHIP_KEYS, has_tag_key
from ..operators.broadcast import broadcast_if_small
from ..operators.series import DAY, E, usage_rows, with_day
from ..sources.storage import stored
from . import forecasts, reports


def forecast_backtest(ledger: DataFrame, *, as_of, weeks: int = 8, history_days: int = 90) -> DataFrame:
    """Backtest the linear daily forecast: for each origin ``as_of - 7w``
    (w = 1..weeks) fit the trend on the ``history_days`` before it, predict
    the next 7 days and report the mean absolute percentage error over the
    days with positive actual cost (NULL when there are none).

    Each daily total is fanned out to the (at most ``weeks``) origins whose
    history or test week contains it, so all origins are fitted in one pass
    over one small daily table.
    """
    as_of = as_date(as_of)
    origins = [as_of - dt.timedelta(days=7 * w) for w in range(1, weeks + 1)]
    earliest = min(origins) - dt.timedelta(days=history_days)
    daily = forecasts.daily_usage_cost(ledger, earliest, as_of)
    o = F.col("origin_date")
    per_origin = daily.select(DAY, "y", F.explode(F.array(*[F.lit(d) for d in origins])).alias("origin_date"))
    hist = per_origin.filter((F.col(DAY) >= F.date_sub(o, history_days)) & (F.col(DAY) < o))
    x = F.datediff(F.col(DAY), F.date_sub(o, history_days)).cast("double")
    y = F.col("y").cast("double")
    fit = hist.groupBy("origin_date").agg(
        F.avg(y).alias("ybar"), F.try_divide(F.sum(x * y), F.nullif(F.sum(x * x), F.lit(0.0))).alias("g")
    )
    test = per_origin.filter((F.col(DAY) >= o) & (F.col(DAY) <= F.date_add(o, 6)) & (F.col("y") > 0))
    scored = test.join(fit, "origin_date", "left").select(
        "origin_date",
        (
            F.abs(F.col("ybar").cast("double") + F.col("g") * F.datediff(F.col(DAY), o) - y) / y
        ).alias("_ape"),
    )
    err = scored.groupBy("origin_date").agg(F.count(F.lit(1)).alias("days_compared"), F.avg("_ape").alias("_mape"))
    spark = ledger.sparkSession
    all_origins = spark.createDataFrame([(d,) for d in origins], "origin_date date")
    return (
        all_origins.join(err, "origin_date", "left")
        .select(
            "origin_date",
            F.coalesce(F.col("days_compared"), F.lit(0)).cast("long").alias("days_compared"),
            F.round(F.col("_mape") * 100, 4).alias("mape"),
        )
        .orderBy(F.col("origin_date").desc())
    )


def anomaly_resources(ledger: DataFrame, *, as_of, days: int = 30, recent_days: int = 7) -> DataFrame:
    """Every resource that spent on an anomalous service-day, with its share
    of that day's service cost. Nothing is capped: a service-day lists all of
    its resources.

    The flagged pairs are at most (services x recent days) rows. They are
    written to the shared folder, so that counting and joining them doesn't
    compute them twice, and below the broadcast bound they are broadcast to the
    charges before the per-resource sums (combined map-side), so no hot
    service-day is gathered into one task. Above the bound Spark plans a shuffle join, which
    adaptive execution splits when a key is skewed.
    """
    as_of = as_date(as_of)
    flagged = reports.flagged_service_days(ledger, as_of=as_of, days=days, recent_days=recent_days).select(
        "usage_date", "ServiceName", "_day_total"
    )
    recent = with_day(last_days(usage_rows(ledger), as_of, recent_days)).withColumnRenamed(DAY, "usage_date")
    # The day's total travels with the flag: the join keeps only charges of
    # flagged service-days, and the total is a grouping column that the
    # service-day determines, so the flags are computed once.
    hits = recent.join(broadcast_if_small(stored(flagged, "flagged-days")), ["usage_date", "ServiceName"], "inner")
    j = hits.groupBy("usage_date", "ServiceName", "ResourceId", "_day_total").agg(
        F.sum(E).alias("_e"), F.count(F.lit(1)).alias("charge_count")
    )
    return j.select(
        "usage_date",
        "ServiceName",
        "ResourceId",
        rnd("_e", 2).alias("resource_cost"),
        "charge_count",
        F.round(pct(F.col("_e"), F.col("_day_total")), 2).alias("share_of_day_pct"),
    ).orderBy("usage_date", "ServiceName", F.col("resource_cost").desc_nulls_last(), F.col("ResourceId").asc_nulls_first())


def tagged_spend_share(ledger: DataFrame, *, as_of, days: int = 30, keys=OWNERSHIP_KEYS) -> DataFrame:
    """Share of each service's usage cost carried by rows with an ownership
    tag (each row counted once, however many tags it has)."""
    d = with_day(last_days(usage_rows(ledger), as_date(as_of), days))
    tagged = has_tag_key(keys)
    g = d.groupBy("ServiceName").agg(
        F.sum(E).alias("_e"),
        F.sum(F.when(tagged, F.col(E)).otherwise(F.lit(0).cast(ledger.schema[E].dataType))).alias("_t"),
    )
    return g.select(
        "ServiceName",
        rnd("_e", 2).alias("total_cost"),
        rnd("_t", 2).alias("tagged_cost"),
        F.round(pct(F.col("_t"), F.col("_e")), 2).alias("tagged_pct"),
    ).orderBy(F.col("total_cost").desc_nulls_last())


# -------------------------------------------------------- learned forecast

LEARNED_SCHEMA = (
    "ServiceName string, forecast_date date, forecast_cost double, "
    "train_days int, holdout_days int, holdout_mape double, model string"
)


def _design(t: np.ndarray, dow: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t, dtype=float), t.astype(float)]
    for k in range(1, 7):
        cols.append((dow == k).astype(float))
    return np.column_stack(cols)


def _fit(xm: np.ndarray, yv: np.ndarray, ridge: float) -> np.ndarray:
    a = xm.T @ xm + ridge * np.eye(xm.shape[1])
    a[0, 0] -= ridge
    return np.linalg.solve(a, xm.T @ yv)


def _fit_service(
    pdf: pd.DataFrame, as_of: dt.date, horizon: int, holdout: int, ridge: float
) -> pd.DataFrame:
    """Trend plus day-of-week model for one service's daily cost history
    (at most one row per day, so the group is bounded by the history length).
    Accuracy is measured on the last ``holdout`` days before refitting on all."""
    pdf = pdf.sort_values("usage_date")
    name = pdf["ServiceName"].iloc[0]
    days = pd.to_datetime(pdf["usage_date"]).dt.date.to_numpy()
    origin = days[0]
    t = np.array([(d - origin).days for d in days], dtype=float)
    dow = np.array([d.weekday() for d in days])
    y = pdf["cost"].to_numpy(dtype=float)

    mape = None
    n_hold = 0
    cut = as_of - dt.timedelta(days=holdout)
    train = np.array([d < cut for d in days])
    if train.sum() >= 14 and (~train).sum() > 0:
        beta = _fit(_design(t[train], dow[train]), y[train], ridge)
        pred = _design(t[~train], dow[~train]) @ beta
        actual = y[~train]
        pos = actual > 0
        n_hold = int(pos.sum())
        if n_hold:
            mape = float(np.mean(np.abs(pred[pos] - actual[pos]) / actual[pos]) * 100)

    beta = _fit(_design(t, dow), y, ridge) if len(y) >= 2 else np.array([y.mean() if len(y) else 0.0] + [0.0] * 7)
    future = [as_of + dt.timedelta(days=k) for k in range(horizon)]
    tf = np.array([(d - origin).days for d in future], dtype=float)
    dowf = np.array([d.weekday() for d in future])
    fc = np.maximum(_design(tf, dowf) @ beta, 0.0)
    return pd.DataFrame(
        {
            "ServiceName": name,
            "forecast_date": future,
            "forecast_cost": np.round(fc, 2),
            "train_days": len(y),
            "holdout_days": n_hold,
            "holdout_mape": None if mape is None else round(mape, 4),
            "model": "trend+weekday ridge",
        }
    )


def learned_cost_forecast(
    features: DataFrame, *, as_of, horizon: int = 30, holdout: int = 28, ridge: float = 1.0
) -> DataFrame:
    """Forecast each service's daily cost for the next ``horizon`` days from
    the exported daily features (:func:`forecasts.ml_features`).

    Features are summed to one row per service and day with Spark; each
    service's history (bounded by the feature window, one row per day) is
    then fitted in its own task with a trend plus day-of-week linear model,
    and the error on the last ``holdout`` days is reported with the forecast.
    """
    as_of = as_date(as_of)
    daily = (
        features.filter(F.col("usage_date") < F.lit(as_of))
        .groupBy("ServiceName", "usage_date")
        .agg(F.sum("daily_cost").alias("cost"))
        .filter(F.col("cost").isNotNull())
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_service(pdf, as_of, horizon, holdout, ridge)

    return daily.groupBy("ServiceName").applyInPandas(fit, LEARNED_SCHEMA)
