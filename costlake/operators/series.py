"""Shared relational steps of the reports: the charge date, usage rows,
top-k with deterministic ties, per-period cost and the trend fit.

Windows here only ever run over already-aggregated rows (one per day, month
or service), whose count is bounded by the calendar or the service catalog,
never by the number of charges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import CHARGE_START, month_start, utc_date

DAY = "_day"
E = "EffectiveCost"
B = "BilledCost"
QTY = "ConsumedQuantity"


def with_day(df: DataFrame) -> DataFrame:
    """Add the UTC charge date as ``_day``."""
    return df.withColumn(DAY, utc_date(F.col(CHARGE_START)))


def day_col() -> Column:
    return F.col(DAY)


def month_col() -> Column:
    return month_start(F.col(DAY))


def usage_rows(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("ChargeCategory") == "usage")


def top_k(df: DataFrame, k: int, by: Column, tie_cols: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties go to rows that sort first
    on ``tie_cols`` (ascending, NULLs first). Spark runs this as a per-partition
    top-k followed by one small merge."""
    order = [by.desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_cols]
    return df.orderBy(*order).limit(k)


def share_of_all(value: Column) -> Column:
    """Sum of ``value`` over every row of a small, aggregated frame."""
    return F.sum(value).over(Window.partitionBy())


def through_origin_slope(x: Column, y: Column) -> tuple[Column, Column]:
    """Aggregates ``sum(x*y)`` and ``sum(x*x)`` whose ratio is the slope of a
    line through the origin."""
    xd = x.cast("double")
    return F.sum(xd * y.cast("double")), F.sum(xd * xd)
