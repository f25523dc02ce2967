"""Calendar expressions and report windows.

Every date in a report is the UTC calendar date of a charge's start. It is
derived from epoch microseconds, so it does not depend on the session time
zone. Window bounds are computed in Python and compared with the raw
timestamp column, which lets Spark push them into the Parquet scan (and, on a
stored ledger, prune ``charge_date`` partitions).
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

CHARGE_START = "ChargePeriodStart"
# Partition column of a stored ledger: the UTC date of ChargePeriodStart.
CHARGE_DATE = "charge_date"


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic; the day is clamped to the target month's end."""
    idx = d.year * 12 + (d.month - 1) + months
    year, month = divmod(idx, 12)
    month += 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def first_of_month(d: dt.date) -> dt.date:
    return d.replace(day=1)


def days_in_month(d: dt.date) -> int:
    return calendar.monthrange(d.year, d.month)[1]


def quarter_start(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def utc_midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def ts_lit(d: dt.date) -> Column:
    """Timestamp literal for UTC midnight of ``d``."""
    return F.lit(utc_midnight(d))


def date_lit(d: dt.date) -> Column:
    return F.lit(d)


def _partitioned_by_date(df: DataFrame, ts_col: str) -> bool:
    return ts_col == CHARGE_START and CHARGE_DATE in df.columns


def on_or_after(df: DataFrame, start: dt.date, ts_col: str = CHARGE_START) -> DataFrame:
    """Rows whose UTC date is ``start`` or later (no upper bound).

    On a stored ledger the same bound is also put on ``charge_date``, so
    Spark skips whole date partitions instead of reading their footers."""
    cond = F.col(ts_col) >= ts_lit(start)
    if _partitioned_by_date(df, ts_col):
        cond = (F.col(CHARGE_DATE) >= date_lit(start)) & cond
    return df.filter(cond)


def between_days(df: DataFrame, start: dt.date, end_exclusive: dt.date, ts_col: str = CHARGE_START) -> DataFrame:
    """Rows whose UTC date is in ``[start, end_exclusive)`` (partition-pruned
    on a stored ledger, as :func:`on_or_after`)."""
    cond = (F.col(ts_col) >= ts_lit(start)) & (F.col(ts_col) < ts_lit(end_exclusive))
    if _partitioned_by_date(df, ts_col):
        cond = (F.col(CHARGE_DATE) >= date_lit(start)) & (F.col(CHARGE_DATE) < date_lit(end_exclusive)) & cond
    return df.filter(cond)


def on_day(df: DataFrame, day: dt.date, ts_col: str = CHARGE_START) -> DataFrame:
    return between_days(df, day, day + dt.timedelta(days=1), ts_col)


def last_days(df: DataFrame, as_of: dt.date, days: int, ts_col: str = CHARGE_START) -> DataFrame:
    """``day >= as_of - days``; like the reports it admits rows after ``as_of``."""
    return on_or_after(df, as_of - dt.timedelta(days=days), ts_col)


def last_months(df: DataFrame, as_of: dt.date, months: int, ts_col: str = CHARGE_START) -> DataFrame:
    """``day >= as_of - months``, a window that starts mid-month."""
    return on_or_after(df, add_months(as_of, -months), ts_col)


def closed_days(df: DataFrame, as_of: dt.date, days: int, ts_col: str = CHARGE_START) -> DataFrame:
    """``as_of - days <= day < as_of``: complete days only."""
    return between_days(df, as_of - dt.timedelta(days=days), as_of, ts_col)
