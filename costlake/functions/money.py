"""Money, rounding and ratio expressions shared by every report.

Money is ``decimal(27,9)``: nine places keep sub-cent charges exact, and the
27 digits leave room for a sum of sums (``decimal(37,9)``) and a difference of
sums (``decimal(38,9)``) without Spark dropping the ninth place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(27, 9)
# Accumulator for a row's credit total. Adding it to a money value gives
# decimal(38,9); a wider accumulator would make Spark drop the ninth place.
MONEY_ACC = DecimalType(37, 9)


def to_money(c: Column | str) -> Column:
    """Cast a number to the ledger's money type (half-up at the ninth place)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def rnd(c: Column | str, places: int) -> Column:
    """Round half up to ``places`` and return a double.

    Decimal sums round exactly. Spark rounds a double through its shortest
    decimal text, so 1.005 becomes 1.01 as a reader expects.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, places).cast("double")


def rnd_double(c: Column | str, places: int) -> Column:
    """Round a double computed in floating point (forecasts, ratios)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("double"), places)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` in double precision, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def pct(num: Column, den: Column) -> Column:
    """Percentage ``100 * num / den``, NULL when ``den`` is 0 or NULL."""
    return ratio(num, den) * F.lit(100.0)
