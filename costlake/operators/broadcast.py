"""Broadcast a join side only after checking how many rows it has.

A broadcast copies the whole side to every executor, so it is only safe for
data whose size is bounded: one day's price snapshot, the region catalog,
a handful of flagged anomalies. ``broadcast_if_small`` counts the side once
per session, plan and set of files read; above the bound it returns the side unhinted and Spark
plans a shuffle join (which adaptive execution may still turn into a
broadcast if the runtime size turns out small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound for a broadcast side. One price snapshot holds one row per SKU
# tier (tens of thousands in practice); at ~200 bytes a row this cap keeps a
# broadcast under ~100 MB.
DEFAULT_MAX_ROWS = 500_000

_counts: dict[tuple[str, int, frozenset[str]], int] = {}


def row_count_once(df: DataFrame) -> int:
    """Row count of ``df``, remembered until the files it reads change."""
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), frozenset(df.inputFiles()))
    n = _counts.get(key)
    if n is None:
        n = df.count()
        _counts[key] = n
    return n


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if row_count_once(df) <= max_rows else df
