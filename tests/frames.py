"""Compare a Spark result with a DuckDB result as multisets of rows.

Values are normalised to plain Python (decimals stay exact, timestamps become
naive UTC, structs become tuples, arrays keep their order); doubles compare
with a small relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("billing_export", "price_export", "monthly_budgets", "region_catalog")


def duck(tables_dir: str, time_zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the exports as views; the statements must not
    depend on the session's ``time_zone``."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() + 0
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, tuple):
        return (1, tuple(_key(x) for x in v))
    if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
        return (2, float(v), "")
    return (3, str(v))


def close(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        # Money cast from a double keeps about 16 significant digits; beyond
        # the 15th the two engines' shortest texts of the double may differ.
        return abs(a - b) <= abs(max(abs(a), abs(b))) * decimal.Decimal("1e-15")
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def diff(
    left: list[tuple], right: list[tuple], rel: float = 1e-9, show: int = 5, columns: list[str] | None = None
) -> list[str]:
    """Differences between two row multisets (empty when equal); for each
    mismatched pair of sorted rows, the columns that differ."""
    if len(left) != len(right):
        msgs = [f"row counts differ: {len(left)} != {len(right)}"]
    else:
        msgs = []
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    for x, y in zip(a, b):
        if not close(x, y, rel):
            bad = [i for i, (p, q) in enumerate(zip(x, y)) if not close(p, q, rel)]
            names = [columns[i] if columns else str(i) for i in bad]
            detail = "; ".join(f"{n}: {x[i]!r} != {y[i]!r}" for n, i in zip(names, bad))
            msgs.append(detail[:1500])
            if len(msgs) >= show:
                break
    return msgs
