"""Bounded training samples for classifiers, and the rows they must not see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD = 1 << 20


def held_out(id_col: str = "doc_id", parts: int = 5, part: int = 0) -> Column:
    """True for rows kept back from training: the CRC-32 of the id, written as
    text, leaves ``part`` when divided by ``parts``. So are rows without an id."""
    left = F.crc32(F.col(id_col).cast("string").cast("binary")) % parts
    return F.coalesce(left == part, F.lit(True))


def sample_per_label(rows: DataFrame, label: str, most: int, key: str) -> DataFrame:
    """About ``most`` rows of every label value, chosen by a hash of ``key``
    (all rows of a label that has fewer). Rows without a label are left out."""
    rows = rows.filter(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, most / n)]) if sizes else None
    if share is None:
        return rows
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(SPREAD)) < share[F.col(label)] * SPREAD)
