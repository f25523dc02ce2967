"""Predicates on the ledger's ``Tags`` array (``array<struct<key, value, x_type, ...>>``).

Keys are matched exactly: ``Team`` and ``team`` are different keys, and
values keep their spaces.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys that mark who owns a resource; a row carrying none is "untagged".
OWNERSHIP_KEYS = ("environment", "team", "cost-center")
# Keys that chargeback allocates cost to.
ALLOCATION_KEYS = ("environment", "team", "project", "cost-center", "application")
# Keys that name a team or budget holder for team forecasts.
TEAM_KEYS = ("team", "department", "project", "cost-center")


def tags_with_keys(keys: Iterable[str], tags: str = "Tags") -> Column:
    """The elements of ``tags`` whose key is one of ``keys``; filtering the
    array before exploding keeps non-matching elements out of the shuffle."""
    keys = list(keys)
    return F.filter(F.col(tags), lambda t: t["key"].isin(keys))


def has_tag_key(keys: Iterable[str], tags: str = "Tags") -> Column:
    """True when any element's key is one of ``keys`` (never NULL)."""
    keys = list(keys)
    return F.coalesce(F.exists(F.col(tags), lambda t: t["key"].isin(keys)), F.lit(False))


def tag_pairs(keys: Iterable[str], tags: str = "Tags", distinct: bool = False) -> Column:
    """``(key, value)`` of the elements whose key is one of ``keys``. With
    ``distinct`` a pair that several sources (or a repeated label) carry on
    one row appears once, so the row's cost is counted once for it."""
    pairs = F.transform(tags_with_keys(keys, tags), lambda t: F.struct(t["key"].alias("key"), t["value"].alias("value")))
    return F.array_distinct(pairs) if distinct else pairs
