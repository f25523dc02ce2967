"""Reports on whose cost it is: commitment fees carried by the usage they pay
for, cost that adds up through the resource hierarchy, and tags that split one
owner's cost because they are spelled in several ways.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.money import MONEY, MONEY_ACC, rnd
from ..operators.broadcast import broadcast_if_small
from ..operators.ledger import COMMITMENT_CREDIT_TYPES, credit_total, effective_cost, unified_tags
from .billing import total, usage_month

# ------------------------------------------------------------ commitment fees

BILL = ["month", "sub_account", "currency"]


def _nanos(amount: Column, digits: int) -> Column:
    """Money as a whole number of billionths, so that products stay exact."""
    return (amount * F.lit(10**9).cast("decimal(10,0)")).cast(f"decimal({digits},0)")


def _fee_share(fees: Column, covered: Column, all_covered: Column) -> Column:
    """The part of ``fees`` that ``covered`` of ``all_covered`` carries, to 15
    places. The product comes first: quotients that end are exact."""
    part = _nanos(fees, 19) * _nanos(covered, 18) / F.nullif(_nanos(all_covered, 19), F.lit(0))
    return F.coalesce(part.cast("decimal(32,6)") * F.lit("0.000000001").cast("decimal(9,9)"), F.lit(0)).cast("decimal(38,15)")


def _with_roles(billing: DataFrame) -> DataFrame:
    """Add the bill a charge is on, its effective cost, and of usage rows the
    fee they are or the cost that commitments took off them."""
    usage = F.coalesce(F.lower("cost_type") == "regular", F.lit(False))
    fee = usage & F.coalesce(F.lower("sku.description").startswith("commitment"), F.lit(False))
    types = list(COMMITMENT_CREDIT_TYPES)
    saved = -credit_total(F.filter("credits", lambda c: c["type"].isin(types)))
    zero = F.lit(0).cast(MONEY_ACC)
    cost = F.coalesce(effective_cost(), F.lit(0).cast(MONEY))
    return billing.select(
        F.struct(*[F.col(f"`{c}`") for c in billing.columns]).alias("_charge"),
        usage_month().alias("month"),
        F.col("billing_account_id").alias("sub_account"),
        "currency",
        F.col("project.id").alias("project_id"),
        cost.alias("_cost"),
        F.when(fee, cost).otherwise(zero).cast(MONEY).alias("_fee"),
        F.when(usage & ~fee & (saved > 0), saved).otherwise(zero).cast(MONEY).alias("_covered"),
    )


def project_commitments(billing: DataFrame) -> DataFrame:
    """Per month, sub-account, currency and project: cost, commitment fees and
    covered cost, summed exactly. Every other figure follows from these sums."""
    sums = [total(F.col(c)).alias(c) for c in ("_cost", "_fee", "_covered")]
    return _with_roles(billing).groupBy(*BILL, "project_id").agg(*sums)


def amortized_charges(billing: DataFrame, projects: DataFrame) -> DataFrame:
    """Every billing row with its ``amortized_cost``, to 15 places. A fee's is 0
    once it has moved to covered usage; fees of a bill without any stay.

    ``projects`` is the output of :func:`project_commitments`; its sums per bill
    are broadcast if they are few."""
    bills = projects.groupBy(*BILL).agg(F.sum("_fee").alias("_fees"), F.sum("_covered").alias("_all_covered"))
    rows = _with_roles(billing).alias("r")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in BILL]
    joined = rows.join(broadcast_if_small(bills).alias("b"), same, "left")
    moved = F.when(F.col("_all_covered") > 0, F.col("_fee")).otherwise(F.lit(0).cast(MONEY))
    share = _fee_share(F.col("_fees"), F.col("_covered"), F.col("_all_covered"))
    kept = (F.col("_cost") - moved).cast("decimal(22,9)")
    return joined.select("_charge.*", (kept + share).cast("decimal(38,15)").alias("amortized_cost"))


def amortize_commitments(projects: DataFrame) -> DataFrame:
    """What each project costs once commitment fees are carried by the usage
    they cover, in proportion to the commitment credits on it. A bill's
    amortized costs add up to its effective cost."""
    bill = Window.partitionBy(*BILL)
    lines = projects.withColumn("_fees", F.sum("_fee").over(bill)).withColumn("_all_covered", F.sum("_covered").over(bill))
    lines = lines.withColumn("_in", _fee_share(F.col("_fees"), F.col("_covered"), F.col("_all_covered")))
    out = F.when(F.col("_all_covered") > 0, F.col("_fee")).otherwise(F.lit(0).cast(MONEY_ACC))
    return lines.select(
        *BILL,
        "project_id",
        rnd("_cost", 2).alias("effective_cost"),
        rnd(out, 2).alias("fees_out"),
        rnd("_in", 2).alias("fees_in"),
        rnd((F.col("_cost") - out).cast("decimal(22,9)") + F.col("_in"), 2).alias("amortized_cost"),
    ).orderBy("month", "sub_account", "currency", F.col("project_id").asc_nulls_first())


# ------------------------------------------------------------------ hierarchy


def hierarchy_costs(billing: DataFrame) -> DataFrame:
    """Monthly cost in USD of every project, folder and organization, and of the
    whole bill (the empty path). A path lists a resource and what it lies in,
    innermost first; its total is its own cost plus the totals of what lies
    directly in it. Charges without a usable conversion rate are counted and add
    no cost.

    Charges are summed per project and conversion rate before they are repeated
    for each level above, so the shuffles carry projects, not charges."""
    rate = F.col("currency_conversion_rate").cast(MONEY)
    rows = billing.select(
        usage_month().alias("month"),
        F.coalesce("project.ancestors", F.array().cast(billing.schema["project"].dataType["ancestors"].dataType)).alias("_in"),
        F.col("project.id").alias("_project"),
        F.when(rate > 0, rate).alias("_rate"),
        effective_cost().alias("_e"),
    )
    sums = rows.groupBy("month", "_in", "_project", "_rate").agg(total(F.col("_e")).alias("_e"), F.count(F.lit(1)).alias("_n"))
    # 20 and 18 digits leave 18 places to the quotient.
    usd = F.coalesce(F.col("_e").cast("decimal(20,9)") / F.col("_rate").cast("decimal(18,9)"), F.lit(0)).cast("decimal(38,18)")
    levels = F.sequence(F.lit(1), F.size("_in") + 1)
    lines = sums.select("month", "_in", "_project", usd.alias("_usd"), F.when(F.col("_rate").isNull(), F.col("_n")).otherwise(0).alias("_n"), F.explode(levels).alias("_level"))
    above = F.slice("_in", F.col("_level"), F.size("_in") + 1)
    lines = lines.withColumn("path", F.transform(above, lambda a: a["resource_name"])).withColumn("_name", F.get(above, F.lit(0))["display_name"])
    own = F.when(F.col("_level") == 1, F.col("_usd"))
    return (
        lines.groupBy("month", "path")
        .agg(
            F.max("_name").alias("name"),
            F.count_distinct("_project").alias("projects"),
            rnd(F.coalesce(F.sum(own), F.lit(0).cast("decimal(38,18)")), 2).alias("own_cost"),
            rnd(F.sum("_usd"), 2).alias("total_cost"),
            F.sum("_n").alias("unconverted_charges"),
        )
        .orderBy("month", F.size("path"), "path")
    )


# -------------------------------------------------------------- tag spellings

_GAPS = re.compile(r"[\s_-]+")


def plain_spelling(text: str) -> str:
    """What spellings of one word have in common: letters in composed form and
    lower case, and one space for each run of white space, ``-`` and ``_``."""
    return _GAPS.sub(" ", unicodedata.normalize("NFC", text).lower()).strip()


@F.pandas_udf(StringType())
def _plain(texts: pd.Series) -> pd.Series:
    return texts.map(plain_spelling)


def _most_used(spellings: DataFrame, group: list[str], text: str, name: str) -> DataFrame:
    """The spelling of ``text`` on most charges, for groups that have several."""
    counted = spellings.groupBy(*group, text).agg(F.sum("tagged_charges").alias("_n"))
    best = F.min_by(text, F.struct(-F.col("_n"), F.col(text))).alias(name)
    return counted.groupBy(*group).agg(best, F.count(F.lit(1)).alias("_spellings")).filter("_spellings > 1").drop("_spellings")


def tag_pairs_with_cost(billing: DataFrame) -> DataFrame:
    """Every exact tag key and value with its number of elements, their charges'
    cost, and what alike spellings of both have in common."""
    tags = billing.select(F.explode(unified_tags()).alias("t"), effective_cost().alias("_e"))
    pairs = tags.select(F.col("t.key").alias("tag_key"), F.col("t.value").alias("tag_value"), "_e").dropna(subset=["tag_key", "tag_value"])
    pairs = pairs.groupBy("tag_key", "tag_value").agg(F.count(F.lit(1)).alias("tagged_charges"), total(F.col("_e")).alias("_cost"))
    return pairs.withColumns({"_key": _plain("tag_key"), "_value": _plain("tag_value")})


def tag_spellings(pairs: DataFrame) -> DataFrame:
    """Tags of which the key or value is mostly spelled otherwise, with the
    spelling to use instead. ``pairs`` is the output of
    :func:`tag_pairs_with_cost`. Once tags are renamed so, none are left.

    Only keys and values with several spellings are joined back."""
    keys = _most_used(pairs, ["_key"], "tag_key", "_best_key")
    values = _most_used(pairs, ["_key", "_value"], "tag_value", "_best_value")
    found = pairs.join(broadcast_if_small(keys), "_key", "left").join(values, ["_key", "_value"], "left")
    return (
        found.select(
            "tag_key",
            "tag_value",
            F.coalesce("_best_key", "tag_key").alias("suggested_key"),
            F.coalesce("_best_value", "tag_value").alias("suggested_value"),
            "tagged_charges",
            rnd("_cost", 2).alias("cost"),
        )
        .filter((F.col("tag_key") != F.col("suggested_key")) | (F.col("tag_value") != F.col("suggested_value")))
        .orderBy("suggested_key", "suggested_value", F.desc("tagged_charges"), "tag_key", "tag_value")
    )
