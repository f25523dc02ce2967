"""Reports that protect the bill, straight from the raw billing export: what
each invoice charges, what every team pays, charges delivered twice, and prices
above list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, utc_date
from ..functions.money import rnd, to_money
from ..operators.broadcast import broadcast_if_small
from ..operators.ledger import billing_period, charge_category, effective_cost, unified_tags
from ..sources.storage import stored


def total(amount: Column) -> Column:
    """Exact sum that skips NULLs and is 0 if nothing remains."""
    return F.coalesce(F.sum(amount), F.lit(0).cast("decimal(37,9)"))


def usage_month() -> Column:
    return month_start(utc_date("usage_start_time"))


# ------------------------------------------------------------------- invoices

INVOICE_CATEGORIES = ("usage", "tax", "adjustment", "error")


def invoice_statement(billing: DataFrame) -> DataFrame:
    """One row per invoice month, sub-account and currency: cost by kind of
    charge, credits, the amount due, and how much of it is for usage before the
    invoice month. The costs and credits add up to the amount due. An invoice
    month that is no month fails the job."""
    cost, due = to_money("cost"), effective_cost()
    invoice_start, _ = billing_period()
    lines = billing.select(
        F.col("invoice.month").alias("invoice_month"),
        F.col("billing_account_id").alias("sub_account"),
        "currency",
        charge_category().alias("_category"),
        cost.alias("_cost"),
        due.alias("_due"),
        (F.col("usage_start_time") < invoice_start).alias("_earlier"),
    )
    by_category = {f"{c}_cost": total(F.when(F.col("_category") == c, F.col("_cost"))) for c in INVOICE_CATEGORIES}
    amounts = by_category | {
        "credits": total(F.col("_due") - F.col("_cost")),
        "amount_due": total(F.col("_due")),
        "earlier_usage": total(F.when(F.col("_earlier"), F.col("_due"))),
    }
    keys = ["invoice_month", "sub_account", "currency"]
    found = lines.groupBy(*keys).agg(*(rnd(v, 2).alias(k) for k, v in amounts.items()), F.count(F.lit(1)).alias("charges"))
    return found.orderBy(*(F.col(k).asc_nulls_first() for k in keys))


# ----------------------------------------------------------------- chargeback


def team_chargeback(billing: DataFrame, team_key: str = "team") -> DataFrame:
    """Charge each month's whole bill to teams, per currency.

    A charge belongs to the first value of its ``team_key`` tag. What has none
    is shared in proportion to the teams' own cost. ``charged_cost`` is in whole
    cents: each is rounded down, and the cents left over go to the largest
    fractions, so a month adds up to its bill. If no team has cost to share
    by, a row without a team carries the shared cost.

    Charges are summed per team first; only these sums meet in a window."""
    team = F.get(F.filter(unified_tags(), lambda t: (t["key"] == team_key) & t["value"].isNotNull()), 0)["value"]
    group = ["month", "currency"]
    own = billing.select(usage_month().alias("month"), "currency", team.alias("team"), effective_cost().alias("_e"))
    own = own.groupBy(*group, "team").agg(total(F.col("_e")).alias("_e"))
    # Every month also gets a row for its whole bill.
    lines = own.groupingSets([[F.col(c) for c in (*group, "team")], [F.col(c) for c in group]], *group, "team").agg(
        F.sum("_e").cast("decimal(36,9)").alias("_e"), (F.grouping_id() > 0).alias("_whole")
    )
    whole = F.col("_whole")
    month = Window.partitionBy(*group)
    zero = F.lit(0).cast("decimal(36,9)")
    lines = lines.withColumns(
        {
            "_shared": F.coalesce(F.sum(F.when(~whole & F.col("team").isNull(), F.col("_e"))).over(month), zero),
            "_owned": F.coalesce(F.sum(F.when(~whole & F.col("team").isNotNull(), F.col("_e"))).over(month), zero),
            "_bill": F.max(F.when(whole, F.round("_e", 2))).over(month),
        }
    )
    lines = lines.filter(F.when(whole, F.col("_owned") <= 0).otherwise(F.col("team").isNotNull()))
    part = F.col("_e").cast("double") / F.nullif(F.col("_owned").cast("double"), F.lit(0.0))
    share = F.when(whole, F.col("_shared")).when(F.col("_owned") > 0, (F.col("_shared").cast("double") * part).cast("decimal(36,9)"))
    lines = lines.select(
        *group, "team", "_bill", F.when(whole, zero).otherwise(F.col("_e")).alias("_direct"), F.coalesce(share, zero).alias("_share")
    )
    exact = F.col("_direct") + F.col("_share")
    lines = lines.withColumn("_cents", F.floor(exact, F.lit(2))).withColumn("_rest", exact - F.col("_cents"))
    largest = F.row_number().over(month.orderBy(F.desc("_rest"), F.col("team").asc_nulls_first()))
    left = (F.col("_bill") - F.sum("_cents").over(month)) * 100
    cent = F.when(largest <= left, F.lit(1)).otherwise(F.lit(0)) * F.lit("0.01").cast("decimal(3,2)")
    return lines.select(
        *group,
        "team",
        rnd("_direct", 2).alias("direct_cost"),
        rnd("_share", 2).alias("shared_cost"),
        (F.col("_cents") + cent).cast("double").alias("charged_cost"),
    ).orderBy("month", F.col("currency").asc_nulls_first(), F.col("charged_cost").desc(), F.col("team").asc_nulls_last())


# ----------------------------------------------------------- repeated charges

# Extra copies of one charge that a task writes in a row.
COPIES = 10_000

# Hashes of repeated charges that are broadcast, at some 25 bytes each.
MAX_HASHES = 4_000_000


def charges_once(billing: DataFrame) -> DataFrame:
    """Every distinct charge once, with the number of its ``deliveries``.

    Charges are equal if all columns are, nested ones included. Only charges
    whose hash occurs more than once are shuffled and compared whole; if these
    hashes are too many to broadcast, all charges are. Copies are combined before
    the shuffle, so one very frequent charge fills no task.
    Rows are sorted by usage time within each file, for later scans to skip."""
    def compared(charges: DataFrame) -> DataFrame:
        return charges.groupBy(*billing.columns).agg(F.count(F.lit(1)).alias("deliveries"))

    hashed = billing.withColumn("_hash", F.xxhash64(*billing.columns))
    again = stored(hashed.groupBy("_hash").count().filter("count > 1").select("_hash"), "repeated-hashes")
    if again.count() > MAX_HASHES:
        return compared(billing).sortWithinPartitions("usage_start_time")
    again = F.broadcast(again)
    single = hashed.join(again, "_hash", "left_anti").drop("_hash").withColumn("deliveries", F.lit(1).cast("long"))
    return single.unionByName(compared(hashed.join(again, "_hash", "left_semi"))).sortWithinPartitions("usage_start_time")


def extra_copies(charges: DataFrame) -> DataFrame:
    """The copies beyond the first of each of :func:`charges_once`, as they were delivered."""
    extra = F.col("deliveries") - 1
    runs = charges.filter(extra > 0).withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), extra - 1, F.lit(COPIES).cast("long"))))
    runs = runs.withColumn("_n", F.least(extra - F.col("_from"), F.lit(COPIES))).hint("rebalance")
    columns = [F.col(f"`{c}`") for c in charges.columns if c != "deliveries"]
    return runs.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy")).drop("_copy")


def repeated_charges(charges: DataFrame) -> DataFrame:
    """Per month and service: distinct charges delivered more than once, their
    extra copies, and the effective cost that these overstate. ``charges`` is
    the output of :func:`charges_once`."""
    extra = F.col("deliveries") - 1
    # 25 and 12 digits keep the product's ninth place.
    overstated = effective_cost().cast("decimal(25,9)") * extra.cast("decimal(12,0)")
    return (
        charges.filter(extra > 0)
        .groupBy(usage_month().alias("month"), F.col("service.description").alias("service_name"))
        .agg(
            F.count(F.lit(1)).alias("repeated_charges"),
            F.sum(extra).alias("extra_rows"),
            rnd(F.coalesce(F.sum(overstated), F.lit(0).cast("decimal(38,9)")), 2).alias("overstated_cost"),
        )
        .orderBy("month", F.col("service_name").asc_nulls_first())
    )


# ---------------------------------------------------------------- list prices


def listed_prices(prices: DataFrame) -> DataFrame:
    """List price of every SKU and tier with the UTC dates it was in force:
    ``_from`` its export up to, but not on, ``_to``, the next export that has
    one. Of several on one date, the highest counts."""
    tiers = prices.select(F.col("sku.id").alias("_sku"), utc_date("export_time").alias("_from"), F.explode("list_price.tiered_rates").alias("_t"))
    tier, amount = to_money("_t.start_usage_amount").alias("_tier"), to_money("_t.account_currency_amount")
    dated = tiers.filter(F.col("_t.account_currency_amount").isNotNull()).groupBy("_sku", tier, "_from").agg(F.max(amount).alias("_list"))
    return dated.withColumn("_to", F.lead("_from").over(Window.partitionBy("_sku", "_tier").orderBy("_from")))


def list_price_audit(billing: DataFrame, prices: DataFrame) -> DataFrame:
    """Per month, service and SKU: usage valued at the price charged and at the
    list price in force on its day, and what was charged above list. Later price
    exports change nothing. Charges without a quantity or either price are
    counted as unpriced.

    A day's charges at one price are summed before they meet the list prices, so
    the join doesn't grow with the hours of use or the resources billed."""
    day, quantity = utc_date("usage_start_time"), to_money("usage.amount_in_pricing_units")
    used = billing.filter(F.col("cost_type") == "regular").groupBy(
        day.alias("_day"),
        F.col("service.description").alias("service_name"),
        F.col("sku.id").alias("sku_id"),
        to_money("price.tier_start_amount").alias("_at"),
        to_money("price.effective_price").alias("_price"),
    )
    used = used.agg(F.count(F.lit(1)).alias("_rows"), F.count(quantity).alias("_measured"), F.sum(quantity).alias("_quantity"))
    in_force = (F.col("_day") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("_day") < F.col("_to")))
    same = (F.col("sku_id") == F.col("_sku")) & (F.col("_at") == F.col("_tier"))
    lines = used.join(broadcast_if_small(listed_prices(prices)), same & in_force, "left")
    # 16 and 21 digits keep all 18 places of a product.
    times = lambda price: price.cast("decimal(16,9)") * F.col("_quantity").cast("decimal(21,9)")
    cost = lambda amount: rnd(F.coalesce(F.sum(amount), F.lit(0).cast("decimal(38,18)")), 2)
    charged, listed = F.col("_price"), F.col("_list")
    priced, above = charged.isNotNull() & listed.isNotNull(), charged > listed
    return (
        lines.groupBy(month_start(F.col("_day")).alias("month"), "service_name", "sku_id")
        .agg(
            F.sum("_rows").alias("charges"),
            F.sum(F.col("_rows") - F.when(priced, F.col("_measured")).otherwise(0)).alias("unpriced_charges"),
            cost(F.when(priced, times(charged))).alias("charged_cost"),
            cost(F.when(priced, times(listed))).alias("list_cost"),
            F.sum(F.when(above, F.col("_measured")).otherwise(0)).alias("above_list_charges"),
            cost(F.when(above, times(charged - listed))).alias("overpaid"),
        )
        .orderBy("month", F.col("service_name").asc_nulls_first(), F.col("sku_id").asc_nulls_first())
    )
