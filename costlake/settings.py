"""Run settings shared by the ledger and every report.

A report is defined relative to an ``as_of`` date ("last 30 days"), the
ledger prices charges from one snapshot (``price_date``) and stamps a billing
account id and provider name. Jobs read these from the Spark conf so a
scheduler can set them per run, e.g.::

    spark.conf.set("costlake.asOf", "2026-01-31")
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import SparkSession

from .functions.dates import as_date
from .operators.ledger import DEFAULT_API_DOMAIN

CONF_PREFIX = "costlake."


@dataclasses.dataclass(frozen=True)
class RunSettings:
    as_of: dt.date = dt.date(2025, 12, 30)
    price_date: dt.date = dt.date(2025, 12, 15)
    account_id: str = "ACCT-ROOT"
    provider: str = "Cloud Provider"
    api_domain: str = DEFAULT_API_DOMAIN
    # A stored gross ledger (see ``materialize_ledger``) that reports read
    # instead of normalising the billing export again; empty for none.
    ledger_path: str = ""
    # The same for a ledger published under a name.
    ledger_table: str = ""
    # Keep one price row per SKU and tier when the snapshot lists a SKU twice.
    dedupe_prices: bool = False

    @classmethod
    def from_conf(cls, spark: SparkSession) -> RunSettings:
        """Defaults overridden by ``costlake.asOf``, ``costlake.priceDate``,
        ``costlake.accountId``, ``costlake.provider``, ``costlake.apiDomain``,
        ``costlake.ledgerPath``, ``costlake.ledgerTable`` and
        ``costlake.dedupePrices``."""
        base = cls()

        def get(key: str, default):
            value = spark.conf.get(CONF_PREFIX + key, None)
            return default if value in (None, "") else value

        return cls(
            as_of=as_date(get("asOf", base.as_of)),
            price_date=as_date(get("priceDate", base.price_date)),
            account_id=str(get("accountId", base.account_id)),
            provider=str(get("provider", base.provider)),
            api_domain=str(get("apiDomain", base.api_domain)),
            ledger_path=str(get("ledgerPath", base.ledger_path)),
            ledger_table=str(get("ledgerTable", base.ledger_table)),
            dedupe_prices=str(get("dedupePrices", base.dedupe_prices)).lower() == "true",
        )


# Bytes of shuffle data each task should handle; adaptive execution merges
# smaller partitions up to this size and splits skewed ones down to it.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int | None = None) -> dict[str, str]:
    """Spark settings for running the jobs on a large cluster.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    and rebalance partitions (one project or day may hold a large share of
    the rows) and turns joins with a small runtime side into broadcasts.
    ``spark.sql.shuffle.partitions`` is sized from the input so that each
    partition starts near ``TARGET_PARTITION_BYTES`` before coalescing.
    Settings the session already has are not meant to be overridden; see
    :func:`apply_cluster_conf`.
    """
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "false",
    }
    if input_bytes:
        conf["spark.sql.shuffle.partitions"] = str(max(200, -(-int(input_bytes) // TARGET_PARTITION_BYTES)))
    return conf


def apply_cluster_conf(spark: SparkSession, input_bytes: int | None = None) -> dict[str, str]:
    """Set :func:`cluster_conf` on ``spark`` for every key it has not set
    explicitly; returns what was set."""
    applied = {}
    explicit = dict(spark.sparkContext.getConf().getAll())
    for key, value in cluster_conf(input_bytes).items():
        if key not in explicit:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
