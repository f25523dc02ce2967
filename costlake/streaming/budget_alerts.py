"""Alert when the cost known for a month passes a share of its budget.

The stream keeps, as state, the usage cost of every usage month by the date on
which it was exported. These are sums, so neither the order in which files
arrive nor their batches matter, and the state is bounded by the calendar. Each
batch appends the sums that it changed to a Parquet table; the latest sum of a
month and date counts. If a batch is repeated after a stop it appends the same
sums again, which changes nothing.

``budget_alerts`` derives the alerts from these sums. A file that arrives late
can move an alert to an earlier date, as the cost was known then; credits that
are exported after an alert withdraw nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import month_start, utc_date
from ..functions.money import rnd
from ..operators.ledger import charge_category, effective_cost
from .ledger_stream import billing_stream, finished

THRESHOLDS = (90, 100, 110)
KNOWN_COST_SCHEMA = "month date, export_date date, cost decimal(37,9), batch long"


def known_cost(billing: DataFrame) -> DataFrame:
    """Usage cost by usage month and export date, for a table or a stream."""
    usage = billing.filter(charge_category() == "usage")
    keys = [month_start(utc_date("usage_start_time")).alias("month"), utc_date("export_time").alias("export_date")]
    return usage.groupBy(*keys).agg(F.sum(effective_cost()).cast("decimal(37,9)").alias("cost"))


def stream_known_cost(
    spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str, *, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the stream of billing files in ``landing_dir`` that keeps the sums
    in ``out_path`` current. With ``available_now`` it stops when all files
    present are processed."""

    def append(changed: DataFrame, batch: int) -> None:
        # A shuffle, not coalesce, which would update all of the state in one task.
        changed.withColumn("batch", F.lit(batch).cast("long")).repartition(1).write.mode("append").parquet(out_path)

    sums = known_cost(billing_stream(spark, landing_dir, max_files_per_trigger))
    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def budget_alerts(known: DataFrame, budgets: DataFrame, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """One row per month and threshold (percent of the budget) that its known
    cost has exceeded: the first export date on which it did, and the cost
    known then. ``known`` holds sums by month and export date, of which the
    latest ``batch`` counts."""
    latest = known.groupBy("month", "export_date").agg(F.max_by("cost", "batch").alias("cost"))
    so_far = F.sum("cost").over(Window.partitionBy("month").orderBy("export_date"))
    daily = latest.withColumn("_known", F.coalesce(so_far, F.lit(0).cast("decimal(38,9)")))
    limits = budgets.filter(F.col("monthly_budget").isNotNull()).withColumn("threshold_pct", F.explode(F.array(*[F.lit(t) for t in thresholds])))
    # These precisions keep both products exact.
    share = F.col("monthly_budget").cast("decimal(25,9)") * F.col("threshold_pct").cast("decimal(5,0)")
    over = daily.join(limits, "month").filter(F.col("_known").cast("decimal(29,9)") * F.lit(100) > share)
    first = over.groupBy("month", "threshold_pct", "monthly_budget").agg(F.min(F.struct("export_date", "_known")).alias("_first"))
    return first.select(
        "month",
        "threshold_pct",
        F.col("_first.export_date").alias("alert_date"),
        rnd("_first._known", 2).alias("known_cost"),
        F.col("monthly_budget").cast("double").alias("monthly_budget"),
    ).orderBy("month", "threshold_pct")


def run_alerts_once(spark: SparkSession, landing_dir: str, budgets: DataFrame, out_path: str, checkpoint: str, **kwargs) -> DataFrame:
    """Process what has arrived, wait for it, and return all alerts so far."""
    finished(stream_known_cost(spark, landing_dir, out_path, checkpoint, available_now=True, **kwargs))
    return budget_alerts(spark.read.schema(KNOWN_COST_SCHEMA).parquet(out_path), budgets)
