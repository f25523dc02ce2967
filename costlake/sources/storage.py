"""Store the ledger as a Parquet table partitioned by charge date.

A stored ledger turns every report's date window into partition pruning
(``charge_date``) plus Parquet row-group skipping, and the price join is paid
once instead of on every read.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..functions.dates import CHARGE_DATE, as_date, ts_lit, utc_date
from .schemas import LEDGER_SCHEMA

STORED_LEDGER_SCHEMA = StructType(LEDGER_SCHEMA.fields + [StructField(CHARGE_DATE, DateType(), True)])


def with_charge_date(ledger: DataFrame) -> DataFrame:
    """Add ``charge_date``, the UTC date of ``ChargePeriodStart``."""
    return ledger.withColumn(CHARGE_DATE, utc_date("ChargePeriodStart"))


def partitioned(ledger: DataFrame, rebalance: bool) -> DataFrame:
    """Add ``charge_date`` and, with ``rebalance``, shuffle the rows by it.

    The rebalance (not ``repartition``) lets adaptive execution cut each date
    into files of the advisory size and split a heavy day over several tasks.
    Without it each task writes one file per charge date it holds: exports
    come roughly in time order, but late rows and adjustments (days to weeks
    after their usage) put dozens of dates in every scan split, so a large
    ledger would be stored as millions of small files that every later read
    must list and open. Skip it only for input already grouped by date."""
    out = with_charge_date(ledger)
    return out.hint("rebalance", CHARGE_DATE) if rebalance else out


def write_partitioned(ledger: DataFrame, rebalance: bool = True) -> DataFrameWriter:
    """A Parquet writer of the whole ledger, partitioned by ``charge_date``."""
    return partitioned(ledger, rebalance).write.format("parquet").partitionBy(CHARGE_DATE)


def materialize_ledger(ledger: DataFrame, path: str, rebalance: bool = True) -> str:
    """Write the whole ledger to ``path``, partitioned by ``charge_date``.
    Fails if the path exists: nothing that lies there is ever removed. To
    replace a ledger, publish it under a name
    (:func:`costlake.sources.publishing.publish`)."""
    write_partitioned(ledger, rebalance).save(path)
    return path


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored ledger; filters on ``charge_date`` prune partitions."""
    return spark.read.schema(STORED_LEDGER_SCHEMA).parquet(path)


def touched_dates(billing: DataFrame, exported_after: dt.date | dt.datetime) -> DataFrame:
    """Charge dates that have any billing row exported at or after the cut."""
    if isinstance(exported_after, dt.datetime):
        utc = exported_after if exported_after.tzinfo else exported_after.replace(tzinfo=dt.timezone.utc)
        cut = F.lit(utc)
    else:
        cut = ts_lit(as_date(exported_after))
    return billing.filter(F.col("export_time") >= cut).select(utc_date("usage_start_time").alias(CHARGE_DATE)).distinct()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session has none, a fresh folder is made and set as the
    checkpoint directory; a cluster session without one is an error, since a
    machine-local folder would not survive losing that machine.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledger jobs")
    import tempfile

    d = tempfile.mkdtemp(prefix="costlake-checkpoint-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one job run's output inside the shared folder; a fresh
    name each run, so a job never replaces output it did not write."""
    return os.path.join(shared_dir(spark), "costlake", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. The lineage ends
    there: a lost executor costs a re-read, never a second computation, and
    row order or generated ids can't change between two uses."""
    path = new_run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
