"""Running totals over rows in order, for tables of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored


def with_total_before(rows: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of the whole numbers ``value`` over all rows before this one.

    Rows are sorted over all tasks. Each task adds up its own range, and the
    sums of the ranges before it are added when the rows are read again: one
    number per task goes through Spark's driver. The result is stored, so rows
    that tie keep one order."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            sums = np.cumsum(np.asarray(batch.column(value), np.int64))
            before = total + np.concatenate([[0], sums])
            total = int(before[-1])
            ranges = pa.array(np.full(batch.num_rows, task), pa.int64())
            columns = [*batch.columns, pa.array(before[:-1], pa.int64()), ranges]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, name, "_range"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    placed = stored(rows.orderBy(*order).mapInArrow(add, f"{fields}, `{name}` long, _range long"), "running-totals")
    sums = sorted(placed.groupBy("_range").agg(F.sum(value)).collect())
    starts = np.cumsum([0, *(n for _, n in sums)])[:-1].tolist()
    ranges = placed.sparkSession.createDataFrame([(r, s) for (r, _), s in zip(sums, starts)], "_range long, _start long")
    return placed.join(F.broadcast(ranges), "_range").withColumn(name, F.col(name) + F.col("_start")).drop("_range", "_start")
