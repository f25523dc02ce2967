"""Write a corpus as token ids in Parquet list columns that can be read in part.

Rows are range-partitioned and sorted by document id before they are encoded,
so files, row groups and pages hold ascending id ranges. Ids are dictionary
encoded (delta encoded where a dictionary would grow too large); row groups and
pages are kept small and Parquet's page index is written, so a filter on the
document id or on ``n_tokens`` reads only the matching pages, and metadata is
read without touching the ids.

Every row is written, repeated rows too; null and empty texts hold only the end
id. Rows with equal ids are ordered by a hash of their text. Null ids come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import new_run_dir
from .blocks import slices
from .tokens import encoder, vocabulary

# Layout of the files; the version-2 writer adds delta encoding.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def write_tokens(
    docs: DataFrame, path: str, definition: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode ``docs`` into token files at ``path`` and return them as read back."""
    read = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("text"))
    order = [F.col(id_col), F.xxhash64("text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, shard, before = encoder(definition, end_id).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in slices(batch):
                ids, at = ids_of(block.column(1))
                columns = {
                    id_col: block.column(0),
                    "n_tokens": pa.array(np.diff(at), pa.int64()),
                    "shard": pa.array(np.full(len(at) - 1, shard), pa.int32()),
                    "shard_start": pa.array(before + at[:-1], pa.int64()),
                    "tokens": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32))),
                }
                before += len(ids)
                yield pa.RecordBatch.from_pydict(columns)

    kind = read.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, shard int, shard_start long, tokens array<int>"
    placed = read.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.mapInArrow(encode, schema).write.options(**LAYOUT).parquet(path)
    return read_tokens(docs.sparkSession, path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Token files with ``start``, the number of ids before each row in the
    whole corpus: one sum per shard (range of ids) added to the row's own."""
    files = spark.read.parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(Window.orderBy("shard")) - F.col("held")
    files = files.join(shards.select("shard", before.alias("before")), "shard", "left")
    return files.withColumn("start", F.col("before") + F.col("shard_start")).drop("shard", "shard_start", "before")


def with_checksum(tokens: DataFrame, column: str = "ids_crc32") -> DataFrame:
    """Replace the ids by a CRC-32 of them as little-endian 32-bit numbers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            at = np.asarray(lists.offsets, np.int64) - lists.offsets[0].as_py()
            ids = memoryview(np.ascontiguousarray(lists.flatten(), "<u4")).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            rest = batch.select([c for c in batch.schema.names if c != "tokens"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sums, pa.int64())], [*rest.schema.names, column])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "tokens"]
    return tokens.mapInArrow(check, ", ".join([*kept, f"{column} long"]))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document as token ids and list, from the files, where each
    one begins, its number of ids and their checksum."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokens = write_tokens(docs, new_run_dir(spark, "tokens"), vocabulary("byte_bpe_50k.json"))
    return with_checksum(tokens.select("doc_id", "start", "n_tokens", "tokens"))
