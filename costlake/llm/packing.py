"""Pack tokenised documents into training sequences of a fixed capacity.

Texts are encoded once; documents longer than the capacity are cut into full
pieces and a remainder. Packing is hierarchical: each task packs the pieces of
one block of texts with best-fit decreasing and closes the sequences that are
nearly full. Underfull ones become single items and are packed again with
those of other blocks, in groups of bounded size, until one group is left or a
round saves nothing. Only (id, length) pairs of underfull sequences move
between tasks, and no task or driver holds more than one group.

Every row is packed, repeated rows too; null and empty texts are one end
token. Ties are broken by position, so a rerun over the same rows packs alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import stored
from .blocks import slices, task_id
from .tokens import encoder, vocabulary

CAPACITY = 4096

# A sequence with less room than this is closed where it was packed.
SLACK = 16

# Underfull sequences that are packed together in one group of a round.
GROUP_ITEMS = 20_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and offset in it, and the bins' free room.

    Bins are kept by free room, with a bit set for each room that occurs, so
    the tightest fit is the lowest set bit at or above an item's length."""
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms, free = 0, []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[i]
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - room
        free[b] = room - size
        if free[b]:
            by_room[free[b]].append(b)
            rooms |= 1 << free[b]
    return bins, offsets, np.array(free, np.int64)


def _encode_and_pack(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of every document with their ids (little-endian 32-bit numbers)
    and their place in a sequence of their block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(definition, end_id).encode, task_id()
        for batch in batches:
            for block in slices(batch):
                ids, at = encode(block.column(1))
                size = np.diff(at)
                count = -(-size // capacity)
                doc = np.repeat(np.arange(len(size)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(size[doc] - start, capacity)
                bins, offset, room = best_fit(length, capacity)
                bounds = np.append(at[doc] + start, len(ids)).astype(np.int32) * 4
                buffers = [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))]
                columns = {
                    "id": block.column(0).take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "tokens": pa.Array.from_buffers(pa.binary(), len(doc), buffers),
                    "sequence_id": pa.array(first + bins, pa.int64()),
                    "offset": pa.array(offset, pa.int64()),
                    "underfull": pa.array(room[bins] >= SLACK),
                }
                first += len(room)
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, piece int, start long, length long, tokens binary, sequence_id long, offset long, underfull boolean"
    )
    return docs.mapInArrow(pack, schema)


def _merge_round(items: DataFrame, groups: int, number: int, capacity: int) -> DataFrame:
    """Pack underfull sequences (``item``, ``used``) again: the sequence each
    one moves into (named by its first item) and where it begins there."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("item", ignore_index=True)
        bins, offset, room = best_fit(group["used"].to_numpy(), capacity)
        first = np.zeros(len(room), np.int64)
        first[bins[offset == 0]] = group["item"].to_numpy()[offset == 0]
        return pd.DataFrame(
            {"item": group["item"], "into": first[bins], "shift": offset, "used": capacity - room[bins]}
        )

    group = F.pmod(F.xxhash64("item", F.lit(number)), F.lit(groups))
    return items.groupBy(group).applyInPandas(pack, "item long, into long, shift long, used long")


def pack_documents(
    docs: DataFrame,
    definition: str,
    end_id: int = 1,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: the id, ``piece`` number, ``start`` among the
    document's ids, ``length``, ``tokens``, ``sequence_id`` and ``offset``."""
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = stored(_encode_and_pack(read, definition, end_id, capacity), "packed-pieces", compression="zstd")
    underfull = pieces.filter("underfull")
    items = underfull.groupBy(F.col("sequence_id").alias("item")).agg(F.sum("length").alias("used"))
    left, number, moves = items.count(), 0, None
    while left:
        groups = -(-left // GROUP_ITEMS)
        packed = stored(_merge_round(items, groups, number, capacity), "packed-round")
        step = packed.select("item", "into", "shift")
        if moves is None:
            moves = step
        else:
            later = step.toDF("into", "later", "more")
            moves = moves.join(later, "into", "left").select(
                "item", F.coalesce("later", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
            )
        items = packed.filter(F.col("used") <= capacity - SLACK).groupBy(F.col("into").alias("item")).agg(F.max("used").alias("used"))
        before, left, number = left, 0 if groups == 1 else items.count(), number + 1
        left = left if left < before else 0
    columns = ["id", "piece", "start", "length", "tokens", "sequence_id", "offset"]
    out = pieces.filter("NOT underfull").select(*columns)
    if moves is not None:
        moved = underfull.join(moves.withColumnRenamed("item", "sequence_id"), "sequence_id")
        moved = moved.withColumns({"sequence_id": F.col("into"), "offset": F.col("offset") + F.col("shift")})
        out = out.unionByName(moved.select(*columns))
    return out.withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with
    a checksum of its ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, vocabulary("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset"
    )
