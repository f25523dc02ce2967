"""Texts as byte blocks inside Arrow tasks, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

BLOCK_BYTES = 8 << 20

# Bytes of a lower-cased text: A-Z become a-z, all others stay.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def slices(
    batch: pa.RecordBatch, text: str = "text", most: int = BLOCK_BYTES, rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts pass ``most`` bytes, so that a task's
    memory follows the block size and its longest text, not the row count.
    ``rows`` also bounds the texts of a block."""
    ends = np.cumsum(np.diff(offsets(batch.column(text))))
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
        to = min(to, at + (rows or batch.num_rows))
        yield batch.slice(at, to - at)
        at = to


def offsets(column: pa.Array) -> np.ndarray:
    """Byte offsets of a string column's texts inside its data buffer."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    if not len(column):
        return np.zeros(1, np.int64)
    return np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and each text's offset in it
    (one more than there are texts). A null text has no bytes."""
    if column.null_count:
        column = column.fill_null("")
    at = offsets(column)
    data = column.buffers()[2] if len(column) else None
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


# Bytes of a lower-cased text with all but digits, letters and non-ASCII text blanked.
WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in LOWER)


def split_words(column: pa.Array, table: bytes = WORDS) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and each text's offset among them (one
    more than there are texts). ``table`` maps every byte, separators to a
    space. A null text has no words."""
    data, at = raw_bytes(column)
    clean = pa.py_buffer(data.tobytes().translate(table))
    texts = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(at), clean])
    lists = pc.split_pattern(texts, b" ")
    flat, ends = lists.flatten(), np.asarray(lists.offsets, np.int64)
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(np.asarray(full.cast(pa.int8()), np.int64))])
    return flat.filter(full), before[ends - ends[0]]


def task_id() -> int:
    """Start of a range of 2**33 numbers that only this task's partition uses."""
    return TaskContext.get().partitionId() << 33
