"""Remove text that also occurs elsewhere: every byte inside a run of
``WINDOW`` bytes that starts at more than one place of the corpus.

Comparing all positions of a corpus takes several times its size, so positions
are compared by anchors. A window's anchor is the stretch of ``ANCHOR`` bytes in
it with the least hash; equal windows have equal anchors. Neighbouring windows
with one anchor form a segment. Segments whose anchor occurs once have no
repeats; segments that are equal as a whole are repeated as a whole; only where
segments share an anchor but differ are windows compared one by one.

Texts are kept as blocks. Hashes are sent to ranges, which count them and send
an answer back to each block, so no task sees more than a block or a range, and
text that makes up much of the corpus is spread like any other. Strings are told
apart by 64-bit hashes.

Texts are taken as UTF-8 bytes, null as empty; matches don't cross texts. All
copies are removed, the first one too, and repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import stored
from .blocks import raw_bytes, slices, task_id

WINDOW = 200
ANCHOR = 100
BLOCK_BYTES = 1 << 20

# Bits of an anchor's key that hold its place; the others hold its hash.
PLACE_BITS = 24

# Text whose hashes one range compares.
RANGE_BYTES = 32 << 20

SPANS = "array<struct<start:bigint,end:bigint>>"

_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64)
_BASE = 0xD6E8FEB86659FD93
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    size = 1 << max(10, (n - 1).bit_length())
    if size not in _POWERS:
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            out = np.ones(size, np.uint64)
            done = 1
            while done < size:
                out[done : 2 * done] = out[:done] * np.uint64(pow(base, done, 2**64))
                done *= 2
            both.append(out)
        _POWERS.clear()
        _POWERS[size] = both[0], both[1]
    return _POWERS[size]


def _mixed(x):
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any stretch of a byte array."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start, end):
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def all(self, width: int) -> np.ndarray:
        return _mixed((self.sums[width:] - self.sums[:-width]) * self.down[: len(self.sums) - width])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours."""
    pad = np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)
    rows = np.concatenate([x, pad]).reshape(-1, width)
    to = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(x) - width + 1], to[width - 1 : len(x)])


def _anchors(value: np.ndarray) -> np.ndarray:
    """Where each window's least hash is. A key holds a place in its low bits,
    so long texts are taken in stretches that these bits can number."""
    places, width = 1 << PLACE_BITS, WINDOW - ANCHOR + 1
    low, out = np.uint64(places - 1), []
    for start in range(0, len(value) - width + 1, places - width + 1):
        part = value[start : start + places]
        key = (part & ~low) | np.arange(len(part), dtype=np.uint64)
        out.append((sliding_min(key, width) & low).astype(np.int64) + start)
    return np.concatenate(out)


def segments(data: np.ndarray, at: np.ndarray):
    """Neighbouring windows that share their anchor: the first and the last
    window's start, the anchor's hash and a hash of all their text."""
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    hashes = Hashes(data)
    value = hashes.all(ANCHOR)
    anchor = _anchors(value)
    # Windows over the end of a text don't count.
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside = text[: len(anchor)] == text[WINDOW - 1 :]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1 : len(anchor)] != text[: len(anchor) - 1])])
    starts = np.flatnonzero(new & inside)
    edge = np.flatnonzero(np.concatenate([new | ~inside, [True]]))
    ends = edge[np.searchsorted(edge, starts, side="right")] - 1
    whole = hashes.of(starts, ends + WINDOW) ^ _mixed((anchor[starts] - starts).astype(np.uint64))
    # Anchors are least hashes, so they are mixed again to spread over all ranges.
    return starts, ends, _mixed(value[anchor[starts]] + np.uint64(1)), whole


def _by_range(hashes: np.ndarray, wholes: np.ndarray, ranges: int) -> list[dict]:
    """Sorted hashes, and what goes with them, cut into ranges."""
    cuts = np.searchsorted(hashes, np.array([n * (2**64 // ranges) for n in range(1, ranges)], np.uint64))
    bounds = [0, *cuts.tolist(), len(hashes)]
    return [
        {"range": n, "hashes": hashes[a:b].tobytes(), "wholes": wholes[a:b].tobytes()}
        for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
        if a < b
    ]


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows one at a time, since each one holds a block of text. Memory that
    Arrow no longer uses goes back to the system after the last."""
    for n in range(batch.num_rows):
        yield batch.slice(n, 1).to_pylist()[0]
    pa.default_memory_pool().release_unused()


def _joined(parts: list[dict] | None) -> np.ndarray:
    """A block's answers from all ranges, in the order of its sorted hashes."""
    return np.frombuffer(b"".join(p["answer"] for p in sorted(parts or [], key=lambda p: p["range"])), np.uint8)


def _ask(blocks: DataFrame, question, answer, name: str) -> DataFrame:
    """Per block, the answers (``name``) to its ``question``, a list of hashes
    by range; ``answer`` sees the hashes of a range from all blocks."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                parts = [{"block": row["block"], **part} for part in question(row)]
                yield pa.RecordBatch.from_pylist(parts, schema)

    def reply(group: pa.Table) -> pa.Table:
        one = [np.frombuffer(x, np.uint64) for x in group.column("hashes").to_pylist()]
        two = [np.frombuffer(x, np.uint64) for x in group.column("wholes").to_pylist()]
        found = np.split(answer(np.concatenate(one), np.concatenate(two)), np.cumsum([len(x) for x in one])[:-1])
        found = pa.array([x.tobytes() for x in found], pa.binary())
        return pa.table([group.column("block"), group.column("range"), found], ["block", "range", "answer"])

    schema = pa.schema([("block", pa.int64()), ("range", pa.int32()), ("hashes", pa.binary()), ("wholes", pa.binary())])
    parts = blocks.mapInArrow(asked, "block long, range int, hashes binary, wholes binary")
    replies = parts.groupBy("range").applyInArrow(reply, "block long, range int, answer binary")
    replies = stored(replies, "answers", compression="zstd")
    return replies.groupBy("block").agg(F.collect_list(F.struct("range", "answer")).alias(name))


#: Answers for segments.
_ONCE, _COPIED, _UNSURE, _COPIED_AND_ASKED = range(4)


def _segment_answer(anchor: np.ndarray, whole: np.ndarray) -> np.ndarray:
    _, kind = np.unique(anchor, return_inverse=True)
    _, first, same, copies = np.unique(
        _mixed(whole + _mixed(anchor)), return_index=True, return_inverse=True, return_counts=True
    )
    differ = np.bincount(kind[first])[kind] > 1
    # One of several equal segments stands for them where windows are compared.
    leads = np.zeros(len(anchor), bool)
    leads[first] = True
    return np.where(copies[same] > 1, np.where(differ & leads, _COPIED_AND_ASKED, _COPIED), np.where(differ, _UNSURE, _ONCE)).astype(np.uint8)


def _window_answer(window: np.ndarray, _: np.ndarray) -> np.ndarray:
    _, same, copies = np.unique(window, return_inverse=True, return_counts=True)
    return (copies[same] > 1).astype(np.uint8)


def _fill(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start to its end, both included."""
    size = ends - starts + 1
    return np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, the ``spans`` of repeated
    bytes (end exclusive) and the bytes ``kept``."""
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = read.schema["id"].dataType.simpleString()
    ranges = max(1, -(-(docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // RANGE_BYTES))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = task_id()
        for batch in batches:
            for block in slices(batch, most=BLOCK_BYTES):
                data, at = raw_bytes(block.column("text"))
                ids = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column("id"))
                row = [pa.array([number]), ids, pa.array([at.tobytes()]), pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)])]
                yield pa.RecordBatch.from_arrays(row, ["block", "ids", "ends", "text"])
                number += 1

    def segment_hashes(row: dict) -> list[dict]:
        _, _, anchor, whole = segments(*_text(row))
        order = np.argsort(anchor, kind="stable")
        return _by_range(anchor[order], whole[order], ranges)

    def window_hashes(row: dict) -> list[dict]:
        data, at = _text(row)
        _, place = _decided(row, data, at)
        return _by_range(np.sort(_windows(data, place)), np.zeros(0, np.uint64), ranges)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            id_type = batch.schema.field("ids").type.value_type
            schema = pa.schema([("id", id_type), ("n_bytes", pa.int64()), ("spans", span), ("kept", pa.binary())])
            for row in _rows(batch):
                data, at = _text(row)
                copied, place = _decided(row, data, at)
                again = place[np.argsort(_windows(data, place), kind="stable")][_joined(row["windows"]) == 1]
                change = np.zeros(len(data) + 1, np.int32)
                for starts in (copied, again):
                    change += np.bincount(starts, minlength=len(change)).astype(np.int32)
                    change -= np.bincount(starts + WINDOW, minlength=len(change)).astype(np.int32)
                hit = np.cumsum(change[:-1]) > 0
                out = []
                for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    edge = np.flatnonzero(np.diff(hit[a:b], prepend=False, append=False)).tolist()
                    spans = [{"start": x, "end": y} for x, y in zip(edge[::2], edge[1::2])]
                    out.append({"id": row["ids"][i], "n_bytes": b - a, "spans": spans, "kept": data[a:b][~hit[a:b]].tobytes()})
                yield pa.RecordBatch.from_pylist(out, schema)

    blocks = stored(read.mapInArrow(encode, f"block long, ids array<{kind}>, ends binary, text binary"), "text-blocks")
    text = blocks.select("block", "ends", "text")
    answers = _ask(text, segment_hashes, _segment_answer, "answers").hint("shuffle_hash")
    windows = _ask(text.join(answers, "block", "left"), window_hashes, _window_answer, "windows").hint("shuffle_hash")
    known = blocks.join(answers, "block", "left").join(windows, "block", "left")
    return known.mapInArrow(cut, f"id {kind}, n_bytes long, spans {SPANS}, kept binary").withColumnRenamed("id", id_col)


def _text(row: dict) -> tuple[np.ndarray, np.ndarray]:
    at = np.frombuffer(row["ends"], np.int64)
    return np.frombuffer(pa.decompress(row["text"], int(at[-1]), "zstd", asbytes=True), np.uint8), at


def _windows(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    return Hashes(data).of(place, place + WINDOW) if len(place) else np.zeros(0, np.uint64)


def _decided(row: dict, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that are known to be repeated from their segment,
    and of those that are compared one by one."""
    starts, ends, anchor, _ = segments(data, at)
    answer = np.zeros(len(starts), np.uint8)
    answer[np.argsort(anchor, kind="stable")] = _joined(row["answers"])
    copied, asked = (answer == _COPIED) | (answer == _COPIED_AND_ASKED), answer >= _UNSURE
    return _fill(starts[copied], ends[copied]), _fill(starts[asked], ends[asked])


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs elsewhere too, and a digest of the rest."""
    found = find_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    spans = F.size("spans").cast("long").alias("n_spans")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), spans, F.sha2("kept", 256).alias("kept_sha256"))
