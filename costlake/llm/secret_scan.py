"""Find credentials in texts with a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over trigrams
that every match must contain. Texts are read in shards; a shard's postings
(one bitmap of texts per trigram that any rule asks for) are intersected, and
only the texts that satisfy a rule's query are searched with its expression.
A rule from which no trigram follows, such as a run of hex digits, searches
every text.

Null and empty texts have no secrets. Rows are independent, so repeated rows
give repeated results and the scan needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import LOWER, raw_bytes, slices

try:
    from re import _constants as sre
    from re import _parser as sre_parser
except ImportError:  # Python 3.10 and older
    import sre_constants as sre
    import sre_parse as sre_parser

# Alternatives followed through one stretch of an expression.
MAX_STRINGS = 64

SECRETS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """``kind`` names the matches of ``pattern`` whose ``group`` has at least
    ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    def spans(self, pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
        for m in pattern.finditer(text):
            if m.end(self.group) - m.start(self.group) >= self.least:
                yield m.span()


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}", least=16),
)


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """Lower-case trigrams that a match of ``pattern`` must contain: every
    clause must hold, a clause holds if all trigrams of one of its sets occur.
    An empty list asks for nothing."""
    clauses: list[list[frozenset[bytes]]] = []

    def close(strings: set[str]) -> None:
        sets = [frozenset(b[i : i + 3] for i in range(len(b) - 2)) for b in (s.lower().encode() for s in strings)]
        if sets and all(sets):  # a set that contains another adds nothing to the alternatives
            clauses.append(sorted({x for x in sets if not any(y < x for y in sets)}, key=sorted))

    def exact(items) -> set[str] | None:
        """All strings that the items can match, if they are few."""
        found = {""}
        for op, arg in items:
            if op is sre.LITERAL:
                more = {chr(arg)}
            elif op is sre.SUBPATTERN:
                more = exact(arg[-1])
            elif op is sre.BRANCH:
                parts = [exact(x) for x in arg[1]]
                more = None if None in parts else set().union(*parts)
            elif op is sre.IN and all(o is sre.LITERAL for o, _ in arg):
                more = {chr(a) for _, a in arg}
            elif op is sre.MAX_REPEAT and arg[1] == 1:
                once = exact(arg[2])
                more = once if arg[0] or once is None else once | {""}
            else:
                more = None
            if more is None or len(found) * len(more) > MAX_STRINGS:
                return None
            found = {a + b for a, b in product(found, more)}
        return found

    run = {""}
    for item in sre_parser.parse(pattern):
        more = exact([item])
        if more is None or len(run) * len(more) > MAX_STRINGS:
            close(run)
            run = more or {""}
        else:
            run = {a + b for a, b in product(run, more)}
    close(run)
    return clauses


class ShardIndex:
    """Postings of one shard: for each trigram asked for, which texts have it."""

    def __init__(self, wanted: list[bytes]):
        self.rows = {t: i for i, t in enumerate(wanted)}
        self.slot = np.zeros(1 << 24, np.uint16)
        for t, i in self.rows.items():
            self.slot[int.from_bytes(t, "big")] = i + 1

    def load(self, column: pa.Array) -> None:
        data, at = raw_bytes(column)
        d = np.frombuffer(data.tobytes().translate(LOWER), np.uint8).astype(np.uint32)
        self.postings = np.zeros((len(self.rows), len(column)), bool)
        if len(d) < 3:
            return
        slot = self.slot[(d[:-2] << 16) | (d[1:-1] << 8) | d[2:]]
        hits = np.flatnonzero(slot)
        owner = np.searchsorted(at, hits, side="right") - 1
        within = hits + 3 <= at[owner + 1]
        self.postings[slot[hits[within]] - 1, owner[within]] = True

    def candidates(self, query: list[list[frozenset[bytes]]]) -> np.ndarray:
        """Positions of the texts that satisfy the query."""
        keep = np.ones(self.postings.shape[1], bool)
        for clause in query:
            keep &= np.any([np.all([self.postings[self.rows[t]] for t in ts], axis=0) for ts in clause], axis=0)
        return np.flatnonzero(keep)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``secrets``, an array of (kind, start,
    end) in code points, end exclusive, ordered by start and then by the order
    of the rules. Matches of one kind don't overlap (leftmost first)."""
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = sorted({t for q in queries for clause in q for ts in clause for t in ts})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, patterns = ShardIndex(wanted), [r.compiled() for r in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for shard in slices(batch):
                index.load(shard.column(1))
                texts = shard.column(1).to_pylist()
                found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for n, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                    for i in index.candidates(query).tolist():
                        if texts[i]:
                            found[i] += [(a, n, b) for a, b in rule.spans(pattern, texts[i])]
                rows = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in sorted(x)] for x in found]
                yield pa.RecordBatch.from_arrays([shard.column(0), pa.array(rows, kind)], ["id", "secrets"])

    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = read.mapInArrow(scan, f"id {read.schema['id'].dataType.simpleString()}, secrets {SECRETS}")
    return out.withColumnRenamed("id", id_col)


def span_text(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, comma-joined."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(secrets, one), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: a count per kind, the spans, and a digest
    of them that shows whether a document's findings changed."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = span_text(F.col("secrets"))
    return found.select(
        "doc_id", *(count(r.kind) for r in RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )
