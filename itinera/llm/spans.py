"""Labelled stretches of text: their column type and digests.

A scan adds the column ``spans``: per row an array of (kind, start, end, base),
ordered by start and then by the kinds' own order. Positions count code points
and ``end`` is exclusive. ``base`` marks what fixed patterns found; the rest was
added by a trained model.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int, bool]
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"
_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
)


class Cover:
    """The stretches of a text that spans cover, merged and in order, so that one is looked up by bisection."""

    def __init__(self, spans: Iterable[Span] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end, _ in sorted(spans, key=lambda span: span[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        after = bisect_right(self.ends, start)
        return after < len(self.starts) and self.starts[after] < end


def add_spans(docs: DataFrame, scan: Callable[[str], list[Span]], kinds: tuple[str, ...]) -> DataFrame:
    """Scan each row's whole ``text``; null counts as empty. Replaces a column ``spans``."""
    order = {kind: i for i, kind in enumerate(kinds)}
    names = ("kind", "start", "end", "base")

    @F.arrow_udf(SPANS_TYPE)
    def scan_column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (sorted(scan(t.as_py() or ""), key=lambda s: (s[1], order[s[0]])) for t in texts)
            yield pa.array([[dict(zip(names, s, strict=True)) for s in spans] for spans in found], _ARROW_TYPE)

    return docs.withColumn("spans", scan_column("text"))


def _listing(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: pattern matches by kind, their digest, and all spans as text."""
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, kinds), F.sha2(_listing(base), 256).alias("base_sha256"), _listing(F.col("spans")).alias("spans")
    )
