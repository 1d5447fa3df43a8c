"""Scan whole texts for spans of several kinds and list them in one order."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

#: Start and end in code points, end exclusive; base: found by a fixed pattern.
SPANS = "array<struct<start: bigint, rank: int, kind: string, end: bigint, base: boolean>>"
_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()),
                             ("end", pa.int64()), ("base", pa.bool_())]))

Span = tuple[str, int, int]
Finder = Callable[[pa.Array], Iterator[tuple[int, list[Span], list[Span]]]]


def free_spans(found: list[Span], taken: list[Span]) -> list[Span]:
    """The spans of ``found`` that overlap none in ``taken``."""
    by_start = sorted((start, end) for _, start, end in taken)
    starts = [start for start, _ in by_start]
    reach = [0, *accumulate((end for _, end in by_start), max)]
    # Of the taken spans that start before this one ends, none may reach into it.
    return [s for s in found if reach[bisect_left(starts, s[2])] <= s[1]]


def scan_texts(docs: DataFrame, kinds: list[str], make_finder: Callable[[], Finder]) -> DataFrame:
    """(doc_id, spans): what a finder sees in every text, by start, then kind as in ``kinds``.

    ``make_finder`` is called once in each task. It returns a function from a string column
    to (row, base spans, added spans) for the rows that have any. Null texts are empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rank = {name: k for k, name in enumerate(kinds)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = make_finder()
        for batch in batches:
            spans: list[list] = [[] for _ in range(len(batch))]
            for row, base, added in finder(pc.fill_null(batch.column(1), "")):
                spans[row] = sorted((s, rank[name], name, e, own) for own, group in ((True, base), (False, added))
                                    for name, s, e in group)
            fields = [[dict(zip(("start", "rank", "kind", "end", "base"), s, strict=True)) for s in row] for row in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fields, _ARROW)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans {SPANS}")


def count_kind(kind: str) -> Column:
    """How many base spans of a kind a row has."""
    return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("bigint")


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
