"""Finds in texts as spans, shared by the scans for personal data and for secrets.

A span is a struct of kind, start and end (code points, end exclusive) and score.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.corpus import id_and_text
from feedwright.llm.textarrays import TextChunk, text_chunks


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float = 1.0


def apart_from(others: list[Span]) -> Callable[[Span], bool]:
    """A test whether a span overlaps none of ``others``, in as many steps as their number has bits."""
    others = sorted(others)
    starts, ends = [o.start for o in others], list(accumulate((o.end for o in others), max))

    def apart(span: Span) -> bool:
        before = bisect_left(starts, span.end)  # spans that begin before this one ends
        return not before or ends[before - 1] <= span.start

    return apart


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def scan(docs: DataFrame, find: Callable[[TextChunk], list[list[Span]]], kinds: tuple[str, ...]) -> DataFrame:
    """Run ``find`` on every whole text: doc_id and spans, by start and then in the order of ``kinds``."""
    rank = {kind: k for k, kind in enumerate(kinds)}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                found = [sorted(spans, key=lambda s: (s.start, rank[s.kind])) for spans in find(chunk)]
                spans = pa.array([[s._asdict() for s in x] for x in found], _SPANS)
                ids = batch.column(0).slice(chunk.rows.start, len(chunk))
                yield pa.RecordBatch.from_arrays([ids, spans], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>"
    return id_and_text(docs).mapInArrow(rows, schema)


def of_kinds(kinds: tuple[str, ...]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def joined(spans: Column | str) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: the count of each of ``kinds``, the SHA-256 of their joined spans, and all spans joined."""
    counts = [F.size(of_kinds((kind,))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(of_kinds(kinds)), 256).alias("base_sha256"), joined("spans").alias("spans"))
