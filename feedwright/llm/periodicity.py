"""Stretches of a text that repeat with a fixed period, found with suffix arrays.

A run is a stretch of words in which words one period apart are the same, such as a phrase that
a generator wrote over and over. The square at a run's end, two periods long, is a *branching*
one: the suffixes at its first and its second half agree in exactly one period. In the suffix
array these two suffixes lie on both sides of a boundary whose common prefix is that long. So
for every boundary the suffixes of its smaller side look for their partners one prefix length
before or after them in the text. Squares are then rotated to the left as far as the text
allows, which gives the runs. Everything happens in flat arrays, without tree nodes.

All texts of a chunk share one suffix array. Words of different texts count as different, so
that nothing is found across texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.corpus import id_and_text
from feedwright.llm.textarrays import Spans, TextChunk, mix, text_chunks

# Words of a run at least.
LEAST_LENGTH = 12
# A run of LEAST_LENGTH words has a square of some multiple of its period that is this long or
# longer, so suffixes that share fewer words with all others are left out.
LEAST_PREFIX = LEAST_LENGTH // 3
# Suffixes that look for partners at a time.
STEP = 1 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


class SuffixArray:
    """Suffixes of a sequence in order, by doubling the number of items that are compared.

    ``order`` has the suffixes' starts and ``rank`` the place of each. ``levels[k]`` gives two
    starts the same number only if the 2**k items from there on are the same.
    """

    def __init__(self, items: np.ndarray):
        self.n = len(items)
        self.order = np.argsort(items, kind="stable")
        keys = items[self.order]
        self.rank = np.empty(self.n, np.int64)
        self.levels: list[np.ndarray] = []
        slots = np.arange(self.n)  # places whose order is still open
        width = 1
        while True:
            new = np.ones(len(slots) + 1, bool)
            new[1:-1] = keys[1:] != keys[:-1]
            first = slots[np.maximum.accumulate(np.where(new[:-1], np.arange(len(slots)), 0))]
            self.rank[self.order[slots]] = first
            self.levels.append(self.rank.astype(np.int32 if self.n < 1 << 31 else np.int64))
            slots = slots[~(new[:-1] & new[1:])]
            if not len(slots):
                break
            start = self.order[slots]
            follows = start + width
            keys = self.rank[start] * (self.n + 1) + np.where(follows < self.n, self.rank[np.minimum(follows, self.n - 1)] + 1, 0)
            by_key = np.argsort(keys, kind="stable")
            keys, self.order[slots] = keys[by_key], start[by_key]
            width *= 2

    def same(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether 2**level items from ``a`` and from ``b`` on are the same; places outside have no equal."""
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < self.n)
        rank = self.levels[level]
        return inside & (rank[np.where(inside, a, 0)] == rank[np.where(inside, b, 0)])

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from ``a`` and from ``b`` on are the same."""
        size = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            size += self.same(level, a + size, b + size).astype(np.int64) << level
        return size

    def common_suffix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items before ``a`` and before ``b`` are the same."""
        size = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            step = size + (1 << level)
            size = np.where(self.same(level, a - step, b - step), step, size)
        return size


def sides(prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every boundary, the first place of its interval and the place after the last.

    Boundary k lies before place k and has the common prefix ``prefix[k]``. Its interval is cut
    by boundaries with a smaller prefix, and after it also by those with the same.
    """
    values = prefix.tolist()
    before, after = [0] * len(values), [len(values)] * len(values)
    waiting: list[int] = []
    for k, value in enumerate(values):
        while waiting and values[waiting[-1]] >= value:
            after[waiting.pop()] = k
        before[k] = waiting[-1] if waiting else 0
        waiting.append(k)
    return np.array(before, np.int64), np.array(after, np.int64)


def ranges(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, and the range that each is from."""
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) - (np.cumsum(size) - size)[owner] + first[owner], owner


def branching_squares(suffixes: SuffixArray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length (``least`` or more) of squares after which the next item breaks the period."""
    order = suffixes.order
    level = least.bit_length() - 1
    # Only neighbours that share at least 2**level items can share ``least``.
    near = np.flatnonzero(suffixes.same(min(level, len(suffixes.levels) - 1), order[:-1], order[1:])) + 1
    if level >= len(suffixes.levels) or not len(near):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Places that stand beside such a boundary, renumbered without gaps.
    used = np.union1d(near - 1, near)
    prefix = np.zeros(len(used), np.int64)
    at = np.searchsorted(used, near)
    prefix[at] = suffixes.common_prefix(order[near - 1], order[near])
    place = np.full(suffixes.n, -1)
    place[order[used]] = np.arange(len(used))
    before, after = sides(prefix)
    node = np.flatnonzero(prefix >= least)
    left, right = node - before[node], after[node] - node
    smaller = np.minimum(left, right)
    from_left = left <= right
    first = np.where(from_left, before[node], node)
    found_start, found_half = [], []
    cuts = np.searchsorted(np.cumsum(smaller), np.arange(STEP, smaller.sum() + STEP, STEP)) + 1
    for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist()):
        slot, owner = ranges(first[a:b], smaller[a:b])
        k = node[a:b][owner]
        low = np.where(from_left[a:b][owner], k, before[k])
        high = np.where(from_left[a:b][owner], after[k], k)
        start, half = order[used[slot]], prefix[k]
        for sign in (1, -1):
            partner = start + sign * half
            inside = (partner >= 0) & (partner < suffixes.n)
            there = np.where(inside, place[np.where(inside, partner, 0)], -1)
            hit = (there >= low) & (there < high)
            found_start.append(np.minimum(start, partner)[hit])
            found_half.append(half[hit])
    return np.concatenate(found_start), np.concatenate(found_half)


@dataclass
class Runs:
    """Runs in a sequence: first item, item after the last, and smallest period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def find_runs(items: np.ndarray, least_length: int = LEAST_LENGTH) -> Runs:
    """All runs of at least ``least_length`` items and two periods, by start and period."""
    if len(items) < least_length:
        return Runs(*np.zeros((3, 0), np.int64))
    least = max(1, least_length // 3)
    suffixes = SuffixArray(items)
    square, period = branching_squares(suffixes, least)
    start = square - suffixes.common_suffix(square, square + period)
    end = square + 2 * period
    long = end - start >= least_length
    start, end, period = start[long], end[long], period[long]
    # A run is also found with multiples of its period; the smallest counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    # Periods below the shortest prefix that was looked at divide the one that was found.
    for shorter in reversed(range(1, least)):
        k = np.flatnonzero((period % shorter == 0) & (period + shorter <= least_length))
        same = np.ones(len(k), bool)
        for i in range(least_length - shorter):
            same &= items[start[k] + i] == items[start[k] + i + shorter]
        period[k[same]] = shorter
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def repeated_items(runs: Runs, n: int) -> np.ndarray:
    """True at the items that a run holds after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.end, -1)
    return np.cumsum(change[:-1]) > 0


def joined_words(chunk: TextChunk, words: Spans) -> pa.Array:
    """The given words of each text, in order and with one space between them."""
    change = np.zeros(len(chunk.data) + 1, np.int8)
    change[words.start] += 1
    change[words.end] -= 1
    kept = np.cumsum(change[:-1], dtype=np.int8) > 0
    gap = words.end[:-1][words.doc[1:] == words.doc[:-1]]  # the white space after each word but a text's last
    data = chunk.data.copy()
    data[gap], kept[gap] = 0x20, True
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(kept, out=total[1:])
    bounds = total[chunk.bounds]
    return pa.LargeStringArray.from_buffers(len(chunk), pa.py_buffer(bounds), pa.py_buffer(data[kept]))


def chunk_runs(chunk: TextChunk) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """For each text of a chunk: the number of words, the runs, and the text without repetitions."""
    words = chunk.words()
    own = mix(chunk.hashes(words) + mix(words.doc.astype(np.uint64)))
    runs = find_runs(own)
    doc = words.doc[runs.start]
    first_word = np.searchsorted(words.doc, np.arange(len(chunk)))
    columns = [runs.start - first_word[doc], runs.end - runs.start, runs.period]
    cuts = np.searchsorted(doc, np.arange(len(chunk) + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    kept = np.flatnonzero(~repeated_items(runs, len(words)))
    text = joined_words(chunk, Spans(words.doc[kept], words.start[kept], words.end[kept]))
    return words.per_doc(len(chunk)), pa.ListArray.from_arrays(pa.array(cuts), values), text


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every whole text: doc_id, n_words, runs and collapsed.

    ``runs`` has start (a word's number, from 0), length and period in words, by start and then
    period. A run has at least 12 words and two periods, its period is the smallest, and no word
    beside it continues it. ``collapsed`` is the text's words, joined by single spaces, without
    those that a run holds after its first period. Words are runs without ASCII white space and
    compare exactly. A null or empty text has no words, no runs and an empty ``collapsed``.
    There is one row per row of ``docs``, repeated ones included; an empty table gives none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                n_words, runs, text = chunk_runs(chunk)
                ids = batch.column(0).slice(chunk.rows.start, len(chunk))
                columns = [ids, pa.array(n_words, pa.int64()), runs, text.cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return id_and_text(docs).mapInArrow(find, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def longest_run(runs: Column) -> Column:
    """The longest run; of equally long ones the first, then the one with the smallest period."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    return F.when(F.size(runs) > 0, F.struct((-best["col2"]).alias("start"), best["length"].alias("length"), (-best["col3"]).alias("period")))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest run, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is how often the longest run repeats its period, in thousandths. It is null,
    like ``start``, ``length`` and ``period``, for texts without runs.
    """
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    found = periodic_runs(docs).withColumn("best", longest_run(F.col("runs")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
