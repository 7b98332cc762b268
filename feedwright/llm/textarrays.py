"""Texts of an Arrow batch as byte arrays: words, lines and their hashes without a Python loop.

White space is the six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return. They are single bytes in UTF-8, so splitting the bytes splits the text.

Hashes are 64-bit: a polynomial over random 64-bit byte codes, taken modulo 2**64 and mixed.
They depend on the bytes only, so every task and every run gives a text the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; working arrays take some 60 bytes per byte of text.
CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_NEWLINE = ord("\n")

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Byte codes of two independent hashes.
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd base modulo 2**64, as many as the longest chunk so far needed."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), 1 << 64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


@dataclass
class Spans:
    """Pieces of a chunk's texts: the text each belongs to, and its bytes [start, end)."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def __len__(self) -> int:
        return len(self.doc)

    def per_doc(self, n_docs: int) -> np.ndarray:
        return np.bincount(self.doc, minlength=n_docs)


class TextChunk:
    """Some texts of a batch, back to back in one byte array. ``rows`` are their rows in the batch."""

    def __init__(self, rows: slice, data: np.ndarray, bounds: np.ndarray):
        self.rows, self.data, self.bounds = rows, data, bounds
        self._sums: dict[tuple[bool, int], np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def part(self, start: int, end: int) -> TextChunk:
        """The bytes [start, end) as a chunk with the same texts, of which those outside are empty."""
        return TextChunk(self.rows, self.data[start:end], np.clip(self.bounds, start, end) - start)

    def text(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode("utf-8", "replace")

    def texts(self) -> list[str]:
        return [self.text(a, b) for a, b in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist())]

    def first_bytes(self) -> np.ndarray:
        """True at the first byte of every text that has bytes."""
        first = np.zeros(len(self.data) + 1, bool)
        first[self.bounds[:-1]] = True
        return first[:-1]

    def docs_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def words(self) -> Spans:
        """Runs of characters other than white space, in text order."""
        space, first = _SPACE[self.data], self.first_bytes()
        before = np.empty_like(space)
        before[:1], before[1:] = True, space[:-1]
        after = np.empty_like(space)
        after[-1:], after[:-1] = True, space[1:] | first[1:]
        start = np.flatnonzero(~space & (before | first))
        end = np.flatnonzero(~space & after) + 1
        return Spans(self.docs_of(start), start, end)

    def lines(self) -> Spans:
        """Texts cut at line feeds; an empty text is one empty line."""
        feeds = np.flatnonzero(self.data == _NEWLINE)
        doc = np.concatenate([self.docs_of(feeds), np.arange(len(self))])
        start = np.concatenate([feeds + 1, self.bounds[:-1]])
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        end = np.empty_like(start)
        end[:-1] = start[1:] - 1
        last = np.flatnonzero(np.diff(doc, append=len(self)))
        end[last] = self.bounds[1:]
        return Spans(doc, start, end)

    def stripped(self, spans: Spans, without: np.ndarray = _SPACE) -> Spans:
        """The spans without white space at both ends, or without the bytes at which ``without`` is true."""
        solid = np.flatnonzero(~without[self.data])
        a, b = np.searchsorted(solid, spans.start), np.searchsorted(solid, spans.end)
        some = a < b
        solid = np.append(solid, 0)
        start = np.where(some, solid[np.where(some, a, 0)], spans.start)
        end = np.where(some, solid[np.where(some, b - 1, 0)] + 1, spans.start)
        return Spans(spans.doc, start, end)

    def lengths(self, spans: Spans) -> np.ndarray:
        """Code points in each span."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=total[1:])
        return total[spans.end] - total[spans.start]

    def hashes(self, spans: Spans, lower: bool = False, which: int = 0) -> np.ndarray:
        """A 64-bit hash of each span's bytes; ``lower`` reads A-Z as a-z. ``which``: 0, or 1 for a second hash."""
        if (lower, which) not in self._sums:
            codes = _CODES[which][_LOWER] if lower else _CODES[which]
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(codes[self.data] * _UP.first(len(self.data)), out=sums[1:])
            self._sums[lower, which] = sums
        sums = self._sums[lower, which]
        own = (sums[spans.end] - sums[spans.start]) * _DOWN.first(len(self.data) + 1)[spans.start]
        return mix(own + (spans.end - spans.start).astype(np.uint64))


def text_chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """The column's texts, nulls as empty ones, in chunks of about ``most`` bytes and one text at least."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield TextChunk(slice(at, to), data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def ngrams(hashes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive items of one text, and where each begins."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(doc[:size] == doc[n - 1 :])
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(_BASE) + hashes[at + k])
    return out, at


def shingles(hashes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-grams of each text, sorted by text and hash; a shorter text is one shingle."""
    grams, at = ngrams(hashes, doc, n)
    owner = doc[at]
    sizes = np.bincount(doc) if len(doc) else np.zeros(0, np.int64)
    for size in range(1, n):
        short = np.flatnonzero(sizes[doc] == size) if len(doc) else doc
        if len(short):
            more, where = ngrams(hashes[short], doc[short], size)
            grams, owner = np.concatenate([grams, more]), np.concatenate([owner, doc[short][where]])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], owner[new]
