"""Trigram index over texts, and the trigrams that a regular expression cannot match without.

An expression becomes a Boolean query over trigrams that every match must contain. The index
maps trigrams to the texts that hold them, so intersecting and joining its postings leaves few
texts to run the expression on. Letters are indexed in lower case.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _parser as parser

import numpy as np

from feedwright.llm.textarrays import TextChunk, lower_case

# Strings followed at once while an expression is read; more choices end a run of literals.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Query:
    """``all`` or ``any`` of the parts, each a trigram or a query. All of nothing is always true."""

    how: str
    parts: tuple[str | Query, ...] = ()

    def trigrams(self) -> set[str]:
        return {t for p in self.parts for t in ([p] if isinstance(p, str) else p.trigrams())}


ALWAYS = Query("all")


def _needs(strings: set[str]) -> Query:
    """One of the strings occurs."""
    options = []
    for s in sorted({s.lower() for s in strings}):
        raw = s.encode()
        if len(raw) < 3 or not s.isascii():
            return ALWAYS
        options.append(Query("all", tuple(dict.fromkeys(s[k : k + 3] for k in range(len(s) - 2)))))
    return options[0] if len(options) == 1 else Query("any", tuple(options))


def _choices(op, value) -> set[str] | None:
    """The strings that one item of an expression stands for, if they are few."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value)}
    if name == "IN":
        out: set[str] = set()
        for kind, x in value:
            if str(kind) == "LITERAL":
                out.add(chr(x))
            elif str(kind) == "RANGE" and x[1] - x[0] < 16:
                out |= {chr(c) for c in range(x[0], x[1] + 1)}
            else:
                return None
        return out
    if name == "SUBPATTERN":
        return _all_strings(value[-1])
    if name == "BRANCH":
        parts = [_all_strings(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[1] == 1:
        inner = _all_strings(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    if name in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}
    return None


def _all_strings(items) -> set[str] | None:
    out = {""}
    for op, value in items:
        more = _choices(op, value)
        if more is None or len(out) * len(more) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def _query(items) -> Query:
    parts: list[Query] = []
    run = {""}
    for op, value in items:
        more = _choices(op, value)
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a in run for b in more}
            continue
        parts.append(_needs(run))
        run = more if more is not None and len(more) <= MOST_STRINGS else {""}
        if more is None:
            name = str(op)
            if name == "SUBPATTERN":
                parts.append(_query(value[-1]))
            elif name == "BRANCH":
                options = tuple(_query(x) for x in value[1])
                parts.append(ALWAYS if ALWAYS in options else Query("any", options))
            elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[0] > 0:
                parts.append(_query(value[2]))
    parts.append(_needs(run))
    parts = [p for p in dict.fromkeys(parts) if p != ALWAYS]
    return parts[0] if len(parts) == 1 else Query("all", tuple(parts))


def trigram_query(pattern: re.Pattern[str]) -> Query:
    """What every text that the expression matches must contain; ``ALWAYS`` if it has no such trigrams."""
    return _query(parser.parse(pattern.pattern, pattern.flags & ~re.UNICODE if pattern.flags & re.ASCII else pattern.flags))


class TrigramIndex:
    """Postings of chosen trigrams over the texts of a chunk."""

    def __init__(self, trigrams: set[str]):
        self.names = sorted(trigrams)
        self.number = np.zeros(1 << 24, np.uint8 if len(self.names) < 255 else np.uint16)
        for k, t in enumerate(self.names):
            a, b, c = t.encode()
            self.number[a << 16 | b << 8 | c] = k + 1

    def postings(self, chunk: TextChunk) -> dict[str, np.ndarray]:
        """For each trigram, the texts that hold it, in order."""
        data = lower_case(chunk.data).astype(np.int32)
        found = self.number[data[:-2] << 16 | data[1:-1] << 8 | data[2:]] if len(data) > 2 else np.zeros(0, np.uint8)
        at = np.flatnonzero(found)
        doc = chunk.docs_of(at)
        inside = at + 3 <= chunk.bounds[doc + 1]
        both = np.unique(found[at][inside].astype(np.int64) * len(chunk) + doc[inside])
        number, doc = np.divmod(both, len(chunk))
        cuts = np.searchsorted(number, np.arange(1, len(self.names) + 2))
        return {t: doc[a:b] for t, a, b in zip(self.names, cuts[:-1], cuts[1:])}


def matching(query: Query, postings: dict[str, np.ndarray], n_docs: int) -> np.ndarray:
    """The texts that satisfy the query."""
    parts = [postings[p] if isinstance(p, str) else matching(p, postings, n_docs) for p in query.parts]
    if query.how == "any":
        return np.unique(np.concatenate([np.zeros(0, np.int64), *parts]))
    out = np.arange(n_docs)
    for part in sorted(parts, key=len):
        out = np.intersect1d(out, part, assume_unique=True)
    return out
