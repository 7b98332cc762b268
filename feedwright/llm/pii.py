"""Personal data: patterns propose spans, checksums confirm them, and words nearby adjust the score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedwright.llm.corpus import read_documents
from feedwright.llm.spans import Span, apart_from, scan, summary
from feedwright.llm.textarrays import TextChunk

# Kinds whose pattern and check alone decide.
CERTAIN_KINDS = ("email", "ip", "card", "phone")
# Kinds that also need a good score.
SCORED_KINDS = ("iban", "ssn", "local_phone")
KINDS = CERTAIN_KINDS + SCORED_KINDS

LEAST_SCORE = 0.6
# Code points before and after a span in which context words count.
CONTEXT = 40
CONTEXT_WEIGHT = 0.4

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")
# A run of digits is tried from its first digit only: a later start could not match either.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits_of(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def luhn(digits: str) -> bool:
    """The check digit of card numbers: every second digit from the right doubled, digit sums added."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """The check digits of international bank account numbers."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def social_security(text: str) -> bool:
    """Area, group and serial numbers that are in use."""
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their ``@`` so that long runs of letters cost nothing."""
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < m.start():
            yield Span(start, m.end(), "email")
            free = m.end()


def small_number(text: str) -> bool:
    text = text.lstrip("0")
    return len(text) <= 3 and int(text or 0) <= 255


@dataclass(frozen=True)
class ScoredRule:
    """A pattern whose spans count if the check passes and the score suffices."""

    kind: str
    pattern: re.Pattern[str]
    check: Callable[[str], bool]
    score: float
    words: re.Pattern[str]


SCORED_RULES = (
    ScoredRule(
        "iban",
        re.compile(r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Z0-9])"),
        mod_97,
        0.8,
        re.compile("iban|account|konto|cuenta|compte|bank"),
    ),
    ScoredRule(
        "ssn",
        re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
        social_security,
        0.4,
        re.compile("ssn|social security|tax id"),
    ),
    ScoredRule(
        "local_phone",
        re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9-])"),
        lambda text: len(digits_of(text)) == 10,
        0.3,
        re.compile("phone|mobile|call|tel[.:]|fax|telefon|téléphone|teléfono"),
    ),
)


def personal_data(text: str) -> list[Span]:
    """All spans of personal data in a text; kinds that need a score never overlap the others."""
    found = list(emails(text)) if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [Span(m.start(), m.end(), "ip") for m in _IP.finditer(text) if all(map(small_number, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            found.append(Span(m.start(), m.end(), "card"))
    found += [Span(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    for rule in SCORED_RULES:
        apart = apart_from(found)  # matches of one rule never overlap each other
        for m in rule.pattern.finditer(text):
            if rule.check(m[0]):
                near = text[max(0, m.start() - CONTEXT) : m.start()] + " " + text[m.end() : m.end() + CONTEXT]
                score = min(1.0, rule.score + CONTEXT_WEIGHT * bool(rule.words.search(near.lower())))
                span = Span(m.start(), m.end(), rule.kind, score)
                if score >= LEAST_SCORE and apart(span):
                    found.append(span)
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text: doc_id and spans (kind, start, end, score).

    One row per row of ``docs``; a null or empty text has no spans.
    """

    def find(chunk: TextChunk) -> list[list[Span]]:
        return [personal_data(text) for text in chunk.texts()]

    return scan(docs, find, KINDS)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return summary(find_personal_data(read_documents(spark, data_dir)), CERTAIN_KINDS)
