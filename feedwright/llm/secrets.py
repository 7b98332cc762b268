"""Keys, tokens and passwords in texts, found by rules that run only where their trigrams occur."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedwright.llm.corpus import read_documents
from feedwright.llm.spans import Span, apart_from, scan, summary
from feedwright.llm.textarrays import TextChunk
from feedwright.llm.trigrams import TrigramIndex, matching, trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A pattern, and the least length of a match or of one of its groups."""

    kind: str
    pattern: re.Pattern[str]
    least: int = 0
    group: int = 0


GENERAL_RULES = (
    SecretRule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        least=6,
        group=2,
    ),
    SecretRule("access", re.compile("AKIA[A-Z0-9]+"), least=20),
    SecretRule("hex", re.compile("[0-9a-f]{24,}")),
)
# Tokens of single services and formats; they count where no general rule has matched.
SPECIAL_RULES = (
    SecretRule("private_key", re.compile("-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----")),
    SecretRule("github", re.compile("gh[opsur]_[A-Za-z0-9]{36,}")),
    SecretRule("slack", re.compile("xox[abprs]-[A-Za-z0-9-]{10,}")),
    SecretRule("google", re.compile("AIza[A-Za-z0-9_-]{35}")),
    SecretRule("stripe", re.compile("sk_live_[A-Za-z0-9]{16,}")),
    SecretRule("web_token", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
    SecretRule("url_password", re.compile(r"://[A-Za-z0-9._-]{1,64}:[^\s:/@]{1,64}@")),
)


class SecretScanner:
    """Applies rules to chunks of texts through a trigram index of each chunk."""

    def __init__(self, general: tuple[SecretRule, ...] = GENERAL_RULES, special: tuple[SecretRule, ...] = SPECIAL_RULES):
        self.rules = [(rule, trigram_query(rule.pattern), k >= len(general)) for k, rule in enumerate((*general, *special))]
        self.index = TrigramIndex(set().union(*(query.trigrams() for _, query, _ in self.rules)))

    def find(self, chunk: TextChunk) -> list[list[Span]]:
        """Spans of each text. Rules without trigrams run on every text."""
        texts, postings = chunk.texts(), self.index.postings(chunk)
        found: list[list[Span]] = [[] for _ in texts]
        for rule, query, special in self.rules:
            for k in matching(query, postings, len(texts)).tolist():
                apart = apart_from(found[k]) if special else None  # matches of one rule never overlap each other
                for m in rule.pattern.finditer(texts[k]):
                    span = Span(m.start(), m.end(), rule.kind)
                    if len(m[rule.group]) >= rule.least and (apart is None or apart(span)):
                        found[k].append(span)
        return found


_SCANNER: list[SecretScanner] = []


def _find(chunk: TextChunk) -> list[list[Span]]:
    if not _SCANNER:
        _SCANNER.append(SecretScanner())
    return _SCANNER[0].find(chunk)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text: doc_id and spans (kind, start, end, score 1).

    One row per row of ``docs``; a null or empty text has no spans.
    """
    return scan(docs, _find, tuple(rule.kind for rule in GENERAL_RULES + SPECIAL_RULES))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    return summary(find_secrets(read_documents(spark, data_dir)), tuple(rule.kind for rule in GENERAL_RULES))
