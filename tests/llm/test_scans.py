"""Whole scans of documents against plain searches. All secrets and personal data here are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

from feedwright.llm import linededup, neardup, pii, quality, secrets
from feedwright.llm.spans import Span, apart_from, summary

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
WORD = re.compile("[^\x20\x09-\x0d]+")
ODD = [None, "", " ", "\n\n", "same text\nhere it is", "same text\nhere it is", "x" * 50_000, "é\u0085ü 　 ﬁ"]


def random_texts(parts, n, seed):
    rng = random.Random(seed)
    return ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(n)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_line_counts_and_kept_text(documents):
    lines = ["A line of some length\n", "a LINE of some length \n", "short\n", "\t\n", "Überlänge von Zeilen", "\n", "überlänge von zeilen\r\n", "exactly 10\n"]
    texts = random_texts(lines, 120, 1)
    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)
    keys = [[lower(line.strip(SPACE)) for line in (text or "").split("\n")] for text in texts]
    holders = defaultdict(set)
    for k, own in enumerate(keys):
        for key in own:
            holders[key].add(k)
    expected = []
    for k, (text, own) in enumerate(zip(texts, keys)):
        kept = [line for line, key in zip((text or "").split("\n"), own) if len(key) < 10 or min(holders[key]) == k]
        expected.append((k, len(own), len(own) - len(kept), sha("\n".join(kept))))
    rows = linededup.line_report(documents(texts)).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in rows) == expected


def test_quality_figures(spark, documents):
    texts = random_texts(["one ", "two ", "one two three ", "\n", "# ", "<b>", "é|* ", "line\n", "  "], 150, 2)
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(len(texts))], "doc_id long, quality int, toxic int")
    docs = documents(texts)
    rows = {r.doc_id: r for r in quality.quality_report(docs, quality.fit(docs, labels)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        filled = [line for line in text.split("\n") if WORD.search(line)]
        n = len(words)
        expected = (n, sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(repeated), n < 50 or 100 * len(repeated) > 50 * n)
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected, text
        assert not (r.kept and r.base_failed)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digest_of(found, kinds):
    spans = sorted((start, kinds.index(kind), kind, end) for kind, start, end in found)
    return sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans))


def test_personal_data_matches_the_patterns(documents):
    parts = ["mail", "a.b@c.de", "@x.y", " ", "192.168.0.1", ".256", "4111 1111 1111 1111", "-", "+49 (30) 1234567", "+1", "7", ", ", "\n", "é"]
    texts = random_texts(parts, 400, 3)
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    rows = {r.doc_id: r for r in summary(pii.find_personal_data(documents(texts)), tuple(rules)).collect()}
    for k, text in enumerate(texts):
        found = [(kind, *m.span()) for kind, (rule, good) in rules.items() for m in re.finditer(rule, text or "") if good(m[0])]
        counts = Counter(kind for kind, *_ in found)
        assert tuple(rows[k])[1:6] == (*(counts[kind] for kind in rules), digest_of(found, list(rules))), text


def test_secrets_match_the_patterns(documents):
    parts = ["password", "API_key", "apikey", " = ", ": ", '"', "hunter2x", "AKIA" + "Z7" * 9, "0af3" * 7, "g", "\n", "token", "é", "secret='"]
    texts = random_texts(parts, 400, 4)
    assign = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {"assign": (assign, lambda m: len(m[2]) >= 6), "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    rows = {r.doc_id: r for r in summary(secrets.find_secrets(documents(texts)), tuple(rules)).collect()}
    for k, text in enumerate(texts):
        found = [(kind, *m.span()) for kind, (rule, good) in rules.items() for m in re.finditer(rule, text or "") if good(m)]
        counts = Counter(kind for kind, *_ in found)
        assert tuple(rows[k])[1:5] == (*(counts[kind] for kind in rules), digest_of(found, list(rules))), text


def test_spans_apart_from_others():
    rng = random.Random(5)
    for _ in range(500):
        spans = [Span(a, a + rng.randrange(1, 9), "x") for a in (rng.randrange(60) for _ in range(rng.randrange(12)))]
        apart = apart_from(spans)
        for start in range(60):
            one = Span(start, start + 4, "x")
            assert apart(one) == all(one.end <= o.start or o.end <= one.start for o in spans)


def test_many_finds_in_one_text_take_time_in_proportion():
    # Invented numbers; ten times as many took a hundred times as long when each was compared with all.
    start = time.perf_counter()
    found = pii.personal_data("call 555-123-4567 now, " * 40_000)
    assert len(found) == 40_000 and time.perf_counter() - start < 20


def test_pages_of_one_template_do_not_meet(documents):
    rng = random.Random(6)
    template = [f"w{k}" for k in range(82)]
    pages = [" ".join([*template, *(f"own{rng.random()}" for _ in range(18))]) for _ in range(300)]
    sets = neardup.sketches(documents(pages), 5)
    members = neardup.bucket_members(sets, 80)
    labels = documents([]).selectExpr("doc_id", "component")
    apart = neardup.differences(neardup.open_members(members, labels), documents(pages), 5, 80)
    assert neardup.remaining_pairs(apart, 80).count() < len(pages)
    assert all(r.kept for r in neardup.near_duplicates(documents(pages), 5).collect())


def test_empty_tables_give_empty_results(documents):
    empty = documents([])
    assert linededup.line_report(empty).count() == 0
    assert pii.find_personal_data(empty).count() == 0
    assert secrets.find_secrets(empty).count() == 0
    assert neardup.near_duplicates(empty).count() == 0
