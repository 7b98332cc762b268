"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from feedwright.llm.periodicity import find_runs, periodic_runs, run_summary

WORD = re.compile("[^\x20\x09-\x0d]+")


def every_run(items, least=12):
    """(start, length, smallest period) of all runs, by trying all periods."""
    n, found = len(items), {}
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and items[j] == items[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, 2 * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_random_sequences():
    rng = random.Random(3)
    for _ in range(1500):
        n, letters = rng.randint(0, 70), rng.choice([1, 2, 2, 3, 5])
        items = [rng.randint(1, letters) for _ in range(n)]
        if n > 5 and rng.random() < 0.5:
            start, period = rng.randrange(n), rng.randint(1, 12)
            items = [items[i if i < start else min(n - 1, start + (i - start) % period)] for i in range(n)]
        runs = find_runs(np.array(items, np.uint64))
        found = zip(runs.start.tolist(), (runs.end - runs.start).tolist(), runs.period.tolist())
        assert sorted(found) == every_run(items), items


def test_runs_of_texts(spark, documents):
    texts = [
        None,
        "",
        " \t\n",
        "one word",
        "a b c " * 9 + "d",
        "x  " * 40,
        "Ünïcode “quoted” space " * 12,
        "Start " + "go on and " * 7 + "stop. " + "again and again " * 8,
        "the same text " * 5,
        "the same text " * 5,
        " ".join(str(k) for k in range(30_000)) + " over and over" * 20_000,
    ]
    rows = {r.doc_id: r for r in periodic_runs(documents(texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts[:-1]):
        words = WORD.findall(text or "")
        runs = every_run(words)
        assert sorted(map(tuple, rows[k].runs)) == runs and rows[k].n_words == len(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert rows[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert list(map(tuple, rows[len(texts) - 1].runs)) == [(30_000, 60_000, 3)]
    assert periodic_runs(documents([])).count() == 0


def test_summary_names_the_longest_run(spark, documents):
    rows = run_summary(documents([None, "a b c " * 9 + "d " * 27 + "e", "no loop"])).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[0])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert tuple(rows[1])[1:6] == (2, 0, 27, 3, 9000)
    assert rows[1].runs_sha256 == digest("0,27,3\n27,27,1\n") and rows[1].collapsed_sha256 == digest("a b c d e")
    assert rows[2].n_runs == 0 and rows[2].collapsed_sha256 == digest("no loop")
