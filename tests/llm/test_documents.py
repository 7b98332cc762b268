"""Operators on documents against brute force on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from feedwright.llm import decontaminate, licenses, linededup, neardup, pii, quality, secrets
from feedwright.llm.minhash import bands, signatures
from feedwright.llm.textarrays import text_chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = random.Random(5)
# A level's value is at most 1.5 times the count that it stands for.
LEVEL_ERROR = math.log10(1.5) + 1e-9
VOCABULARY = ["".join(RANDOM.choice("abcdefgh") for _ in range(5)) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


def test_shared_lines_stay_in_the_first_document(documents):
    texts = ["A shared line\nown one here", " a SHARED line \nshort\nx", None, "", "short\na shared line\na shared line"]
    docs = documents(texts)
    out = linededup.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {0: texts[0], 1: "short\nx", 2: None, 3: "", 4: "short"}
    assert linededup.drop_repeated_lines(documents([])).count() == 0


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(documents, words):
    base = prose(120).split()
    copies = []
    for k in range(40):
        copy = list(base)
        for _ in range(k % 12):
            copy[RANDOM.randrange(len(copy))] = RANDOM.choice(VOCABULARY)
        copies.append(" ".join(copy))
    texts = [None, "", "one", "ONE", " ", *copies, *[copies[0].upper()] * 3, *(prose(80) for _ in range(30))]
    sets = []
    for text in texts:
        found = WORD.findall((text or "").lower())
        size = min(words, len(found)) or 1
        sets.append({tuple(found[k : k + size]) for k in range(len(found) - size + 1)})
    first = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
    rows = neardup.near_duplicates(documents(texts), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        k: (len(sets[k]), first[k], first[k] == k) for k in range(len(texts))
    }
    kept = neardup.keep_one_of_each(documents(texts), words)
    assert sorted(r.doc_id for r in kept.collect()) == [k for k in range(len(texts)) if first[k] == k]


def test_documents_without_near_duplicates_all_stay(documents):
    assert neardup.near_duplicates(documents([])).count() == 0
    assert neardup.keep_one_of_each(documents([None, "", prose(30), prose(30)])).count() == 4


@pytest.mark.parametrize("percent", [60, 80])
def test_similar_sets_meet_in_their_leading_differences(percent):
    """Of two similar sets, one of them unlike the head, the first shared difference leaves enough for both."""
    random = np.random.default_rng(7)
    head = np.arange(90, dtype=np.uint64)
    counts = random.integers(0, 9, neardup.COUNTERS)
    sets = []
    for _ in range(300):
        kept = head[random.random(90) < random.choice([0.75, 0.85, 0.95, 1])]
        sets.append(np.union1d(kept, random.integers(90, 130, random.integers(0, 30)).astype(np.uint64)))
    found = [neardup.leading_differences(s, head, percent, counts) for s in sets]
    need = [(100 + percent) * n - (100 - percent) * len(s) for s, (_, _, n) in zip(sets, found)]
    similar = 0
    for x, (linked, apart, n) in enumerate(found):
        for m, (_, others, size) in enumerate(found):
            both = len(np.intersect1d(sets[x], sets[m]))
            if not linked and x != m and 100 * both >= percent * (len(sets[x]) + len(sets[m]) - both):
                similar += 1
                places = [min(n - i, size - int(np.flatnonzero(others == s)[0])) for i, s in enumerate(apart) if s in others]
                assert places and 2 * (100 + percent) * max(places) >= need[x] + need[m]
    assert similar > 50


def test_quality_model_separates_held_out_documents(spark, documents):
    good = [prose(80) for _ in range(150)]
    bad = [" ".join(w + RANDOM.choice(["***", "%%%"]) for w in prose(80).split()) for _ in range(50)]
    texts = [None, "", "too short", *good, *bad, "again and " * 60]
    labels = [(k, int(k < 153)) for k in range(3, 203) if k % 2] + [(None, 1), (5, None)]
    docs = documents(texts)
    model = quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"), n_buckets=1 << 12)
    kept = {r.doc_id for r in quality.keep_good(docs, model).collect()}
    assert kept == set(range(3, 153))
    report = {r.doc_id: r for r in quality.quality_report(docs, model).collect()}
    assert {k for k, r in report.items() if r.kept} == kept
    assert report[0].n_words == 0 and report[203].n_repeat_words == 120 and report[203].base_failed
    no_labels = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.keep_good(docs, no_labels).count() == 200


def test_personal_data_is_checked(documents):
    # Invented addresses and numbers; the card and account numbers are the usual test values.
    text = "é mail a.b@c.example, card 4111 1111 1111 1111 not 4111 1111 1111 1112, ip 10.0.0.256, iban GB82 WEST 1234 5698 7654 32"
    rows = {r.doc_id: r.spans for r in pii.find_personal_data(documents([text, None, ""])).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in rows[0]] == [
        ("email", "a.b@c.example"),
        ("card", "4111 1111 1111 1111"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert rows[1] == rows[2] == []


def test_secrets_are_found_through_the_index(documents):
    # Invented credentials.
    texts = ['Api_Key = "abcdef12"', "AKIA" + "A1" * 8, "x " + "0f" * 12, "password: short", None, "ghp_" + "z1" * 20]
    rows = {r.doc_id: [s.kind for s in r.spans] for r in secrets.find_secrets(documents(texts)).collect()}
    assert rows == {0: ["assign"], 1: ["access"], 2: ["hex"], 3: [], 4: [], 5: ["github"]}


def test_edited_benchmark_passages_are_found(spark, documents):
    items = [prose(30) for _ in range(4)]
    edited = items[1].split()
    edited[7], edited[20] = "changed", "words"
    texts = [prose(50) + " " + items[0].upper() + " " + prose(50), prose(9) + " " + " ".join(edited), prose(300), None, items[2]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id int, text string")
    rows = decontaminate.benchmark_leaks(documents(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 0), (1, 1), (4, 2)]
    clean = decontaminate.without_leaks(documents(texts), benchmark).collect()
    assert sorted(r.doc_id for r in clean) == [2, 3]
    assert decontaminate.benchmark_leaks(documents(texts), benchmark.limit(0)).count() == 0


def test_every_copy_above_the_limit_is_found(spark, documents):
    """Copies with every 5th word changed, and with random edits, against an alignment of whole texts."""
    items = [prose(n).split() for n in (20, 30, 30, 41)]
    texts = [" ".join(prose(1) + "x" if k % 5 == 4 else w for k, w in enumerate(item)) for item in items]
    texts += [" ".join(w + " added" if k % 2 else w for k, w in enumerate(items[1]))]
    texts += [" ".join(item) for item in items]  # exact copies make the edited ones' word pairs less rare
    for k in range(80):
        copy = list(items[k % 4])
        for _ in range(RANDOM.randrange(4, 12)):
            at = RANDOM.randrange(len(copy))
            copy[at : at + RANDOM.randrange(2)] = [RANDOM.choice(VOCABULARY)] * RANDOM.randrange(2)
        texts.append(" ".join([prose(RANDOM.randrange(1, 70)), *copy, prose(RANDOM.randrange(1, 70))]))
    number = {w: k for k, w in enumerate({w for t in [*texts, *map(" ".join, items)] for w in t.split()})}
    expected = {}
    for d, text in enumerate(texts):
        for k, item in enumerate(items):
            whole = np.array([[number[w] for w in text.split()]])
            score = decontaminate.align(np.array([number[w] for w in item]), whole)[0] / len(item)
            if score >= decontaminate.LEAST_SIMILARITY:
                expected[d, k] = score
    assert {(k, k) for k in range(4)} | {(4, 1)} <= set(expected) and len(expected) < len(texts)
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id int, text string")
    rows = decontaminate.benchmark_leaks(documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in rows} == pytest.approx(expected)


def test_short_benchmark_items_count_as_a_whole(spark, documents):
    items = ["What is the capital of France?", "Name the three largest cities of northern Italy by population"]
    texts = [
        "This is what is the matter: what is the capital of a firm?",
        'They asked: "What is the capital of France"',
        "the three largest cities of northern Spain",
        "name the three largest cities of southern Italy by population",
    ]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id int, text string")
    rows = decontaminate.benchmark_leaks(documents(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(1, 0), (3, 1)]
    assert sorted(r.doc_id for r in decontaminate.without_leaks(documents(texts), benchmark).collect()) == [0, 2]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [
        (0, "a/LICENSE", "Released under the MIT License."),
        (1, "a/b/c/x.txt", "no declaration"),
        (2, "a/b/LICENSE.txt", "This work is licensed under the GNU General Public License, version 3."),
        (3, "a/b/y.txt", "Licensed under the Apache License, Version 2.0.\ntext"),
        (4, "z.txt", None),
        (5, None, ""),
        (6, "ab/x.txt", "a license of another kind"),
    ]
    rows = licenses.file_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: r.license for r in rows} == {0: "MIT", 1: "GPL-3.0", 2: "GPL-3.0", 3: "Apache-2.0", 4: None, 5: None, 6: None}


def test_usual_headers_and_whole_licences_are_told_apart(spark):
    texts = {name: " ".join(words) for name, words in licenses.templates()}  # the whole text of each comes last
    gnu = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
import os
"""
    names = ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Unlicense", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "Apache-2.0", "MPL-2.0")
    cases = [(name, "Copyright (c) 2020 A. Author\n" + re.sub("((?:[^ ]+ ){9})", r"\1\n", texts[name])) for name in names]
    cases += [("GPL-3.0", gnu.format(3)), ("GPL-2.0", gnu.format(2)), ("ISC", "// SPDX-License-Identifier: ISC\nint x;")]
    cases += [("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"), (None, "You need permission and a driving license to enter.")]
    files = [(k, f"{k}/{'LICENSE' if k < len(names) else 'x.c'}", text) for k, (_, text) in enumerate(cases)]
    files += [(100 + k, f"{k}/src/x.c", "int x;") for k in range(len(names))]
    rows = licenses.file_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    expected = {k: name for k, (name, _) in enumerate(cases)} | {100 + k: name for k, name in enumerate(names)}
    assert {r.doc_id: r.license for r in rows} == expected


def test_sketching_takes_little_memory_besides_the_texts():
    texts = pa.array([prose(500) for _ in range(700)])  # 2 MB, as in one batch
    most = []
    for _ in range(2):  # tables that a worker keeps are made in the first run
        tracemalloc.start()
        for chunk in text_chunks(texts):
            grams, doc = neardup.chunk_shingles(chunk, 5)
            bands(signatures(grams, doc, len(chunk), 160), 32)
        most.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert most[1] < 24_000_000
