"""Licences of files: passages matched to licence texts by TF-IDF, and inherited from parent folders.

Every template, a declaration or a whole licence, is compared with every passage of its length,
wherever lines end. Tags that name a licence by its SPDX identifier are read as they are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.corpus import python_session, stored
from feedwright.llm.textarrays import text_chunks

_GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation; either version {2} of the License, or (at your option) any later version"
)
# Sentences by which each licence is declared, under its SPDX identifier.
DECLARATIONS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("GPL-2.0", _GNU.format("program", "General Public License", "2")),
    ("GPL-3.0", _GNU.format("program", "General Public License", "3")),
    ("LGPL-2.0", _GNU.format("library", "Library General Public License", "2")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero General Public License", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)
LEAST_SIMILARITY = 0.7
# Texts without any of these declare nothing.
MARKS = re.compile(r"licen[cs]e|permission|redistribution|public\W+domain", re.IGNORECASE)
# Files whose licence holds for their folder and everything below it.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"

_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)", re.IGNORECASE)
_WORD = re.compile(r"[a-z0-9]+(?:[.+-][a-z0-9]+)*")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def templates() -> list[tuple[str, list[str]]]:
    """The declarations and the whole licence texts, as words."""
    files = sorted((f for f in resources.files("feedwright.llm").joinpath("license_texts").iterdir()), key=lambda f: f.name)
    whole = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]
    return [(name, words_of(text)) for name, text in (*DECLARATIONS, *whole)]


def word_weights(files: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Inverse document frequency of the words among texts that may declare a licence; '' for any other word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                for text in filter(MARKS.search, chunk.texts()):
                    counts.update(["", *vocabulary.intersection(words_of(text))])
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    found = files.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    counts = dict(found.groupBy("word").agg(F.sum("n")).collect())  # a row per template word at most
    total = counts.pop("", 0)
    return {w: 1 + math.log((1 + total) / (1 + counts.get(w, 0))) for w in ["", *vocabulary]}


class LicenseMatcher:
    """Finds the template that is most like a passage of a text."""

    def __init__(self, known: list[tuple[str, list[str]]], weights: dict[str, float]):
        self.weights = weights
        self.known = []
        for name, words in known:
            square = {w: n * weights[w] ** 2 for w, n in Counter(words).items()}
            self.known.append((name, len(words), square, math.sqrt(sum(x * x / weights[w] ** 2 for w, x in square.items()))))

    def best(self, text: str) -> tuple[float, str] | None:
        """The greatest cosine of a passage with a template of its length, and the template's licence."""
        tags = [(1.0, re.sub(r"(-only|-or-later|\+)(?= |$)", "", " ".join(tag.split()))) for tag in _TAG.findall(text)]
        if tags:
            return max(tags)
        words = words_of(text)
        number = {w: k for k, w in enumerate(dict.fromkeys(words))}
        ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        squares = np.array([self.weights.get(w, self.weights[""]) ** 2 for w in number])
        lengths = np.concatenate([[0], np.cumsum(squares[ids])])
        found = []
        for name, size, square, norm in self.known:
            size = min(size, len(words))
            products = np.concatenate([[0], np.cumsum(np.array([square.get(w, 0.0) for w in number])[ids])])
            product = products[size:] - products[: len(products) - size]
            # Repeated words only make a passage's vector longer than this.
            least = np.sqrt(lengths[size:] - lengths[: len(lengths) - size])
            if (product >= LEAST_SIMILARITY * norm * least * (1 - 1e-9)).any():
                cosine = float((product / (norm * passage_norms(ids, squares, size))).max())
                found.append((min(1.0, round(cosine, 9)), name))
        return max((f for f in found if f[0] >= LEAST_SIMILARITY), default=None)


def passage_norms(ids: np.ndarray, squares: np.ndarray, size: int) -> np.ndarray:
    """Length of the weighted word vector of every passage of ``size`` words."""
    counts, total, out = [0] * len(squares), 0.0, []
    words, square = ids.tolist(), squares.tolist()
    for k, w in enumerate(words):
        total += (2 * counts[w] + 1) * square[w]
        counts[w] += 1
        if k >= size:
            gone = words[k - size]
            counts[gone] -= 1
            total -= (2 * counts[gone] + 1) * square[gone]
        if k >= size - 1:
            out.append(total)
    return np.sqrt(out)


def own_licenses(files: DataFrame) -> DataFrame:
    """doc_id, path, and the similarity and license that the text itself declares, or nulls."""
    python_session(files.sparkSession)
    known = templates()
    matcher = LicenseMatcher(known, word_weights(files, {w for _, words in known for w in words}))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(2)):
                best = [(MARKS.search(text) and matcher.best(text)) or (None, None) for text in chunk.texts()]
                ids, paths = (batch.column(k).slice(chunk.rows.start, len(chunk)) for k in (0, 1))
                similarity, name = pa.array([b[0] for b in best], pa.float64()), pa.array([b[1] for b in best], pa.string())
                yield pa.RecordBatch.from_arrays([ids, paths, similarity, name], ["doc_id", "path", "similarity", "license"])

    columns = [F.col("doc_id").cast("long"), F.col("path").cast("string"), F.col("text").cast("string")]
    return files.select(*columns).mapInArrow(find, "doc_id long, path string, similarity double, license string")


def file_licenses(files: DataFrame) -> DataFrame:
    """The licence of every file: doc_id, path, license, similarity and source.

    ``files`` has doc_id, path (folders separated by ``/``) and text. A file's own declaration
    counts first (source ``header``); without one it has the licence of the nearest folder above
    it that holds a licence file (source: that folder). Others have nulls. Of several
    declarations the most similar one counts, then the greater identifier. A null path inherits
    nothing; repeated rows are all returned.
    """
    rows = own_licenses(files)
    folder = F.when(F.instr("path", "/") > 0, F.regexp_replace("path", "/[^/]*$", "")).otherwise(F.when(F.col("path").isNotNull(), ""))
    rows = stored(rows.withColumn("folder", folder), "own-licenses")
    named = rows.where("license IS NOT NULL").where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE))
    best = F.max(F.struct("similarity", "license")).alias("best")
    roots = named.groupBy(F.col("folder").alias("root")).agg(best)
    # Each distinct folder looks up its ancestors once, however many files it holds.
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = rows.select("folder").dropna().distinct().select("folder", F.explode(ancestors).alias("root"))
    nearest = F.max(F.struct(F.length("root").alias("depth"), "root", "best")).alias("nearest")
    inherited = stored(above.join(roots, "root").groupBy("folder").agg(nearest), "folder-licenses")
    both = rows.join(inherited, "folder", "left")
    return both.select(
        "doc_id",
        "path",
        F.coalesce("license", "nearest.best.license").alias("license"),
        F.coalesce("similarity", "nearest.best.similarity").alias("similarity"),
        F.when(F.col("license").isNotNull(), F.lit("header")).otherwise(F.col("nearest.root")).alias("source"),
    )
