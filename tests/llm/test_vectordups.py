"""Near duplicates among vectors against the cosines of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedwright.llm.vectordups import similar_vectors


def by_all_pairs(rows, cosine):
    """n_links and component of every row, from all pairs."""
    n = len(rows)
    units = []
    for _, vector, label in rows:
        good = label is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)
        units.append(np.array(vector) / np.linalg.norm(vector) if good else None)
    links = [[] for _ in rows]
    for a in range(n):
        for b in range(a):
            if units[a] is None or units[b] is None or rows[a][2] != rows[b][2] or len(units[a]) != len(units[b]):
                continue
            if units[a] @ units[b] >= cosine:
                links[a].append(b)
                links[b].append(a)
    low = [row[0] for row in rows]
    for _ in rows:
        low = [min([low[a], *(low[b] for b in links[a])]) for a in range(n)]
    return sorted((row[0], len(x), first, first == row[0]) for row, x, first in zip(rows, links, low))


@pytest.mark.parametrize("block", [2048, 16])
def test_links_match_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((60, 32))
    group = vectors[0] + 0.2 * rng.standard_normal((70, 32))  # pairs around a cosine of 0.96
    chain = [math.cos(0.3 * k) * vectors[1] / np.linalg.norm(vectors[1]) + math.sin(0.3 * k) * np.eye(32)[0] for k in range(6)]
    found = [*vectors, *group, *chain, *[vectors[2]] * 40, 3 * vectors[2]]
    rows = [(k, [float(x) for x in v], k % 7 % 2) for k, v in enumerate(found)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [math.nan] * 32, [math.inf] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0], [3.0], [5.0], [-5.0]]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)]
    rows += [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    out = similar_vectors(table, block=block).collect()
    assert sorted(map(tuple, out)) == by_all_pairs(rows, 0.93)
    assert similar_vectors(table.limit(0)).count() == 0
