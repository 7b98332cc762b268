"""Distributed operators against brute-force answers on small made-up inputs, hot keys included."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from feedwright.operators import components, ranking


def test_global_row_numbers_match_a_sort_even_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = [(f"o{i % 50}", float(rng.choice([1, 2, 3, 5, 8]))) for i in range(3000)]
    # A third of all rows share one (amount, id) pair.
    rows += [("hot", 4.0)] * 1500
    df = spark.createDataFrame(rows, "order_id string, amount double").repartition(7)
    ranked = ranking.global_row_numbers(df, [F.col("amount").desc(), F.col("order_id").asc()], "rank").collect()
    got = sorted((r["rank"], r["amount"], r["order_id"]) for r in ranked)
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2]) for g in got] == [(w[1], w[0]) for w in want]


def test_exact_quantiles_match_order_statistics(spark):
    rng = random.Random(3)
    values = [rng.randint(-50, 500) for _ in range(2001)] + [100] * 700
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long")
    qs = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
    got = ranking.exact_quantiles(df, "v", qs).collect()[0].asDict()
    s = sorted(values)
    for name, q in qs.items():
        assert got[name] == s[math.ceil(q * len(s)) - 1]


def test_exact_quantiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "v long")
    assert ranking.exact_quantiles(df, "v", {"q": 0.5}).collect()[0]["q"] is None


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in list(parent):
        comps.setdefault(find(v), []).append(v)
    return {v: (min(members), len(members)) for members in comps.values() for v in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"c{rng.randint(0, 300):03d}", f"c{rng.randint(0, 300):03d}") for _ in range(250)]
    # A long chain and a hub that touches many ids.
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(120)]
    edges += [("hub", f"h{i:03d}") for i in range(200)]
    edges += [("solo", "solo")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.vertex: (r.component, r.component_size) for r in components.connected_components(df, "a", "b").collect()}
    assert got == _union_find(edges)


def test_components_under_one_hot_label(spark):
    # Nearly all vertices end up under one label, next to more small components than can be hot.
    edges = [(f"b{i:05d}", f"b{i // 2:05d}") for i in range(1, 4000)] + [(f"x{i}", f"y{i}") for i in range(1500)]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.vertex: (r.component, r.component_size) for r in components.connected_components(df, "a", "b").collect()}
    assert got == _union_find(edges)
