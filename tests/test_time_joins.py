"""Joins on time and one-to-one assignment against plain searches over small tables."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from feedwright.operators.assignment import assign_once
from feedwright.operators.following import next_rows


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_next_rows_also_from_later_partitions(spark, partitions):
    rng = random.Random(partitions)
    key = lambda: rng.choice(["guest"] * 6 + ["a", "b", None])
    left = [(f"l{k}", key(), rng.choice([None, *range(300)])) for k in range(400)]
    right = [(f"r{k:03}", key(), rng.choice([None, *range(0, 300, 9)])) for k in range(60)]
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        a = spark.createDataFrame(left, "id string, customer string, at int")
        b = spark.createDataFrame(right, "other string, customer string, at int")
        found = {r.id: r.next and r.next.other for r in next_rows(a, b, "customer", "at", "other").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {}
    for name, customer, at in left:
        later = [(t, other) for other, c, t in right if None not in (customer, at, t) and c == customer and t > at]
        expected[name] = min(later)[1] if later else None
    assert found == expected


def by_ranking(left, right, most_days):
    """Walk down all pairs and keep those whose rows are both free."""
    pairs = sorted(
        (abs((a[1] - b[1]).days), a[0], b[0]) for a in left for b in right if a[1] and b[1] and a[2] == b[2] is not None and abs((a[1] - b[1]).days) <= most_days
    )
    kept, used = [], set()
    for apart, a, b in pairs:
        if a not in used and b not in used:
            kept.append((a, b, apart))
            used |= {a, b}
    return sorted(kept)


@pytest.mark.parametrize("seed", range(4))
def test_assignment_equals_a_walk_down_the_ranking(spark, seed):
    rng = random.Random(seed)
    day = lambda: rng.choice([None] + [date(2026, 10, 5) + timedelta(d) for d in (0, 1, 1, 2, 3, 5, 9, 10, 12, 20)])
    cents = lambda: rng.choice([None, 500, 500, 500, 725])
    left = [(f"p{rng.random()}", day(), cents()) for _ in range(90)]
    right = [(f"o{rng.random()}", day(), cents()) for _ in range(60)]
    schema = "id string, day date, cents int"
    found = assign_once(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["cents"], 3)
    assert sorted(map(tuple, found.collect())) == by_ranking(left, right, 3)
