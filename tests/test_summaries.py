"""Sketch-based jobs within their error bounds, and jobs without a reference statement against plain searches."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from feedwright.functions import files
from feedwright.plans import customers, venues
from feedwright.sources.feeds import staged_orders


def _thursday(day):
    return day and day - timedelta((day.weekday() - 3) % 7)


def test_reach_counts_every_subtotal(spark, odd_dir):
    campus = files.campus_code("source_file", "retail_orders")
    found, counts = defaultdict(set), defaultdict(int)
    orders = staged_orders(spark, odd_dir)
    kinds = spark.read.parquet(os.path.join(odd_dir, "locations.parquet")).select("location_id", "subcategory")
    located = customers.venue_matches(orders, spark.read.parquet(os.path.join(odd_dir, "locations.parquet"))).join(kinds, "location_id", "left")
    for r in orders.join(located.select("venue", "subcategory"), "venue", "left").select(campus.alias("c"), "subcategory", "order_date", "customer_id").collect():
        own = (r.c, r.subcategory, _thursday(r.order_date))
        for total in range(8):
            flags = tuple(bool(total >> k & 1) for k in range(3))
            key = tuple(None if f else v for f, v in zip(flags, own)) + flags
            counts[key] += 1
            found[key] |= {r.customer_id} - {None}
    rows = customers.customer_reach(spark, odd_dir).collect()
    assert {tuple(r)[:6]: r.order_rows for r in rows} == counts and len(rows) == len(counts)
    assert all(abs(r.customers - len(found[tuple(r)[:6]])) <= max(1, 0.05 * len(found[tuple(r)[:6]])) for r in rows)


def test_near_keys_are_those_of_all_pairs(spark):
    rng = random.Random(7)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.choice([0, 1, 3, 8, 11, 14, 15, 25])))
    left = {word() for _ in range(120)}
    right = {word() for _ in range(60)}
    for key in rng.sample(sorted(left), 60):
        letters = list(key)
        for _ in range(rng.randrange(6)):
            letters.insert(rng.randrange(len(letters) + 1), rng.choice("abz")) if rng.random() < 0.5 or not letters else letters.pop(rng.randrange(len(letters)))
        right.add("".join(letters))
    frame = lambda keys: spark.createDataFrame([(k,) for k in sorted(keys)], "key string")
    found = {(r.key, r.near): r.distance for r in venues.near_keys(frame(left), frame(right)).collect()}
    assert found == {(a, b): d for a in left for b in right if (d := edits(a, b)) <= 3}


def test_keys_too_long_or_short_to_be_near_are_left_out(spark):
    frame = lambda *lengths: spark.createDataFrame([("x" * n,) for n in lengths], "key string")
    kept = venues.long_and_short_enough(frame(6, 7, 15, 23, 24, 500), frame(10, 20))
    assert sorted(len(r.key) for r in kept.collect()) == [7, 15, 23]
