"""Physical-plan properties that matter at scale: no Python in the hot path, pruned scans
and no global window over raw rows."""

from __future__ import annotations

import pytest

from feedwright.plans.orders import checked_orders
from feedwright.sources.feeds import latest_snapshots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ORDER_SCHEMA = "order_id string, order_date string, venue string, total string, customer_id string, meal_plan_id string, source_file string"


def test_current_orders_are_picked_without_shuffling_all_orders(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    # No table counts as small, as with orders of many gigabytes.
    spark.conf.set(key, "-1")
    try:
        plan = _plan(latest_snapshots(spark.createDataFrame([], ORDER_SCHEMA)))
    finally:
        spark.conf.set(key, old)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_orders_are_checked_in_one_pass(spark):
    day, file = "2026-10-05", "retail_orders_C000001_2026_10_06.csv"
    ids = ["a", "a", "b", None, None]
    checked = checked_orders(spark.createDataFrame([(i, day, "Deli", "1.00", None, None, file) for i in ids], ORDER_SCHEMA))
    assert "Join" not in _plan(checked)
    found = sorted((r.order_id or "", r.reasons) for r in checked.collect())
    assert found == [("", []), ("", []), ("a", ["repeated_order_id"]), ("a", ["repeated_order_id"]), ("b", [])]
