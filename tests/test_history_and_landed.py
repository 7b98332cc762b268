"""Snapshot history, payment ledger, unified sales and landed files against rows written by hand.

All orders, payments and file texts are made up for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedwright.functions.csv import csv_cells, csv_records
from feedwright.plans import landed, orders, snapshots
from feedwright.sinks.store import TableStore

ORDERS = "order_id string, order_date string, venue string, total string, customer_id string, meal_plan_id string, source_file string"


def _write(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _orders(spark, *rows):
    """Rows of (order id, total, campus, day of October)."""
    full = [(i, None, None, total, None, None, f"retail_orders_{campus}_2026_10_{day:02d}.csv") for i, total, campus, day in rows]
    return spark.createDataFrame(full, ORDERS)


def test_changes_between_successive_snapshots(spark):
    orders = _orders(
        spark,
        ("a", "$1.00", "C1", 5), ("b", "2", "C1", 5), ("c", "x", "C1", 5),
        ("a", "1", "C1", 7), ("a", "0.50", "C1", 7), ("c", "3", "C1", 7), ("d", None, "C1", 7),
        ("a", "1", "C1", 9), ("b", "2", "C1", 9), ("c", "3", "C1", 9), ("d", "", "C1", 9),
        ("z", "1", "C2", 9),
    )
    got = sorted(tuple(r) for r in snapshots.snapshot_changes(orders).collect())
    two, three = Decimal("2.00"), Decimal("3.00")
    assert got == [
        ("C1", date(2026, 10, 7), "b", "REMOVED", two, None),
        ("C1", date(2026, 10, 7), "c", "RESTATED", None, three),
        ("C1", date(2026, 10, 7), "d", "ADDED", None, None),
        ("C1", date(2026, 10, 9), "b", "ADDED", None, two),
    ]


def test_days_are_applied_in_order_and_again(spark, scratch_dir):
    rows = _orders(spark, ("a", "1", "C1", 5), ("a", "1", "C1", 5), ("b", "2", "C1", 5), ("a", "9", "C1", 6), ("c", "3", "C2", 6))
    undated = rows.where("order_id = 'b'").withColumn("source_file", F.lit("retail_orders_C1.csv"))
    _write(rows.unionByName(undated), scratch_dir, "retail_orders")
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    for _ in range(2):
        got = snapshots.upsert_orders_incremental(spark, scratch_dir, store).collect()
        assert sorted((tuple(r) for r in got), key=lambda r: r[4]) == [
            (None, 1, 1, 0, 1),
            (date(2026, 10, 5), 1, 1, 1, 2),
            (date(2026, 10, 6), 2, 1, 1, 3),
        ]
        assert sorted((r.order_id, r.total) for r in store.read("orders_current").collect()) == [("a", "9"), ("b", "2"), ("c", "3")]


def test_new_rows_are_folded_once_and_dated_by_their_file(spark, scratch_dir):
    class Watched(TableStore):
        def upsert(self, batch, name, merge):
            plan = batch._jdf.queryExecution().optimizedPlan().toString()
            assert "Aggregate" not in plan and "substring_index" not in plan
            return super().upsert(batch, name, merge)

    _write(_orders(spark, ("a", "1", "C1", 5), ("a", "2", "C1", 6), ("b", "3", "C1", 5)), scratch_dir, "retail_orders")
    for k, job in enumerate((orders.upsert_orders, snapshots.upsert_orders_incremental)):
        store = Watched(spark, os.path.join(scratch_dir, f"store-{k}"))
        job(spark, scratch_dir, store)
        assert sorted((r.order_id, r.total) for r in store.read("orders_current").collect()) == [("a", "2"), ("b", "3")]


@pytest.mark.parametrize(
    "text, records",
    [
        ("", []),
        ("h\n", [["h"]]),
        ('h,i\r\n"a\nb",\r\n"",x', [["h", "i"], ["a\nb", None], ["", "x"]]),
        ('h\n"cut off, here', [["h"], ['"cut off', " here"]]),
        ('h\n"' + '""\n' * 50_000 + '",x', [["h"], ['"\n' * 50_000, "x"]]),
    ],
)
def test_records_of_a_text(spark, text, records):
    cells = F.transform(csv_records(F.col("t")), lambda r: csv_cells(r, empty_as_null=True))
    assert spark.createDataFrame([(text,)], "t string").select(cells).first()[0] == records


KIOSK = "transaction_id bigint, total string, source_file string"


@pytest.mark.parametrize(
    "text, counts",
    [
        (json.dumps([{"transaction_id": 1, "total": "2"}, {"transaction_id": 2}]), (2, 3, 1, 0)),
        ("\n [] \n", (0, 3, 3, 0)),
        ("", (0, 3, 3, 0)),
        ('[{"transaction_id": 1, "total": "2"}, {"transac', (None, 3, None, None)),
        ('[{"transaction_id": 1}] [', (None, 3, None, None)),
        ('{"transaction_id": 1}', (None, 3, None, None)),
    ],
)
def test_json_files_are_compared_row_by_row(spark, text, counts):
    name = "kiosk_sales_C1_2026_10_05.json"
    rows = spark.createDataFrame([(1, "2", name), (1, "2", name), (2, None, name), (3, None, "other")], KIOSK)
    files = spark.createDataFrame([(name, text)], "file_name string, content string")
    assert [tuple(r)[2:] for r in landed.compare_feed(files, rows, "kiosk_sales").collect()] == [counts]


def test_report_lines_keep_carriage_returns(spark):
    name = "dining_hall_swipes_H1_2026_10_05.csv"
    lines = spark.createDataFrame([(name, 1, "a\r"), (name, 2, ""), (name, 3, "b")], "source_file string, line_no int, line string")
    files = spark.createDataFrame([(name, "a\r\n\nb\n")], "file_name string, content string")
    assert [tuple(r)[2:] for r in landed.compare_feed(files, lines, "plan_swipes").collect()] == [(3, 3, 0, 0)]
