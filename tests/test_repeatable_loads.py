"""CSV cells of any number, reloads that replace exactly their days, and streams whose rows move."""

from __future__ import annotations

import os
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedwright.functions.csv import csv_cells
from feedwright.operators import integrity
from feedwright.plans import kiosk, orders
from feedwright.sinks.store import TableStore
from feedwright.streaming.kiosk import apply_hourly_batch, hourly_windows
from feedwright.streaming.payments import EVENT_SCHEMA, apply_status_batch, current_status

KIOSK = "transaction_id bigint, timestamp string, kiosk_id string, venue_name string, total string, payment_method string, customer_id string, source_file string"


@pytest.mark.parametrize(
    "line, cells",
    [
        ("a,b", ["a", "b"]),
        ("", [""]),
        (",,", ["", "", ""]),
        ('"The ""Big"" Plan",2', ['The "Big" Plan', "2"]),
        ('"ends with \\",x', ["ends with \\", "x"]),
        ('"a,b",""', ["a,b", ""]),
        (",".join(map(str, range(100))), [str(k) for k in range(100)]),
        ('"' + '""' * 100_000 + '",x', ['"' * 100_000, "x"]),
        ("y" * 200_000 + ',"z"', ["y" * 200_000, "z"]),
    ],
)
def test_cells_of_a_line(spark, line, cells):
    assert spark.createDataFrame([(line,)], "line string").select(csv_cells(F.col("line"))).first()[0] == cells


def _reports(spark, folder, files):
    rows = [(name, n + 1, line) for name, lines in files.items() for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "source_file string, line_no int, line string").write.mode("overwrite").parquet(
        os.path.join(folder, "swipe_report_lines.parquet")
    )
    listing = [(name, "plan_swipes") for name in (*files, "empty_2026_10_05.csv")]
    spark.createDataFrame(listing, "file_name string, feed string").write.mode("overwrite").parquet(
        os.path.join(folder, "landing_files.parquet")
    )


def test_a_range_that_runs_backwards_is_refused(spark):
    days = spark.createDataFrame([(date(2026, 10, 5),)], "d date")
    with pytest.raises(Exception, match="is after end"):
        integrity.date_gaps(days, "d", start=date(2026, 11, 1)).collect()


@pytest.mark.parametrize("job, count", [(kiosk.dedupe_kiosk_transactions, "copies")])
def test_a_second_run_counts_nothing_twice(spark, small_dir, scratch_dir, job, count):
    store = TableStore(spark, scratch_dir)
    totals = [job(spark, small_dir, store).agg(F.count("*"), F.sum(count)).first() for _ in range(2)]
    assert totals[0] == totals[1]


def _kiosk_rows(spark, *rows):
    return spark.createDataFrame([(i, at, k, None, total, None, None, "f") for i, at, k, total in rows], KIOSK)


def _hours(store):
    rows = hourly_windows(store).collect()
    return sorted((r.kiosk_id, r.hour_start.day, r.transactions, r.revenue) for r in rows)


def test_an_earlier_copy_moves_its_transaction(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    apply_hourly_batch(store, _kiosk_rows(spark, (1, "2026-10-06T10:00:00Z", "K1", "2.00")), 0)
    # A copy with an unreadable time still counts for the amount.
    later = _kiosk_rows(spark, (1, "2026-10-05T10:00:00Z", None, "1.00"), (1, "", "K2", "3.00"))
    for _ in range(2):  # run again as after a crash
        apply_hourly_batch(store, later, 1)
        assert _hours(store) == [("K1", 5, 1, Decimal("3.00"))]


def test_hours_equal_a_single_batch_however_rows_arrive(spark, scratch_dir):
    rng = random.Random(5)
    times = ["2026-10-05T10:00:00Z", "2026-10-05T10:59:00Z", "2026-10-05T11:00:00Z", "2026-10-06T10:00:00Z", "no time"]
    rows = [(rng.randrange(12), rng.choice(times), rng.choice(["K1", " K1", "K2", None]), rng.choice(["1.00", "2.50", "-1", "?", None])) for _ in range(60)]
    whole, parts = TableStore(spark, f"{scratch_dir}/whole"), TableStore(spark, f"{scratch_dir}/parts")
    apply_hourly_batch(whole, _kiosk_rows(spark, *rows), 0)
    for n in range(4):
        apply_hourly_batch(parts, _kiosk_rows(spark, *rows[15 * n:15 * n + 15]), n)
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, hourly_windows(parts).collect()), key=key) == sorted(map(tuple, hourly_windows(whole).collect()), key=key)


def test_a_batch_writes_only_the_hours_that_it_changes(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    first = [(n, f"2026-10-05T{n:02}:00:00Z", "K1", "2.00") for n in range(5)]
    apply_hourly_batch(store, _kiosk_rows(spark, *first), 0)
    apply_hourly_batch(store, _kiosk_rows(spark, first[0], (9, "2026-10-05T03:30:00Z", "K1", None)), 1)
    written = store.read("kiosk_hourly").where("batch_id = 1").collect()
    assert [(r.hour_start.hour, r.transactions, r.priced, r.revenue) for r in written] == [(3, 1, 0, None)]


def test_streams_start_with_batches_without_rows(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    apply_hourly_batch(store, spark.createDataFrame([], KIOSK), 0)
    assert hourly_windows(store).count() == 0
    apply_status_batch(store, spark.createDataFrame([], EVENT_SCHEMA), 0)
    assert current_status(store).count() == 0


def test_the_status_is_current_after_every_batch(spark, scratch_dir):
    def events(*rows):
        # Made-up events: id, time, intent, status.
        data = [(i, "t", at, True, {"object": {"id": intent, "status": status}}, "f") for i, at, intent, status in rows]
        return spark.createDataFrame(data, EVENT_SCHEMA)

    def status():
        return sorted((r.intent_id, r.last_status, r.event_count) for r in current_status(store).collect())

    store = TableStore(spark, scratch_dir)
    apply_status_batch(store, events(("e1", 1, "p1", "open"), ("e2", 1, "p2", "open")), 0)
    assert status() == [("p1", "open", 1), ("p2", "open", 1)]
    for _ in range(2):  # run again as after a crash
        apply_status_batch(store, events(("e3", 3, "p1", "paid"), ("e1", 1, "p1", "open")), 1)
        assert status() == [("p1", "paid", 2), ("p2", "open", 1)]
    apply_status_batch(store, events(("e4", 2, "p1", "late")), 2)
    assert status() == [("p1", "paid", 3), ("p2", "open", 1)]
    # Each batch writes the intents that it reaches and no others.
    assert store.read("payment_status").where("batch_id > 0").select("intent_id").distinct().collect() == [("p1",)]


def _files(folder):
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def test_a_batch_leaves_earlier_files_alone(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    for batch_id in (0, 1):
        before = _files(scratch_dir)
        apply_hourly_batch(store, _kiosk_rows(spark, (1, "2026-10-06T10:00:00Z", "K1", "2.00")), batch_id)
        assert before.items() <= _files(scratch_dir).items()


def test_a_failed_upsert_leaves_the_old_rows(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    for n in (1, 2, 3):
        store.upsert(spark.createDataFrame([(n,)], "v int"), "t", lambda rows: rows)

    def fail(rows):
        return rows.withColumn("v", F.when(F.col("v") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("v")).cast("int"))

    with pytest.raises(Exception, match="stop"):
        store.upsert(spark.createDataFrame([(4,)], "v int"), "t", fail)
    assert sorted(r.v for r in TableStore(spark, scratch_dir).read("t").collect()) == [1, 2, 3]
    store.upsert(spark.createDataFrame([(5,)], "v int"), "t", lambda rows: rows)
    assert sorted(r.v for r in store.read("t").collect()) == [1, 2, 3, 5]


def test_amounts_on_a_fence_are_no_outliers(spark, scratch_dir):
    # Quartiles 1.00 and 2.28, so the upper fence is exactly 4.20.
    rows = [(f"R{k}", total, "retail_orders_C1_2026_10_05.csv") for k, total in enumerate(["1.00", "1.00", "2.28", "2.28", "4.20"])]
    table = spark.createDataFrame(rows, "order_id string, total string, source_file string")
    table = table.select("order_id", F.lit(None).cast("string").alias("order_date"), F.lit("v").alias("venue"), "total", F.lit("c").alias("customer_id"), F.lit("m").alias("meal_plan_id"), "source_file")
    table.write.parquet(os.path.join(scratch_dir, "retail_orders.parquet"))
    found = orders.order_amount_outliers(spark, scratch_dir).collect()
    assert [r.order_id for r in found] == []
