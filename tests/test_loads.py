"""Repeatable loads: reruns change nothing, restarts fix exactly the reloaded days."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from feedwright.plans import loads
from feedwright.sinks.store import TableStore, materialize
from feedwright.sources.tables import read_table


def _counts(table):
    return sorted((r.file_date, r.n) for r in table.groupBy("file_date").agg(F.count(F.lit(1)).alias("n")).collect())


def test_reload_after_a_partial_load_leaves_each_file_once(spark, small_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    kiosk = read_table(spark, small_dir, "kiosk_sales")
    full = loads.load_daily_feed(store, kiosk, "kiosk_sales_raw")
    before = _counts(full)
    # A stopped run: one day loaded twice, another day half loaded.
    day_a, day_b = dt.date(2026, 10, 10), dt.date(2026, 10, 11)
    with_days = loads._with_file_day(kiosk)
    twice = with_days.where(F.col("file_date") == day_a).drop("file_date")
    half = with_days.where(F.col("file_date") == day_b).limit(3).drop("file_date")
    store.replace_partitions(loads._with_file_day(twice.unionByName(twice)), "kiosk_sales_raw", ["file_date"])
    store.replace_partitions(loads._with_file_day(half), "kiosk_sales_raw", ["file_date"])
    assert _counts(store.read("kiosk_sales_raw")) != before
    present = loads.reload_days(spark, small_dir, store, day_a, day_b).collect()
    assert _counts(store.read("kiosk_sales_raw")) == before
    assert {r.file_date for r in present} == {day_a, day_b}
    again = loads.reload_days(spark, small_dir, store, day_a, day_b).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, present))
    assert _counts(store.read("kiosk_sales_raw")) == before


def test_load_feeds_twice_changes_nothing(spark, small_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    first = sorted(map(tuple, loads.load_feeds(spark, small_dir, store).collect()))
    second = sorted(map(tuple, loads.load_feeds(spark, small_dir, store).collect()))
    assert first == second
    assert store.read("orders_raw").count() == sum(r[2] for r in first if r[0] == "orders_raw")


def _land(spark, folder, snapshots):
    """Made-up feed tables: each order snapshot has one row, and one campus has a kiosk and a payment file."""
    daily = ["kiosk_sales_C0_2026_10_05.json", "payment_events_C0_2026_10_05.json"]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    write([(f"of {name}", name) for name in snapshots], "order_id string, source_file string", "retail_orders")
    for feed, name in zip(("kiosk_sales", "payment_events"), daily):
        write([(1, name)], "id int, source_file string", feed)
    listing = [("retail_orders", name, 9) for name in snapshots] + [(name.split("_C0")[0], name, 9) for name in daily]
    write(listing, "feed string, file_name string, size_bytes long", "landing_files")


def test_orders_of_many_campuses_fill_few_files_and_are_replaced_by_campus(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    first, second = os.path.join(scratch_dir, "first"), os.path.join(scratch_dir, "second")
    old = [f"retail_orders_C{n}_2026_10_05.csv" for n in range(60)]
    new = ["retail_orders_C7_2026_10_05.csv", "retail_orders_C7_2026_10_06.csv", "retail_orders_C99_2026_10_06.csv", "no campus.csv"]
    _land(spark, first, [*old, "nameless.csv"])
    _land(spark, second, new)
    loads.load_feeds(spark, first, store)
    assert len(store.read("orders_raw").inputFiles()) < 20
    for _ in range(2):
        loads.load_feeds(spark, second, store)
        found = sorted((r.order_id, r.source_file, r.campus_code) for r in store.read("orders_raw").collect() if r.campus_code)
        names = [name for name in old if "_C7_" not in name] + new[1:3]
        assert found == sorted((f"of {name}", name, name.split("_")[2]) for name in names)
        assert [r.source_file for r in store.read("orders_raw").where("campus_code IS NULL").collect()] == ["no campus.csv"]


def test_upsert_is_idempotent(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    batch = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v long")

    def keep_max(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    store.upsert(keep_max(batch), "t", keep_max)
    store.upsert(keep_max(batch), "t", keep_max)
    assert sorted(map(tuple, store.read("t").collect())) == [("a", 3), ("b", 2)]


def test_materialize_table_and_view(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    # The starter model: one row holding 1 and one holding NULL.
    model = spark.createDataFrame([(1,), (None,)], "id int")
    materialize(store, model, "my_first_model", "table")
    materialize(store, spark.table("my_first_model").where("id = 1"), "my_second_model", "view")
    assert [r.id for r in spark.table("my_second_model").collect()] == [1]
    assert spark.table("my_first_model").where("id IS NULL").count() == 1


def test_append_overwrite_and_replace_partitions(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    day1 = spark.createDataFrame([("a", "2026-10-05"), ("b", "2026-10-05")], "k string, d string")
    day2 = spark.createDataFrame([("c", "2026-10-06")], "k string, d string")
    store.append(day1, "t")
    assert store.append(day1, "t").count() == 4
    assert store.overwrite(day2, "t").count() == 1
    store.replace_partitions(day1.unionByName(day2), "p", ["d"])
    redo = spark.createDataFrame([("z", "2026-10-05")], "k string, d string")
    out = sorted((r.k, str(r.d)) for r in store.replace_partitions(redo, "p", ["d"]).collect())
    assert out == [("c", "2026-10-06"), ("z", "2026-10-05")]
