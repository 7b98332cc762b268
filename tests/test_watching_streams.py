"""Streams that act on what does not happen, and busy periods: run day by day, each time as after a stop."""

from __future__ import annotations

import os

import pytest

from compare import differences, duckdb_rows, normalise
from feedwright.functions import files
from feedwright.plans import reference_sql
from feedwright.sinks.store import TableStore
from feedwright.streaming import periods, watch
from feedwright.streaming.kiosk import KIOSK_SCHEMA


def _land(table, folder, day):
    """Write the files of one day, or of the days up to it, as they arrive."""
    table.where(f"day = date '{day}'").drop("day").coalesce(1).write.mode("append").parquet(folder)


def _by_days(spark, data_dir, name, column, days):
    table = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).withColumn("day", files.file_date(column))
    found = [r.day for r in table.select("day").distinct().orderBy("day").collect() if r.day]
    return table, found[:: max(1, len(found) // days)], found


@pytest.mark.parametrize("name", ["stream_unsettled_payments", "stream_charge_confirmation"])
def test_events_of_many_days_in_many_runs(spark, small_dir, scratch_dir, name):
    table, _, days = _by_days(spark, small_dir, "payment_events", "source_file", 28)
    landing, checkpoint, root = (os.path.join(scratch_dir, x) for x in ("landing", "checkpoint", "store"))

    def run():
        store = TableStore(spark, root)
        if name == "stream_unsettled_payments":
            return watch.unsettled_payments(spark, landing, store, checkpoint)
        return watch.charge_confirmations(spark, landing, landing, store, checkpoint)

    counts = []
    for first in range(0, len(days), 4):
        for day in days[first : first + 4]:
            _land(table, landing, day)
        counts.append(run().count())
    _, expected = duckdb_rows(reference_sql(name), small_dir)
    assert not differences(normalise(expected), normalise(run().collect()))
    assert any(0 < n < len(expected) for n in counts[:-1])  # reported while the stream runs
    store = TableStore(spark, root)
    schema = watch.OPEN_PAYMENTS if name == "stream_unsettled_payments" else watch.OPEN_EVENTS
    table_name = "unsettled_payments_open" if name == "stream_unsettled_payments" else "charge_confirmations_open"
    left = store.last_handed_on(table_name, schema)
    assert left.count() < table.select("data.object.id").distinct().count() / 2  # decided events are forgotten


def test_a_payment_is_reported_when_others_move_time_on(spark, scratch_dir):
    # Made-up events: id, type, created (days after the first), payment.
    def land(*rows):
        data = [(i, kind, int(day * 86400), True, ((p, 100, "usd", "", None),), "f") for i, kind, day, p in rows]
        spark.createDataFrame(data, watch.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        found = watch.unsettled_payments(spark, f"{scratch_dir}/landing", TableStore(spark, f"{scratch_dir}/store"), f"{scratch_dir}/checkpoint")
        return sorted((r.intent_id, r.failed) for r in found.collect())

    opened, paid, failed = "payment_intent.created", "payment_intent.succeeded", "payment_intent.payment_failed"
    assert land(("1", opened, 1, "a"), ("2", opened, 1, "b"), ("3", failed, 1.5, "b")) == []
    assert land(("4", paid, 2, "a"), ("5", opened, 4.9, "c")) == []
    assert land(("6", opened, 5.1, "d")) == [("b", True)]
    # A late success takes no report back, and a copy of an old event gives no second one.
    assert land(("7", paid, 5.2, "b"), ("2", opened, 1, "b"), ("8", opened, 20, "e")) == [("b", True), ("c", False), ("d", False)]
    assert land(("9", opened, 21, "f")) == [("b", True), ("c", False), ("d", False)]


def test_late_sales_join_periods(spark, scratch_dir):
    locations = spark.createDataFrame([("K1", "One"), ("K2", "Two")], "location_id string, location_name string")
    store = TableStore(spark, scratch_dir)

    def land(batch_id, *rows):
        data = [(k, f"2026-10-05T{at}:00Z", kiosk, None, "1.00", None, None, "f") for k, at, kiosk in rows]
        periods.apply_period_batch(store, locations, spark.createDataFrame(data, KIOSK_SCHEMA), batch_id)
        found = store.read_newest("busy_periods", ["location_id"]).where("period_start IS NOT NULL").collect()
        return sorted((r.location_id, f"{r.period_start:%H:%M}", f"{r.period_end:%H:%M}", r.transactions) for r in found)

    assert land(0, (1, "10:00", "K1"), (2, "10:40", "K1"), (3, "11:10", "K2")) == [("K1", "10:00", "10:00", 1), ("K1", "10:40", "10:40", 1), ("K2", "11:10", "11:10", 1)]
    for _ in range(2):  # run again as after a crash
        assert land(1, (4, "10:20", "K1"), (1, "10:00", "K1")) == [("K1", "10:00", "10:40", 3), ("K2", "11:10", "11:10", 1)]
    assert land(2, (3, "11:00", "k1 ")) == [("K1", "10:00", "11:00", 4)]  # the copy with the smaller id moves the sale
