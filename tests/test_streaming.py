"""Streams over a landing folder: a restarted stream neither loses nor repeats rows.

The landed rows are made up for the tests; later files carry late rows, re-exported
copies and redelivered events.
"""

from __future__ import annotations

import os

from feedwright.sinks.store import TableStore
from feedwright.streaming import kiosk, payments

KIOSK = "transaction_id bigint, timestamp string, kiosk_id string, venue_name string, total string, payment_method string, customer_id string, source_file string"


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_kiosk_ingest_resumes_without_repeats(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    day1 = "kiosk_sales_C1_2026_10_05.json"
    day2 = "kiosk_sales_C1_2026_10_06.json"
    _land(spark, landing, "day1", [
        (1, "2026-10-05T10:00:00Z", "C1-K01", "Kiosk", "5.00", None, None, day1),
        (1, "2026-10-05T10:00:00Z", "C1-K01", "Kiosk", "5.00", None, None, day1),
        (2, "bad time", "C1-K01", "Kiosk", "3.00", None, None, day1),
    ], KIOSK)
    first = kiosk.ingest_kiosk(spark, os.path.join(landing, "*"), store, ckpt).collect()
    assert sorted(r.transaction_id for r in first) == [1]
    _land(spark, landing, "day2", [
        (1, "2026-10-05T10:00:00Z", "C1-K01", "Kiosk", "5.00", None, None, day2),
        (3, "2026-10-05T23:00:00Z", "C1-K02", "", "7,25", None, None, day2),
    ], KIOSK)
    second = kiosk.ingest_kiosk(spark, os.path.join(landing, "*"), store, ckpt).collect()
    got = {r.transaction_id: (r.source_file, r.amount) for r in second}
    assert got[1][0] == day1
    assert got[3] == (day2, None)
    assert len(second) == 2
    # Running again with nothing new changes nothing.
    third = kiosk.ingest_kiosk(spark, os.path.join(landing, "*"), store, ckpt).collect()
    assert sorted(map(tuple, third)) == sorted(map(tuple, second))


def test_hourly_volume_accepts_late_rows_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    _land(spark, landing, "a", [
        (1, "2026-10-05T10:15:00Z", " C1-K01", "K", "5.00", None, None, "f1"),
        (2, "2026-10-05T10:45:00Z", "C1-K01", "K", "2.50", None, None, "f1"),
    ], KIOSK)
    kiosk.hourly_kiosk_volume(spark, os.path.join(landing, "*"), store, ckpt).collect()
    _land(spark, landing, "b", [
        (2, "2026-10-05T10:45:00Z", "C1-K01", "K", "2.50", None, None, "f2"),
        (4, "2026-10-05T10:05:00Z", "C1-K01", "K", "1.00", None, None, "f2"),
        (5, "2026-10-06T08:00:00Z", "C1-K01", "K", None, None, None, "f2"),
    ], KIOSK)
    rows = kiosk.hourly_kiosk_volume(spark, os.path.join(landing, "*"), store, ckpt).collect()
    got = {(r.kiosk_id, r.hour_start.hour, r.hour_start.day): (r.transactions, float(r.revenue) if r.revenue is not None else None) for r in rows}
    assert got == {("C1-K01", 10, 5): (3, 8.5), ("C1-K01", 8, 6): (1, None)}


EVENTS = (
    "id string, type string, created bigint, livemode boolean, data struct<object: struct<id: string, amount: bigint, "
    "currency: string, status: string, metadata: struct<order_id: string, location_id: string, customer_id: string>>>, "
    "source_file string"
)


def _event(eid, kind, created, intent, status, order=None, file="f"):
    return (eid, kind, created, True, {"object": {"id": intent, "amount": 500, "currency": "usd", "status": status, "metadata": {"order_id": order, "location_id": None, "customer_id": None}}}, file)


def test_payment_status_takes_latest_event_and_counts_redeliveries_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    _land(spark, landing, "a", [
        _event("e1", "payment_intent.created", 100, "pi_1", "requires_payment_method", "R1"),
        _event("e3", "charge.succeeded", 300, "pi_1", "succeeded", "R1"),
    ], EVENTS)
    payments.payment_status(spark, os.path.join(landing, "*"), store, ckpt).collect()
    _land(spark, landing, "b", [
        _event("e2", "payment_intent.succeeded", 200, "pi_1", "succeeded", "R1"),
        _event("e3", "charge.succeeded", 300, "pi_1", "succeeded", "R1"),
        _event("e4", "payment_intent.created", 50, "pi_2", "requires_payment_method"),
    ], EVENTS)
    rows = {r.intent_id: r for r in payments.payment_status(spark, os.path.join(landing, "*"), store, ckpt).collect()}
    assert (rows["pi_1"].last_event_type, rows["pi_1"].last_created, rows["pi_1"].event_count) == ("charge.succeeded", 300, 3)
    assert rows["pi_1"].order_id == "R1"
    assert (rows["pi_2"].last_status, rows["pi_2"].event_count) == ("requires_payment_method", 1)
