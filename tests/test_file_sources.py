"""File readers: landed tables written out as real files and read back exactly."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from feedwright.sources import files as file_sources


def _table(data_dir: str, name: str):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _write_csv(folder: str, name: str, header: list[str], rows: list[dict], before: list[str] = ()) -> None:
    with open(os.path.join(folder, name), "w", newline="") as f:
        for line in before:
            f.write(line + "\n")
        w = csv.writer(f, lineterminator="\n")
        w.writerow(header)
        for r in rows:
            w.writerow(["" if r[h] is None else r[h] for h in header])


def test_csv_round_trip_with_reordered_headers_and_skipped_lines(spark, small_dir, scratch_dir):
    rows = _table(small_dir, "retail_orders")
    cols = ["order_id", "order_date", "venue", "total", "customer_id", "meal_plan_id"]
    by_file: dict[str, list[dict]] = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    for i, (name, part) in enumerate(sorted(by_file.items())):
        header = cols if i % 2 == 0 else list(reversed(cols))
        _write_csv(scratch_dir, name, header, part, before=["Order export", ""])
    got = file_sources.read_csv_raw(spark, os.path.join(scratch_dir, "*.csv"), skip_rows=2).collect()

    def norm(v):
        return None if v in ("", None) else v

    want = sorted(tuple(norm(r[c]) for c in cols) + (r["source_file"],) for r in rows)
    assert sorted(tuple(g[c] for c in cols) + (g["source_file"],) for g in got) == want


def test_csv_cells_may_hold_line_ends(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "notes.csv"), "w", newline="") as f:
        f.write('Export of "today"\r\nid,note\r\n1,"two\nlines, and a ""quote"""\r\n\r\n2,\r\n3,"cut')
    rows = file_sources.read_csv_raw(spark, scratch_dir, skip_rows=1).collect()
    assert [(r.id, r.note) for r in rows] == [("1", 'two\nlines, and a "quote"'), ("2", None), ("3", '"cut')]


def test_csv_keeps_literal_none_unless_asked(spark, scratch_dir):
    # Made-up catalog rows: 'None' is a real dietary tag.
    with open(os.path.join(scratch_dir, "products.csv"), "w") as f:
        f.write('product_id,dietary_tags,calories\nP-1,None,120\nP-2,,varies\nP-3,"Vegan, Halal",007\n')
    rows = file_sources.read_csv_raw(spark, os.path.join(scratch_dir, "products.csv")).collect()
    assert [(r.product_id, r.dietary_tags, r.calories) for r in rows] == [
        ("P-1", "None", "120"),
        ("P-2", None, "varies"),
        ("P-3", "Vegan, Halal", "007"),
    ]
    nulls = file_sources.read_csv_raw(spark, os.path.join(scratch_dir, "products.csv"), null_values=["None"]).collect()
    assert nulls[0].dietary_tags is None
    typed = file_sources.read_master(spark, os.path.join(scratch_dir, "products.csv"), {"calories": "int"}).collect()
    assert [r.calories for r in typed] == [120, None, 7]


def test_json_arrays_single_objects_and_empty_arrays(spark, small_dir, scratch_dir):
    rows = _table(small_dir, "kiosk_sales")
    by_file: dict[str, list[dict]] = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append({k: v for k, v in r.items() if k != "source_file"})
    for name, part in by_file.items():
        with open(os.path.join(scratch_dir, name), "w") as f:
            json.dump(part, f)
    with open(os.path.join(scratch_dir, "kiosk_sales_CX_2026_10_09.json"), "w") as f:
        json.dump({"transaction_id": 1, "timestamp": "2026-10-09T10:00:00Z", "total": "1.00"}, f)
    with open(os.path.join(scratch_dir, "kiosk_sales_CY_2026_10_09.json"), "w") as f:
        f.write("[]")
    schema = "transaction_id bigint, timestamp string, kiosk_id string, venue_name string, total string, payment_method string, customer_id string"
    got = file_sources.read_json_records(spark, os.path.join(scratch_dir, "*.json"), schema).collect()
    assert len(got) == len(rows) + 1
    assert sorted((g.transaction_id, g.total, g.source_file) for g in got if g.transaction_id != 1) == sorted(
        (r["transaction_id"], r["total"], r["source_file"]) for r in rows
    )


def test_report_lines_round_trip(spark, small_dir, scratch_dir):
    rows = _table(small_dir, "swipe_report_lines")
    by_file: dict[str, dict[int, str]] = {}
    for r in rows:
        by_file.setdefault(r["source_file"], {})[r["line_no"]] = r["line"]
    for name, lines in by_file.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as f:
            f.write("\n".join(lines[i] for i in sorted(lines)) + "\n")
    open(os.path.join(scratch_dir, "dining_hall_swipes_C9-H01_2026_10_05.csv"), "w").close()
    got = file_sources.read_report_lines(spark, os.path.join(scratch_dir, "*.csv")).collect()
    want = sorted({(r["source_file"], r["line_no"], r["line"]) for r in rows})
    assert sorted((g.source_file, g.line_no, g.line) for g in got) == want


def test_daily_range_reports_missing_days_and_latest_snapshot(spark, scratch_dir):
    # Made-up landing folder: two campuses' snapshots and a gap in the daily files.
    for name, body in {
        "retail_orders_C1_2026_10_01.csv": "order_id,total\nA,1\n",
        "retail_orders_C1_2026_10_02.csv": "order_id,total\nA,1\nB,2\n",
        "retail_orders_C2_2026_10_01.csv": "order_id,total\nX,9\n",
        "kiosk_sales_C1_2026_10_01.json": '[{"transaction_id": 1}]',
        "kiosk_sales_C1_2026_10_03.json": '[{"transaction_id": 3}]',
        "kiosk_sales_C1_2026_10_04.json": "",
    }.items():
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(body)
    latest = file_sources.read_latest_snapshot(spark, scratch_dir).collect()
    assert sorted((r.order_id, r.source_file) for r in latest) == [
        ("A", "retail_orders_C1_2026_10_02.csv"),
        ("B", "retail_orders_C1_2026_10_02.csv"),
        ("X", "retail_orders_C2_2026_10_01.csv"),
    ]
    rows, missing = file_sources.read_daily(
        spark, scratch_dir, "kiosk_sales", dt.date(2026, 10, 1), dt.date(2026, 10, 4), "transaction_id bigint"
    )
    assert sorted(r.transaction_id for r in rows.collect()) == [1, 3]
    assert sorted(r.file_date for r in missing.collect()) == [dt.date(2026, 10, 2), dt.date(2026, 10, 4)]
    with pytest.raises(ValueError):
        file_sources.read_daily(spark, scratch_dir, "kiosk_sales", dt.date(2026, 10, 4), dt.date(2026, 10, 1))


def test_csv_split_over_several_partitions_keeps_every_row(spark, scratch_dir):
    # Made-up export, large enough to be split into several reads.
    rows = [(f"R{i:05d}", f"{i % 97}.{i % 100:02d}") for i in range(3000)]
    with open(os.path.join(scratch_dir, "retail_orders_C1_2026_10_01.csv"), "w") as f:
        f.write("Order export\n\norder_id,total\n")
        f.writelines(f"{a},{b}\n" for a, b in rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = file_sources.read_csv_raw(spark, os.path.join(scratch_dir, "*.csv"), skip_rows=2)
        got = sorted((r.order_id, r.total) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted(rows)
