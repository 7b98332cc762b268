"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from feedwright.functions import dates, files, money, numbers, text


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_parse_money_strips_symbols_and_rejects_text(spark):
    values = ["$1,234.50", "12.30", "-$5.00", " 7.5 ", "pending", "", None, "1.2.3", "$", "1000", "-0.57"]
    out = _one_column(spark, values, money.parse_money)
    assert out == [
        Decimal("1234.50"),
        Decimal("12.30"),
        Decimal("-5.00"),
        Decimal("7.50"),
        None,
        None,
        None,
        None,
        None,
        Decimal("1000.00"),
        Decimal("-0.57"),
    ]


def test_plain_decimal_keeps_symbols_as_invalid(spark):
    values = ["7.25", "7.5", "10", "-10.07", "N/A", "NaN", "7,25", "", None, "$7.25", "1e3"]
    out = _one_column(spark, values, money.plain_decimal)
    assert out == [Decimal("7.25"), Decimal("7.50"), Decimal("10.00"), Decimal("-10.07")] + [None] * 7


def test_order_day_reads_three_shapes_and_real_dates_only(spark):
    values = ["10/05/2026", "10-05-2026", "2026-10-05", " 10/05/2026 ", "13/45/2026", "2026-02-30", "1/5/2026", "Oct 7 2026", "TBD", "", None, "2026-10-7x"]
    out = _one_column(spark, values, dates.order_day)
    d = dt.date(2026, 10, 5)
    assert out == [d, d, d, d] + [None] * 8


def test_date_format_label_by_shape(spark):
    values = ["10/05/2026", "13/45/2026", "10-05-2026", "2026-10-05", "2026-10-7x", None]
    out = _one_column(spark, values, dates.date_format_label)
    assert out == ["MM/DD/YYYY", "MM/DD/YYYY", "MM-DD-YYYY", "YYYY-MM-DD", "UNKNOWN", "UNKNOWN"]


def test_iso_instant_variants(spark):
    values = [
        "2026-10-05T06:00:06Z",
        "2026-10-05T06:24:18.206Z",
        "2026-10-05T10:28:47+00:00",
        "2026-10-05T12:28:47+02:00",
        "2026-10-05 09:08:00",
        "2026-10-05T09:08:00",
        " 2026-10-05T09:08:00Z",
        "2026-10-05T25:08:00Z",
        "",
        None,
    ]
    out = _one_column(spark, values, dates.iso_instant)
    assert out[:6] == [
        dt.datetime(2026, 10, 5, 6, 0, 6),
        dt.datetime(2026, 10, 5, 6, 24, 18, 206000),
        dt.datetime(2026, 10, 5, 10, 28, 47),
        dt.datetime(2026, 10, 5, 10, 28, 47),
        dt.datetime(2026, 10, 5, 9, 8),
        dt.datetime(2026, 10, 5, 9, 8),
    ]
    assert out[6:] == [None] * 4


def test_title_date(spark):
    values = [
        '"North Hall Report - October 05, 2026"',
        '"North Hall Report - October 5, 2026"',
        '"North Hall Daily Report"',
        '"North Hall - Swipes Report - October 19, 2026"',
        '"North Hall Report - October 16, 2026",,,',
        '"North Hall Report - February 30, 2026"',
        None,
    ]
    out = _one_column(spark, values, dates.title_date)
    assert out == [dt.date(2026, 10, 5), dt.date(2026, 10, 5)] + [None] * 5


def test_file_name_facts(spark):
    names = [
        "retail_orders_C000001_2026_11_01.csv",
        "dining_hall_swipes_C000001-H01_2026_10_11.csv.part",
        "landing/kiosk_sales_C000123_2026_02_30.json",
        "notes.txt",
    ]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select(
        files.file_date("n"),
        files.file_date_text("n"),
        files.campus_code("n", "retail_orders"),
        files.subject("n", "dining_hall_swipes"),
        files.campus_code("n", "kiosk_sales"),
    ).collect()
    assert rows[0] == (dt.date(2026, 11, 1), "2026-11-01", "C000001", None, None)
    assert rows[1] == (None, "2026-10-11.csv", None, "C000001-H01", None)
    assert rows[2] == (None, "2026-02-30", None, None, "C000123")
    assert rows[3][0] is None and rows[3][2] is None


def test_venue_key_folds_spacing_at_signs_and_lower_e_acute(spark):
    values = ["Café @ North Hall", "Cafe@North Hall", "CAFE  @  NORTH HALL", "ÉCOLE", "a\tb", None]
    out = _one_column(spark, values, text.venue_key)
    assert out[:3] == ["cafenorthhall"] * 3
    assert out[3] == "école"
    assert out[4] == "a\tb"
    assert out[5] is None


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 800), (0, 5), (5, 0)], "p long, w long")
    out = [r[0] for r in df.select(numbers.percent("p", "w")).collect()]
    assert out == [12.5, 33.33, 66.67, 0.13, 0.0, None]


def test_digits_to_long_accepts_only_digits(spark):
    out = _one_column(spark, [" 41 ", "41", "n/a", "", None, "-3", "4.0"], numbers.digits_to_long)
    assert out == [41, 41, None, None, None, None, None]


def test_fiscal_week_starts_thursday_four_utc(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 10, 8, 3, 59, 59),), (dt.datetime(2026, 10, 8, 4, 0),), (dt.datetime(2026, 10, 14, 23, 0),)],
        "ts timestamp",
    )
    out = [r[0] for r in df.select(dates.fiscal_week_start("ts")).collect()]
    assert out == [dt.datetime(2026, 10, 1, 4, 0), dt.datetime(2026, 10, 8, 4, 0), dt.datetime(2026, 10, 8, 4, 0)]


def test_safe_divide_gives_null_for_zero(spark):
    df = spark.createDataFrame([(6, 3), (1, 0), (None, 2)], "a long, b long")
    assert [r[0] for r in df.select(numbers.safe_divide("a", "b")).collect()] == [2.0, None, None]


def test_digits_to_int_for_calories(spark):
    assert _one_column(spark, ["120", "varies", "007", None], numbers.digits_to_int) == [120, None, 7, None]
