"""The feeds as the jobs see them: current orders, and typed views of each raw feed.

Order exports are cumulative: each campus's newest snapshot holds all its orders up to
that day, and older snapshots may still be landed. "Current orders" are the rows of each
campus's newest snapshot file only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import dates, files, money, payments, text
from feedwright.sources.tables import read_table


def snapshot_files(orders: DataFrame, feed: str = "retail_orders") -> DataFrame:
    """One row per landed snapshot file: source_file, campus_code, snapshot_date, rows.

    Only the file-name column is scanned and it is reduced map-side, so the result
    has one row per file however many rows the files hold, and names are parsed once
    per file. (Counting rows keeps the per-file step: a bare distinct would be folded
    into the later maximum and the names parsed on every row.)
    """
    return (
        orders.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "source_file",
            files.campus_code("source_file", feed).alias("campus_code"),
            files.file_date("source_file").alias("snapshot_date"),
            "rows",
        )
    )


def newest_snapshot_files(orders: DataFrame, feed: str = "retail_orders") -> DataFrame:
    """Per campus, the snapshot file with the greatest file-name date (ties: greatest name), with its rows."""
    return newest_per_campus(snapshot_files(orders, feed))


def newest_per_campus(snapshots: DataFrame) -> DataFrame:
    """The newest of the given snapshot files, for each campus."""
    newest = snapshots.groupBy("campus_code").agg(F.max(F.struct("snapshot_date", "source_file", "rows")).alias("newest"))
    return newest.select("campus_code", "newest.snapshot_date", "newest.source_file", "newest.rows")


def latest_snapshots(orders: DataFrame, feed: str = "retail_orders") -> DataFrame:
    """Rows of each campus's newest snapshot file, unchanged, exact repeats included.

    The file list has one name per campus, so every task gets it whole. Left to its size estimate,
    Spark would shuffle all orders before it knew how short the list is.
    """
    newest = newest_snapshot_files(orders, feed).select("source_file")
    return orders.join(F.broadcast(newest), "source_file", "left_semi")


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of each campus's newest order snapshot."""
    return latest_snapshots(read_table(spark, data_dir, "retail_orders"))


def campus_of(feed: str) -> Column:
    """The campus that a row's file name gives."""
    return files.campus_code("source_file", feed).alias("campus_code")


def stage_orders_frame(orders: DataFrame, *more: str | Column) -> DataFrame:
    """Typed order rows: order day, amount, venue key; customer and plan ids trimmed, empty to NULL; then ``more`` columns."""
    return orders.select(
        "order_id",
        dates.order_day("order_date").alias("order_date"),
        F.col("order_date").alias("order_date_text"),
        "venue",
        text.venue_key("venue").alias("venue_key"),
        money.parse_money("total").alias("amount"),
        "total",
        text.trim_to_null("customer_id").alias("customer_id"),
        text.trim_to_null("meal_plan_id").alias("meal_plan_id"),
        "source_file",
        *more,
    )


def stage_kiosk_frame(kiosk: DataFrame, *more: str | Column) -> DataFrame:
    """Typed kiosk rows: instant, UTC day, amount; kiosk id trimmed, empty to NULL; then ``more`` columns."""
    ts = dates.iso_instant("timestamp")
    return kiosk.select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        ts.alias("ts"),
        dates.utc_day(ts).alias("sale_date"),
        text.trim_to_null("kiosk_id").alias("kiosk_id"),
        "venue_name",
        money.plain_decimal("total").alias("amount"),
        "payment_method",
        "customer_id",
        "source_file",
        *more,
    )


def stage_payments_frame(events: DataFrame, *more: str | Column) -> DataFrame:
    """Flat payment rows: time, type, cents, dollars, intent, currency, status and metadata ids; then ``more`` columns."""
    events = payments.with_struct_payload(events)
    return events.select(
        "id",
        "type",
        dates.epoch_instant("created").alias("created_at"),
        "livemode",
        payments.intent_id().alias("intent_id"),
        payments.amount_cents().alias("amount_cents"),
        payments.amount_dollars().alias("amount_dollars"),
        F.col("data.object.currency").alias("currency"),
        F.col("data.object.status").alias("status"),
        payments.metadata("order_id").alias("order_id"),
        payments.metadata("location_id").alias("location_id"),
        payments.metadata("customer_id").alias("customer_id"),
        "source_file",
        *more,
    )


def campus_orders(orders: DataFrame) -> DataFrame:
    """Typed order rows with their campus."""
    return stage_orders_frame(orders, campus_of("retail_orders"))


def campus_kiosk(kiosk: DataFrame) -> DataFrame:
    """Typed kiosk rows with their campus."""
    return stage_kiosk_frame(kiosk, campus_of("kiosk_sales"))


def staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_orders_frame(current_orders(spark, data_dir))


def staged_kiosk(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_kiosk_frame(read_table(spark, data_dir, "kiosk_sales"))


def staged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_payments_frame(read_table(spark, data_dir, "payment_events"))
