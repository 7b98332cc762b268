"""Landed feed tables and master data, one Parquet table per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.session import prepare

# Raw feed tables as landed: every column as it arrived plus the file it came from.
FEED_TABLES = ("retail_orders", "kiosk_sales", "payment_events", "swipe_report_lines", "landing_files")
# Master data the feeds are checked against.
MASTER_TABLES = ("locations", "meal_plans", "products")
ALL_TABLES = MASTER_TABLES + FEED_TABLES

# The columns each raw table carries, in stored order.
ORDER_COLUMNS = ("order_id", "order_date", "venue", "total", "customer_id", "meal_plan_id", "source_file")
KIOSK_COLUMNS = (
    "transaction_id",
    "timestamp",
    "kiosk_id",
    "venue_name",
    "total",
    "payment_method",
    "customer_id",
    "source_file",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """The table's path as a pattern, which lets a stream read a table of one file or of many."""
    head, _, tail = table_path(data_dir, name).rpartition("/")
    return f"{head}/{tail.replace('.', '[.]')}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table; the session is pinned to UTC first."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))
