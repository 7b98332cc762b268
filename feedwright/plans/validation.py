"""Pre-load file checks for the four feeds, over every landed file.

Each check is a per-file aggregate of the feed's rows, left-joined from the landing
listing, so files with no rows (zero bytes, half uploads) are still reported. Files
are checked on all their rows, not just the first record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import dates, numbers, text
from feedwright.functions import payments as pay
from feedwright.sources.tables import read_table

FEEDS = ("retail_orders", "kiosk_sales", "payment_events", "plan_swipes")


def _listing(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    listing = read_table(spark, data_dir, "landing_files").where(F.col("feed") == feed)
    return listing.select(F.col("file_name").alias("source_file"))


def _per_file(listing: DataFrame, stats: DataFrame, zero_columns: list[str]) -> DataFrame:
    """Listing left-joined to per-file stats; absent counts become 0."""
    out = listing.join(stats, "source_file", "left")
    for c in zero_columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def _order_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "retail_orders")
    return orders.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("order_id").alias("distinct_order_ids"),
        F.count_if(dates.order_day("order_date").isNull()).alias("bad_dates"),
        F.count_if(text.is_missing("total")).alias("missing_totals"),
    )


def validate_orders_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order snapshot file: rows, distinct ids, unparseable dates, missing totals, verdict."""
    out = _per_file(
        _listing(spark, data_dir, "retail_orders"),
        _order_file_stats(spark, data_dir),
        ["row_count", "distinct_order_ids", "bad_dates", "missing_totals"],
    )
    passed = (F.col("row_count") > 0) & (F.col("distinct_order_ids") == F.col("row_count")) & (F.col("bad_dates") == 0)
    return out.select("source_file", "row_count", "distinct_order_ids", "bad_dates", "missing_totals", passed.alias("passed"))


def _non_utc(c: str = "timestamp") -> Column:
    return F.col(c).isNull() | ~F.col(c).endswith("Z")


def _kiosk_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    kiosk = read_table(spark, data_dir, "kiosk_sales")
    return kiosk.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(text.is_missing("venue_name")).alias("empty_venue"),
        F.count_if(_non_utc()).alias("non_utc_timestamps"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_ids"),
    )


def validate_kiosk_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kiosk file: records, empty venues and their share, non-UTC timestamps, verdict."""
    out = _per_file(
        _listing(spark, data_dir, "kiosk_sales"),
        _kiosk_file_stats(spark, data_dir),
        ["record_count", "empty_venue", "non_utc_timestamps", "null_ids"],
    )
    passed = (F.col("record_count") > 0) & (F.col("null_ids") == 0) & (F.col("non_utc_timestamps") == 0)
    return out.select(
        "source_file",
        "record_count",
        "empty_venue",
        numbers.percent("empty_venue", "record_count").alias("pct_empty_venue"),
        "non_utc_timestamps",
        passed.alias("passed"),
    )


def _report_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "swipe_report_lines")
    return lines.groupBy("source_file").agg(
        F.max("line_no").cast("bigint").alias("line_count"),
        F.max(F.when(F.col("line_no") == 1, F.col("line").contains("Report"))).alias("title_has_report"),
        F.max(F.when(F.col("line_no") == 3, F.col("line").contains("Plan ID"))).alias("header_has_plan_id"),
    )


def validate_report_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report file: lines, data lines (lines - 5), title and header checks, verdict."""
    out = _per_file(_listing(spark, data_dir, "plan_swipes"), _report_file_stats(spark, data_dir), ["line_count"])
    title = F.coalesce("title_has_report", F.lit(False))
    header = F.coalesce("header_has_plan_id", F.lit(False))
    return out.select(
        "source_file",
        "line_count",
        (F.col("line_count") - 5).alias("data_lines"),
        title.alias("title_has_report"),
        header.alias("header_has_plan_id"),
        ((F.col("line_count") > 5) & title & header).alias("passed"),
    )


def _payment_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    events = pay.with_struct_payload(read_table(spark, data_dir, "payment_events"))
    cents = pay.amount_cents()
    return events.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("type").isNull()).alias("missing_type"),
        F.count_if(cents.isNull() | (cents <= 100)).alias("bad_amounts"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
    )


def validate_payments_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment file: events, missing types, missing or small amounts, verdict."""
    out = _per_file(
        _listing(spark, data_dir, "payment_events"),
        _payment_file_stats(spark, data_dir),
        ["event_count", "missing_type", "bad_amounts", "null_ids"],
    )
    passed = (
        (F.col("event_count") > 0) & (F.col("null_ids") == 0) & (F.col("missing_type") == 0) & (F.col("bad_amounts") == 0)
    )
    return out.select("source_file", "event_count", "missing_type", "bad_amounts", passed.alias("passed"))


def _checks(rows: Column, checks: list[tuple[str, Column, Column]]) -> Column:
    """An array of (check_name, passed, failing_rows) structs; no rows fails every check."""
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                ((rows > 0) & holds).alias("passed"),
                failing.cast("bigint").alias("failing_rows"),
            )
            for name, holds, failing in checks
        ]
    )


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed file of the four feeds and check: verdict and failing rows or lines."""
    zero = F.lit(0)
    orders = _per_file(
        _listing(spark, data_dir, "retail_orders"),
        _order_file_stats(spark, data_dir),
        ["row_count", "distinct_order_ids", "bad_dates"],
    ).select(
        F.lit("retail_orders").alias("feed"),
        "source_file",
        _checks(
            F.col("row_count"),
            [
                ("has_rows", F.lit(True), zero),
                (
                    "unique_order_ids",
                    F.col("distinct_order_ids") == F.col("row_count"),
                    F.col("row_count") - F.col("distinct_order_ids"),
                ),
                ("dates_parse", F.col("bad_dates") == 0, F.col("bad_dates")),
            ],
        ).alias("checks"),
    )
    kiosk = _per_file(
        _listing(spark, data_dir, "kiosk_sales"),
        _kiosk_file_stats(spark, data_dir),
        ["record_count", "non_utc_timestamps", "null_ids"],
    ).select(
        F.lit("kiosk_sales").alias("feed"),
        "source_file",
        _checks(
            F.col("record_count"),
            [
                ("has_rows", F.lit(True), zero),
                ("has_transaction_id", F.col("null_ids") == 0, F.col("null_ids")),
                ("timestamp_utc", F.col("non_utc_timestamps") == 0, F.col("non_utc_timestamps")),
            ],
        ).alias("checks"),
    )
    payments = _per_file(
        _listing(spark, data_dir, "payment_events"),
        _payment_file_stats(spark, data_dir),
        ["event_count", "missing_type", "bad_amounts"],
    ).select(
        F.lit("payment_events").alias("feed"),
        "source_file",
        _checks(
            F.col("event_count"),
            [
                ("has_rows", F.lit(True), zero),
                ("has_type", F.col("missing_type") == 0, F.col("missing_type")),
                ("amount_above_100", F.col("bad_amounts") == 0, F.col("bad_amounts")),
            ],
        ).alias("checks"),
    )
    reports_ = _per_file(
        _listing(spark, data_dir, "plan_swipes"), _report_file_stats(spark, data_dir), ["line_count"]
    ).select(
        F.lit("plan_swipes").alias("feed"),
        "source_file",
        _checks(
            F.col("line_count"),
            [
                ("has_lines", F.lit(True), zero),
                ("title_has_report", F.coalesce("title_has_report", F.lit(False)), zero),
                ("header_has_plan_id", F.coalesce("header_has_plan_id", F.lit(False)), zero),
                ("more_than_5_lines", F.col("line_count") > 5, zero),
            ],
        ).alias("checks"),
    )
    stacked = orders.unionByName(kiosk).unionByName(payments).unionByName(reports_)
    return stacked.select("feed", "source_file", F.explode("checks").alias("c")).select(
        "feed", "source_file", "c.check_name", "c.passed", "c.failing_rows"
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per feed and overall (the row with a NULL feed), from the per-file checks."""
    per_file = validate_feed_files(spark, data_dir).groupBy("feed", "source_file").agg(
        F.bool_and("passed").alias("file_passed")
    )
    summary = per_file.rollup("feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("file_passed")).alias("failed_files"),
    )
    return summary.select("feed", "files", "failed_files", (F.col("failed_files") == 0).alias("passed"))
