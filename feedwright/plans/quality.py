"""Data-quality scores and column tests across the feeds.

Each feed is summarised by one aggregation over its rows, and the per-feed rows are
unioned; no step joins whole feeds to each other except where a rate needs a match.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import dates, money, numbers
from feedwright.functions import payments as pay
from feedwright.operators import profile
from feedwright.sources.feeds import current_orders
from feedwright.sources.tables import read_table

# Key column of each feed, as scored by completeness and uniqueness.
FEED_KEYS = (("retail_orders", "order_id"), ("kiosk_sales", "transaction_id"), ("payment_events", "id"))


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name == "retail_orders":
        return current_orders(spark, data_dir)
    return pay.with_struct_payload(read_table(spark, data_dir, name)) if name == "payment_events" else read_table(spark, data_dir, name)


def _key_present(key: str) -> Column:
    k = F.col(key).cast("string")
    return k.isNotNull() & (k != "")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def completeness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: percent of rows whose key is neither NULL nor '' (half up, 2 places)."""
    return _union(
        [
            _feed(spark, data_dir, name).agg(
                F.lit(name).alias("table_name"),
                numbers.percent(F.count_if(_key_present(key)), F.count(F.lit(1))).alias("completeness_score"),
            )
            for name, key in FEED_KEYS
        ]
    )


def uniqueness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: distinct non-NULL keys as a percent of rows (half up, 2 places)."""
    return _union(
        [
            _feed(spark, data_dir, name).agg(
                F.lit(name).alias("table_name"),
                numbers.percent(F.countDistinct(key), F.count(F.lit(1))).alias("uniqueness_score"),
            )
            for name, key in FEED_KEYS
        ]
    )


def _validity_and_latest(name: str) -> tuple[Column, Column]:
    """(row is valid, latest UTC day) expressions of a feed."""
    if name == "retail_orders":
        return money.parse_money("total").isNotNull(), dates.order_day("order_date")
    if name == "kiosk_sales":
        return money.plain_decimal("total").isNotNull(), dates.utc_day(dates.iso_instant("timestamp"))
    return F.coalesce(pay.amount_cents() > 0, F.lit(False)), dates.utc_day(dates.epoch_instant("created"))


def quality_scorecard(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Per feed: key completeness, key uniqueness, amount validity (percentages) and days behind ``as_of``."""
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    rows = []
    for name, key in FEED_KEYS:
        valid, day = _validity_and_latest(name)
        n = F.count(F.lit(1))
        rows.append(
            _feed(spark, data_dir, name).agg(
                F.lit(name).alias("feed"),
                numbers.percent(F.count_if(_key_present(key)), n).alias("completeness"),
                numbers.percent(F.countDistinct(key), n).alias("uniqueness"),
                numbers.percent(F.count_if(valid), n).alias("validity"),
                F.datediff(today, F.max(day)).cast("int").alias("days_behind"),
            )
        )
    return _union(rows)


def reconciliation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of match and duplicate rates across the feeds and the location master."""
    orders = current_orders(spark, data_dir)
    locations = read_table(spark, data_dir, "locations")
    # Rows are counted per id and per venue first, so the joins see each value once.
    per_order = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"))
    order_side = per_order.agg(
        F.sum("_rows").alias("_orders"),
        F.sum(F.when(F.col("order_id").isNotNull() & (F.col("_rows") > 1), F.col("_rows")).otherwise(0)).alias("_dup_rows"),
    )
    names = locations.select(F.col("location_name").alias("venue")).distinct()
    per_venue = orders.groupBy("venue").agg(F.count(F.lit(1)).alias("_rows"))
    venue_hits = per_venue.join(names, "venue", "left_semi").agg(F.coalesce(F.sum("_rows"), F.lit(0)))
    ids = locations.select(F.col("location_id").alias("kiosk_id")).distinct().withColumn("_mapped", F.lit(True))
    per_kiosk = read_table(spark, data_dir, "kiosk_sales").groupBy("kiosk_id").agg(F.count(F.lit(1)).alias("_rows"))
    kiosk_side = per_kiosk.join(ids, "kiosk_id", "left").agg(
        F.sum("_rows").alias("_kiosk"), F.sum(F.when(F.col("_mapped"), F.col("_rows")).otherwise(0)).alias("_kiosk_hits")
    )
    events = pay.with_struct_payload(read_table(spark, data_dir, "payment_events"))
    per_id = (
        events.select(pay.metadata("order_id").alias("order_id"))
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_events"))
    )
    pay_side = per_id.join(per_order, "order_id", "left").agg(
        F.sum("_events").alias("_payments"),
        F.sum(F.when(F.col("_rows").isNotNull(), F.col("_events")).otherwise(0)).alias("_payment_hits"),
    )
    return order_side.select(
        numbers.percent(venue_hits.scalar(), "_orders").alias("venue_match_rate"),
        numbers.percent(kiosk_side.select("_kiosk_hits").scalar(), kiosk_side.select("_kiosk").scalar()).alias(
            "kiosk_map_rate"
        ),
        numbers.percent("_dup_rows", "_orders").alias("duplicate_order_rate"),
        numbers.percent(pay_side.select("_payment_hits").scalar(), pay_side.select("_payments").scalar()).alias(
            "payment_order_match_rate"
        ),
    )


# Key columns under the unique test, and columns under the not-null test.
UNIQUE_TESTS = (
    ("retail_orders", "order_id"),
    ("kiosk_sales", "transaction_id"),
    ("payment_events", "id"),
    ("locations", "location_id"),
    ("products", "product_id"),
    ("meal_plans", "plan_id"),
)
NOT_NULL_TESTS = (
    ("retail_orders", ("order_id", "order_date", "venue", "total", "customer_id", "meal_plan_id")),
    ("kiosk_sales", ("transaction_id", "timestamp", "kiosk_id", "venue_name")),
    ("payment_events", ("id", "type", "data")),
    ("locations", ("location_id", "seating_capacity")),
)


def column_unique_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-NULL key value on more than one row of its whole table (a passing test has no row)."""
    return _union(
        [
            profile.repeated_values(read_table(spark, data_dir, table), column).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences"
            )
            for table, column in UNIQUE_TESTS
        ]
    )


def column_not_null_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL rows per tested column ('' is not NULL); the test passes with none."""
    return _union(
        [
            profile.null_counts(read_table(spark, data_dir, table), columns).select(
                F.lit(table).alias("table_name"),
                "column_name",
                "null_rows",
                (F.col("null_rows") == 0).alias("passed"),
            )
            for table, columns in NOT_NULL_TESTS
        ]
    )
