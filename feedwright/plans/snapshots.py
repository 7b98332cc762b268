"""Jobs over the history of order exports.

Every export of a campus is cumulative, so successive snapshots say which orders were added,
withdrawn or restated since the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions import money
from feedwright.plans.orders import dated_orders, newest_row_per_order
from feedwright.sinks.store import TableStore
from feedwright.sources.feeds import snapshot_files
from feedwright.sources.tables import read_table


def snapshot_changes(orders: DataFrame) -> DataFrame:
    """Orders that differ between a campus's snapshot and the one before it.

    Each row speaks for its own snapshot and, as the earlier state, for the next one. One
    aggregation per campus, snapshot and order then sees both states. Files without a date
    in their name belong to no snapshot.
    """
    dated = snapshot_files(orders).where(F.col("snapshot_date").isNotNull())
    # One row per campus and day: the window runs over a campus's snapshots.
    days = Window.partitionBy("campus_code").orderBy("snapshot_date")
    neighbours = (
        dated.select("campus_code", "snapshot_date")
        .distinct()
        .select(
            "campus_code",
            "snapshot_date",
            F.lag("snapshot_date").over(days).isNotNull().alias("has_earlier"),
            F.lead("snapshot_date").over(days).alias("next_date"),
        )
    )
    same_campus = F.col("f.campus_code").eqNullSafe(F.col("n.campus_code"))
    per_file = (
        dated.alias("f")
        .join(neighbours.alias("n"), same_campus & (F.col("f.snapshot_date") == F.col("n.snapshot_date")))
        .select("source_file", "f.campus_code", "f.snapshot_date", "has_earlier", "next_date")
    )
    states = F.filter(
        F.array(
            F.when(F.col("has_earlier"), F.struct("snapshot_date", F.lit(True).alias("later"))),
            F.when(F.col("next_date").isNotNull(), F.struct(F.col("next_date").alias("snapshot_date"), F.lit(False).alias("later"))),
        ),
        lambda s: s.isNotNull(),
    )
    rows = orders.select("source_file", "order_id", money.parse_money("total").alias("amount")).join(per_file, "source_file")
    rows = rows.select("campus_code", "order_id", "amount", F.explode(states).alias("state"))
    later = F.col("state.later")
    both = rows.groupBy("campus_code", F.col("state.snapshot_date").alias("snapshot_date"), "order_id").agg(
        F.bool_or(~later).alias("was_there"),
        F.bool_or(later).alias("is_there"),
        F.max(F.when(~later, F.col("amount"))).alias("old_amount"),
        F.max(F.when(later, F.col("amount"))).alias("new_amount"),
    )
    change = (
        F.when(~F.col("was_there"), "ADDED")
        .when(~F.col("is_there"), "REMOVED")
        .when(~F.col("old_amount").eqNullSafe(F.col("new_amount")), "RESTATED")
    )
    out = both.select("campus_code", "snapshot_date", "order_id", change.alias("change"), "old_amount", "new_amount")
    return out.where(F.col("change").isNotNull())


def order_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders added, removed or restated between each campus's successive snapshots."""
    return snapshot_changes(read_table(spark, data_dir, "retail_orders"))


def upsert_orders_incremental(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Apply order snapshots to ``orders_current`` one file day at a time; per day, orders inserted and replaced.

    Days go in ascending order, files without a date first. The counts come from each order's
    first day, not from the table's state, so they are the same when days are applied again.
    """
    store = store or TableStore.for_run(spark, "upsert-orders-daily")
    orders = dated_orders(read_table(spark, data_dir, "retail_orders"), store)
    per_day = store.read("order_files").groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("files"))
    # One step per calendar day: the loop is as long as the feed's history in days.
    for day in per_day.select("snapshot_date").orderBy(F.col("snapshot_date").asc_nulls_first()).collect():
        rows = orders.where(F.col("snapshot_date").eqNullSafe(F.lit(day.snapshot_date).cast("date")))
        store.upsert(rows, "orders_current", newest_row_per_order)

    seen = orders.groupBy("order_id", "snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
    # A null day is the first; it sorts before every date.
    place = F.coalesce("snapshot_date", F.lit("0001-01-01").cast("date"))
    first = seen.groupBy("order_id").agg(F.min(place).alias("place"))
    inserted = first.groupBy("place").agg(F.count(F.lit(1)).alias("inserted"))
    present = seen.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("orders"))
    present = present.withColumn("place", place).join(inserted, "place", "left").withColumn("inserted", F.coalesce("inserted", F.lit(0)))
    days = present.join(per_day.withColumn("place", place).drop("snapshot_date"), "place")
    so_far = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "snapshot_date",
        "files",
        F.col("inserted").cast("bigint").alias("inserted"),
        (F.col("orders") - F.col("inserted")).cast("bigint").alias("replaced"),
        F.sum("inserted").over(so_far).cast("bigint").alias("orders_total"),
    )
