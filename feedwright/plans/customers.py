"""Jobs about customers: recovered payments, retention and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import dates, files, text
from feedwright.functions import payments as pay
from feedwright.operators.following import next_rows
from feedwright.plans.orders import venue_matches
from feedwright.plans.payments import ledger
from feedwright.sources.feeds import current_orders, stage_orders_frame
from feedwright.sources.tables import read_table

FIRST_DAY = "2020-01-01"  # earlier order dates are typing errors
# log2 of a distinct sketch's registers: a standard error below one percent.
SKETCH_BITS = 14


def recoveries(events: DataFrame) -> DataFrame:
    """Each failed payment with the same customer's next successful one, however much later.

    A payment failed if nothing was paid and an event says so. The next payment is the one that
    began first after the earliest such event; of several at one time, the smallest id.
    """
    payments = ledger(events).select("intent_id", text.trim_to_null("customer_id").alias("customer_id"), "paid_cents", "first_created")
    failures = events.where((F.col("type") == pay.FAILED) & pay.intent_id().isNotNull()).groupBy(pay.intent_id().alias("intent_id"))
    failures = failures.agg(dates.epoch_instant(F.min("created")).alias("failed_at"), F.max(pay.amount_cents()).alias("failed_cents"))
    failed = payments.where("paid_cents = 0").join(failures, "intent_id").select("intent_id", "customer_id", "failed_at", "failed_cents")
    paid = payments.where("paid_cents > 0").withColumn("failed_at", F.col("first_created"))
    found = next_rows(failed, paid, key="customer_id", at="failed_at", prefer="intent_id")
    return found.select(
        "intent_id",
        "customer_id",
        "failed_at",
        "failed_cents",
        F.col("next.intent_id").alias("next_intent_id"),
        F.col("next.first_created").alias("next_created"),
        F.col("next.paid_cents").alias("next_paid_cents"),
    )


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every failed card payment, the same customer's next successful one."""
    return recoveries(pay.with_struct_payload(read_table(spark, data_dir, "payment_events")))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each campus and first week order again in each later week.

    Orders without a customer, or dated before 2020 or after their export, are left out.
    """
    orders = stage_orders_frame(current_orders(spark, data_dir)).where("customer_id IS NOT NULL")
    credible = F.col("order_date").between(F.lit(FIRST_DAY).cast("date"), files.file_date("source_file"))
    campus = files.campus_code("source_file", "retail_orders")
    weeks = orders.where(credible).select(campus.alias("campus_code"), "customer_id", dates.week_of(F.col("order_date")).alias("week")).distinct()
    first = weeks.groupBy("campus_code", "customer_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    later = F.explode(F.transform("weeks", lambda w: (F.datediff(w, F.col("cohort_week")) / 7).cast("int")))
    active = first.select("campus_code", "cohort_week", later.alias("weeks_later")).groupBy("campus_code", "cohort_week", "weeks_later")
    active = active.agg(F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort ordered in its first week.
    size = active.where("weeks_later = 0").select("campus_code", "cohort_week", F.col("customers").alias("cohort_size"))
    same = F.col("a.campus_code").eqNullSafe(F.col("s.campus_code")) & (F.col("a.cohort_week") == F.col("s.cohort_week"))
    return active.alias("a").join(size.alias("s"), same).select(
        "a.campus_code", "a.cohort_week", "weeks_later", "cohort_size", "customers", (100 * F.col("customers") / F.col("cohort_size")).alias("retention_pct")
    )


def customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows and customers per campus, kind of venue and week, with all subtotals.

    The finest groups keep a distinct sketch of their customers, and every subtotal merges
    sketches, so orders are read and shuffled once. Customer numbers are within five percent.
    """
    orders = current_orders(spark, data_dir)
    locations = read_table(spark, data_dir, "locations")
    kinds = locations.groupBy("location_id").agg(F.min("subcategory").alias("subcategory"))
    venues = venue_matches(orders, locations).join(kinds, "location_id", "left").select("venue", "subcategory")
    rows = stage_orders_frame(orders).select(
        files.campus_code("source_file", "retail_orders").alias("campus_code"), "venue", dates.week_of(F.col("order_date")).alias("week_start"), "customer_id"
    )
    keys = ["campus_code", "subcategory", "week_start"]
    finest = rows.join(venues, "venue", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_rows"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
    )
    flags = [F.grouping(key).cast("boolean").alias(name) for key, name in zip(keys, ("all_campuses", "all_subcategories", "all_weeks"))]
    out = finest.cube(*keys).agg(
        *flags, F.sum("order_rows").alias("order_rows"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers")
    )
    return out.where("order_rows IS NOT NULL").select(*keys, "all_campuses", "all_subcategories", "all_weeks", "order_rows", "customers")
