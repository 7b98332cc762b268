"""Loading landed feed rows into raw tables, repeatably.

* Orders: only each campus's newest snapshot is loaded, into ``orders_raw``; loading a
  newer snapshot replaces that campus's rows.
* Kiosk sales and payment events: every listed non-empty file is loaded into
  ``kiosk_sales_raw`` / ``payment_events_raw`` partitioned by file day. A load rewrites
  the days it touches with every landed file of those days, so rerunning the same
  files, or restarting a load that stopped half way, leaves each file's rows present
  exactly once, and other days stay untouched.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import files
from feedwright.operators import integrity
from feedwright.sinks.store import TableStore
from feedwright.sources.feeds import newest_per_campus, snapshot_files
from feedwright.sources.tables import read_table

# Raw tables written by the standard load, with the landed feed each one takes.
DAILY_TARGETS = (("kiosk_sales_raw", "kiosk_sales"), ("payment_events_raw", "payment_events"))
ORDERS_TARGET = "orders_raw"


def _listed_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Names of listed, non-empty, fully uploaded files of a feed."""
    listing = read_table(spark, data_dir, "landing_files")
    return listing.where(
        (F.col("feed") == feed) & (F.col("size_bytes") > 0) & ~F.col("file_name").endswith(".part")
    ).select(F.col("file_name").alias("source_file"))


def _landed_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Rows of a feed's listed files, with the file_date that each file's name gives."""
    rows = read_table(spark, data_dir, feed)
    # Names are read once per file, not on every row.
    listed = _with_file_day(_listed_files(spark, data_dir, feed).distinct())
    return rows.join(listed, "source_file").select(*rows.columns, "file_date")


def _with_file_day(rows: DataFrame) -> DataFrame:
    return rows if "file_date" in rows.columns else rows.withColumn("file_date", files.file_date("source_file"))


def _newest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each campus's newest listed snapshot, with their campus."""
    orders = read_table(spark, data_dir, "retail_orders")
    listed = snapshot_files(orders).join(_listed_files(spark, data_dir, "retail_orders"), "source_file", "left_semi")
    newest = newest_per_campus(listed).select("source_file", "campus_code")
    return orders.join(F.broadcast(newest), "source_file").select(*orders.columns, "campus_code")


def load_daily_feed(store: TableStore, rows: DataFrame, target: str) -> DataFrame:
    """Write the landed rows of whole file days into ``target``, replacing exactly those days."""
    return store.replace_partitions(_with_file_day(rows), target, ["file_date"])


def load_feeds(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Standard load of orders, kiosk sales and payment events; rows loaded per target and file.

    Feeds load one after another; a failure stops the run and earlier loads stay.
    """
    store = store or TableStore.for_run(spark, "load-feeds")
    loaded = {ORDERS_TARGET: store.replace_groups(_newest_orders(spark, data_dir), ORDERS_TARGET, "campus_code")}
    for target, feed in DAILY_TARGETS:
        loaded[target] = load_daily_feed(store, _landed_rows(spark, data_dir, feed), target)
    counts = None
    for target, table in loaded.items():
        per_file = table.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
        per_file = per_file.select(F.lit(target).alias("target_table"), "source_file", "rows_loaded")
        counts = per_file if counts is None else counts.unionByName(per_file)
    return counts


# Raw feed tables and the feed names their row counts are reported under.
RAW_FEEDS = (
    ("retail_orders", "retail_orders"),
    ("kiosk_sales", "kiosk_sales"),
    ("payment_events", "payment_events"),
    ("plan_swipes", "swipe_report_lines"),
)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per landed file of each raw feed table (report files count their lines)."""
    out = None
    for feed, table in RAW_FEEDS:
        per_file = read_table(spark, data_dir, table).groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
        per_file = per_file.select(F.lit(feed).alias("feed"), "source_file", "row_count")
        out = per_file if out is None else out.unionByName(per_file)
    return out


def reload_days(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Reload the kiosk and payment files whose file day lies in [start, end].

    Rows present after the reload, per target table and file day of the range. Without
    a range, every file day is reloaded.
    """
    integrity.check_range(start, end)
    out = None
    for target, feed in DAILY_TARGETS:
        rows = integrity.in_range(_landed_rows(spark, data_dir, feed), "file_date", start, end)
        inside = integrity.range_condition("file_date", start, end)
        table = store.replace_range(rows, target, "file_date", inside)
        present = integrity.in_range(table, "file_date", start, end).groupBy("file_date").agg(
            F.count(F.lit(1)).alias("rows_present")
        )
        present = present.select(F.lit(target).alias("target_table"), "file_date", "rows_present")
        out = present if out is None else out.unionByName(present)
    return out


def reload_days_idempotent(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Restart a stopped daily load for [start, end]: each file's rows end up present exactly once."""
    store = store or TableStore.for_run(spark, "reload-days")
    return reload_days(spark, data_dir, store, start, end)


def missing_daily_files(spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Campus days whose kiosk, payment or dining-hall report file is absent ('MISSING') or zero bytes ('EMPTY').

    Every campus of the location master expects one kiosk and one payment file a day,
    every dining hall one report a day. Without a range, the listing's first to last
    file day is checked.
    """
    listing = read_table(spark, data_dir, "landing_files").select("file_name", "size_bytes")
    lo, hi = integrity.day_bounds(
        listing.select(files.file_date("file_name").alias("d")), "d", start, end
    )
    locations = read_table(spark, data_dir, "locations")
    campuses = locations.select(F.col("campus_code").alias("subject")).distinct()
    halls = locations.where(F.col("category") == "Dining Hall").select(F.col("location_id").alias("subject")).distinct()
    subjects = (
        campuses.select("subject", F.explode(F.array(F.lit("kiosk_sales"), F.lit("payment_events"))).alias("feed"))
        .unionByName(halls.select("subject", F.lit("plan_swipes").alias("feed")))
    )
    # Every subject generates its own days of the range: the expected files themselves.
    expected = subjects.select("feed", "subject", F.explode(integrity.days_between(lo, hi)).alias("file_date"))
    name = F.when(F.col("feed") == "kiosk_sales", files.expected_file_name("kiosk_sales", "subject", "file_date"))
    name = name.when(F.col("feed") == "payment_events", files.expected_file_name("payment_events", "subject", "file_date"))
    name = name.otherwise(files.expected_file_name("plan_swipes", "subject", "file_date"))
    checked = expected.withColumn("file_name", name).join(listing, "file_name", "left")
    status = F.when(F.col("size_bytes").isNull(), "MISSING").when(F.col("size_bytes") == 0, "EMPTY")
    return checked.select("feed", "subject", "file_date", status.alias("status")).where(F.col("status").isNotNull())
