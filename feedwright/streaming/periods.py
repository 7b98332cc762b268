"""Busy periods of kiosks: stretches of sales with no half hour between them, as sales stream in.

Each micro-batch adds what it says about its transactions as its own part of ``period_sales``. Then the
periods of the locations that it reaches are formed anew, since a late sale can lengthen a period or
join two. They are written as a part of ``busy_periods``, and a location's newest part holds; files of
other locations stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions import money
from feedwright.plans.sales import kiosk_locations
from feedwright.session import scratch_folder
from feedwright.sinks.store import TableStore
from feedwright.sources.feeds import stage_kiosk_frame
from feedwright.sources.tables import read_table, table_glob
from feedwright.streaming.kiosk import kiosk_stream

QUIET_SECONDS = 30 * 60
PERIODS = "location_id string, period_start timestamp, period_end timestamp, transactions long, revenue decimal(18,2)"


def _once(rows: DataFrame) -> DataFrame:
    """One row per transaction; each column is taken alone."""
    return rows.groupBy("transaction_id").agg(F.min("ts").alias("ts"), F.min("location_id").alias("location_id"), F.max("amount").alias("amount"))


def periods(sales: DataFrame) -> DataFrame:
    """Stretches of sales of one location that are less than half an hour apart."""
    in_order = Window.partitionBy("location_id").orderBy("ts", "transaction_id")
    seconds = lambda c: F.unix_micros(c)
    quiet = seconds(F.col("ts")) - seconds(F.lag("ts").over(in_order)) >= QUIET_SECONDS * 1_000_000
    marked = sales.withColumn("begins", F.coalesce(quiet, F.lit(True)).cast("int")).withColumn("period", F.sum("begins").over(in_order))
    return marked.groupBy("location_id", "period").agg(
        F.min("ts").alias("period_start"), F.max("ts").alias("period_end"), F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(money.MONEY).alias("revenue")
    ).drop("period")


def apply_period_batch(store: TableStore, locations: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Keep a micro-batch's transactions and form the periods of the locations that it reaches."""
    rows = stage_kiosk_frame(batch)
    found = kiosk_locations(rows, locations).select(F.col("kiosk_id").alias("_kiosk"), F.col("venue_name").alias("_venue"), "location_id")
    same = F.col("kiosk_id").eqNullSafe(F.col("_kiosk")) & F.col("venue_name").eqNullSafe(F.col("_venue"))
    store.write_batch(_once(rows.join(found, same, "left")), "period_sales", batch_id)
    seen = store.read("period_sales")
    # A transaction's copy can move it from one location to another; both are reached.
    moved = seen.join(seen.where(F.col("batch_id") == batch_id).select("transaction_id"), "transaction_id", "left_semi")
    reached = moved.where("location_id IS NOT NULL").select("location_id").distinct()
    sales = _once(seen.where(F.col("batch_id") <= batch_id)).where("ts IS NOT NULL").join(reached, "location_id", "left_semi")
    # A location that has lost its last sale gets an empty row in place of its periods.
    store.write_batch(reached.join(periods(sales), "location_id", "left"), "busy_periods", batch_id)


def busy_periods(spark: SparkSession, source: str, locations: DataFrame, store: TableStore, checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int = 64) -> DataFrame:
    """Take in what has landed and return the periods of all locations."""
    stream = kiosk_stream(spark, source, fmt, max_files_per_trigger)
    query = stream.writeStream.foreachBatch(lambda df, batch_id: apply_period_batch(store, locations, df, batch_id))
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    if not store.exists("busy_periods"):
        return spark.createDataFrame([], PERIODS)
    return store.read_newest("busy_periods", ["location_id"]).where("period_start IS NOT NULL")


def stream_kiosk_busy_periods(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Each kiosk's stretches of sales without 30 quiet minutes, late sales included."""
    store = store or TableStore.for_run(spark, "stream-periods")
    locations = read_table(spark, data_dir, "locations")
    return busy_periods(spark, table_glob(data_dir, "kiosk_sales"), locations, store, scratch_folder(spark, "stream-ckpt"))
