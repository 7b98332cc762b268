"""Streaming kiosk jobs: ingest landed kiosk files, and hourly volume per kiosk.

Both read kiosk files with Structured Streaming and keep the rows of each micro-batch as a
part of a table in a ``TableStore``:

* a micro-batch only writes its own part, and one that is run again after a failure replaces
  that part;
* readers fold the parts by transaction id (smallest file wins; earliest time, greatest
  amount), so late rows and re-exported copies count once, whichever batch carries them;
* the stream's checkpoint records which files were taken, so a restarted job resumes
  without losing or repeating files. A store belongs to one such checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import dates, money
from feedwright.session import scratch_folder
from feedwright.sinks.store import TableStore
from feedwright.sources.tables import table_glob

KIOSK_SCHEMA = (
    "transaction_id bigint, timestamp string, kiosk_id string, venue_name string, total string, "
    "payment_method string, customer_id string, source_file string"
)
HOURLY_SCHEMA = "kiosk_id string, hour_start timestamp, transactions bigint, revenue decimal(18,2)"


def kiosk_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int = 64) -> DataFrame:
    """A stream of raw kiosk rows from files landing under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(KIOSK_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        reader = reader.option("multiLine", True)
    return reader.format(fmt).load(source)


def _typed(batch: DataFrame) -> DataFrame:
    return batch.select(
        "transaction_id",
        dates.iso_instant("timestamp").alias("ts"),
        "kiosk_id",
        "venue_name",
        money.plain_decimal("total").alias("amount"),
        "source_file",
        "timestamp",
    )


def _keep_first_file(rows: DataFrame) -> DataFrame:
    """One row per transaction: the copy in the smallest source file."""
    best = rows.groupBy("transaction_id").agg(F.min(F.struct("source_file", "ts", "kiosk_id", "venue_name", "amount")).alias("r"))
    return best.select("transaction_id", "r.ts", "r.kiosk_id", "r.venue_name", "r.amount", "r.source_file")


def apply_ingest_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Keep one micro-batch: rows without a readable time in quarantine, one row per transaction of the rest."""
    typed = _typed(batch)
    quarantine = typed.where(F.col("ts").isNull()).select(
        "transaction_id",
        F.col("timestamp").alias("raw_timestamp"),
        "kiosk_id",
        "source_file",
        F.lit("unparsed_timestamp").alias("reason"),
    )
    store.write_batch(quarantine, "kiosk_quarantine", batch_id)
    store.write_batch(_keep_first_file(typed.where(F.col("ts").isNotNull())), "kiosk_transactions", batch_id)


def ingest_kiosk(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int = 64,
) -> DataFrame:
    """Run the ingest stream over everything landed so far, then return all transactions."""
    query = (
        kiosk_stream(spark, source, fmt, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: apply_ingest_batch(store, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _keep_first_file(store.read("kiosk_transactions"))


def stream_kiosk_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Ingest the landed kiosk rows as a stream: typed, one row per transaction, bad times quarantined."""
    store = store or TableStore.for_run(spark, "stream-kiosk-ingest")
    return ingest_kiosk(spark, table_glob(data_dir, "kiosk_sales"), store, scratch_folder(spark, "stream-ckpt"))


def _once_fold(rows: DataFrame) -> DataFrame:
    """One row per transaction: earliest time, greatest amount, and the earliest known kiosk id with its time."""
    best = rows.groupBy("transaction_id").agg(
        F.min("ts").alias("ts"),
        F.max("amount").alias("amount"),
        F.min(F.when(F.col("kiosk_ts").isNotNull() & F.col("kiosk_id").isNotNull(), F.struct("kiosk_ts", "kiosk_id"))).alias("at"),
    )
    return best.select("transaction_id", "ts", "amount", "at.kiosk_ts", "at.kiosk_id")


def _by_hour(sightings: DataFrame, sign: int) -> DataFrame:
    """What transactions add to their kiosk's hour, or take from it if ``sign`` is -1."""
    once = _once_fold(sightings).where(F.col("ts").isNotNull())
    return once.select(
        "kiosk_id",
        F.date_trunc("hour", "ts").alias("hour_start"),
        F.lit(sign).alias("transactions"),
        F.when(F.col("amount").isNotNull(), sign).otherwise(0).alias("priced"),
        (F.col("amount") if sign > 0 else -F.col("amount")).alias("revenue"),
    )


def _summed_hours(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("transactions", "priced", "revenue")]
    return rows.groupBy("kiosk_id", "hour_start").agg(*sums)


def apply_hourly_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Keep what one micro-batch says about its transactions, and what that changes in the hours they fall in.

    A late copy can change the amount, hour or kiosk of a transaction that was counted before:
    its earlier share is taken out again. Hours without such transactions are left alone.
    """
    rows = _typed(batch).select("transaction_id", "ts", "amount", F.col("ts").alias("kiosk_ts"), F.trim("kiosk_id").alias("kiosk_id"))
    seen = store.write_batch(_once_fold(rows), "kiosk_sightings", batch_id)
    now = F.col("batch_id") == batch_id
    reached = seen.where(now).select(F.col("transaction_id").alias("_reached"))
    known = seen.join(reached, F.col("transaction_id").eqNullSafe(F.col("_reached")), "left_semi")
    changes = _summed_hours(_by_hour(known, 1).unionByName(_by_hour(known.where(~now), -1)))
    store.write_batch(changes.where("transactions != 0 OR priced != 0 OR revenue != 0"), "kiosk_hourly", batch_id)


def hourly_windows(store: TableStore) -> DataFrame:
    """Transactions and revenue per kiosk and hour after the last micro-batch."""
    if not store.exists("kiosk_hourly"):
        return store.spark.createDataFrame([], HOURLY_SCHEMA)
    hours = _summed_hours(store.read("kiosk_hourly")).where("transactions > 0")
    return hours.select("kiosk_id", "hour_start", "transactions", F.when(F.col("priced") > 0, F.col("revenue")).cast(money.MONEY).alias("revenue"))


def hourly_kiosk_volume(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int = 64
) -> DataFrame:
    """Run the hourly volume stream over everything landed so far, then return the hourly table."""
    query = (
        kiosk_stream(spark, source, fmt, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: apply_hourly_batch(store, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return hourly_windows(store)


def stream_hourly_kiosk_volume(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Streaming hourly transactions and revenue per kiosk, each transaction once, late rows included."""
    store = store or TableStore.for_run(spark, "stream-kiosk-hourly")
    return hourly_kiosk_volume(spark, table_glob(data_dir, "kiosk_sales"), store, scratch_folder(spark, "stream-ckpt"))
