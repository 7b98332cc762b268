"""Streaming payment status: the current state of every payment intent as webhook events arrive.

Each micro-batch keeps its events as its own part of ``payment_events_seen``, then writes the new
status of the intents that these events belong to as its part of ``payment_status``. So the
status is up to date after every batch, and a batch that is run again replaces its own parts.
A redelivered event counts once; the event with the greatest ``created`` (ties: greatest id)
gives the last type and status, whenever it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import payments as pay
from feedwright.session import scratch_folder
from feedwright.sinks.store import TableStore
from feedwright.sources.tables import table_glob

EVENT_SCHEMA = (
    "id string, type string, created bigint, livemode boolean, data struct<object: struct<id: string, "
    "amount: bigint, currency: string, status: string, metadata: struct<order_id: string, "
    "location_id: string, customer_id: string>>>, source_file string"
)
STATUS_SCHEMA = "intent_id string, last_event_type string, last_status string, last_created bigint, event_count bigint, order_id string"


def _seen_fold(rows: DataFrame) -> DataFrame:
    """One row per intent and event id; of copies that differ, the latest counts."""
    best = rows.groupBy("intent_id", "id").agg(F.max(F.struct("created", "type", "status", "order_id")).alias("e"))
    return best.select("id", "intent_id", "e.created", "e.type", "e.status", "e.order_id")


def _status_of(events: DataFrame) -> DataFrame:
    """One row per intent from its distinct events."""
    last = F.max(F.struct("created", "id", "type", "status", "order_id"))
    status = events.groupBy("intent_id").agg(last.alias("l"), F.count(F.lit(1)).alias("event_count"))
    return status.select(
        "intent_id",
        F.col("l.type").alias("last_event_type"),
        F.col("l.status").alias("last_status"),
        F.col("l.created").alias("last_created"),
        "event_count",
        F.col("l.order_id").alias("order_id"),
    )


def apply_status_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Keep the events of one micro-batch that belong to an intent, and bring these intents' status up to date."""
    events = pay.with_struct_payload(batch).select(
        "id",
        pay.intent_id().alias("intent_id"),
        "created",
        "type",
        F.col("data.object.status").alias("status"),
        pay.metadata("order_id").alias("order_id"),
    )
    events = events.where(F.col("intent_id").isNotNull() & F.col("id").isNotNull())
    seen = store.write_batch(_seen_fold(events), "payment_events_seen", batch_id)
    reached = seen.where(F.col("batch_id") == batch_id).select("intent_id")
    store.write_batch(_status_of(_seen_fold(seen.join(reached, "intent_id", "left_semi"))), "payment_status", batch_id)


def current_status(store: TableStore) -> DataFrame:
    """The status of every intent after the last micro-batch."""
    if not store.exists("payment_status"):
        return store.spark.createDataFrame([], STATUS_SCHEMA)
    return store.read_newest("payment_status", ["intent_id"])


def payment_status(spark: SparkSession, source: str, store: TableStore, checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int = 64) -> DataFrame:
    """Run the status stream over everything landed so far, then return the status table."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        reader = reader.option("multiLine", True)
    query = (
        reader.format(fmt)
        .load(source)
        .writeStream.foreachBatch(lambda df, batch_id: apply_status_batch(store, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_status(store)


def stream_payment_status(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Current status of every payment intent from the landed events, read as a stream."""
    store = store or TableStore.for_run(spark, "stream-payment-status")
    return payment_status(spark, table_glob(data_dir, "payment_events"), store, scratch_folder(spark, "stream-ckpt"))
