"""Streams that act when something does not happen: payments that stay open, charges that nobody confirms.

Each micro-batch takes the state that the one before it left, adds its events, and reports what can
no longer change. Time is measured by the events themselves: the *horizon* lies three days behind
the latest event seen, and files may bring events until then. What lies before it is decided, reported
once and forgotten, also if nothing more arrives for it. The state holds only events that are still
open. It is stored per batch, so a stream that was stopped goes on from its last complete batch, and a
batch that runs again finds the same state and replaces its own reports.

Files must arrive in the order of their days, give or take two days. A run takes all files that have
landed since the last one as one micro-batch, so no file of it can be late for another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import dates
from feedwright.functions import payments as pay
from feedwright.session import scratch_folder
from feedwright.sinks.store import TableStore
from feedwright.sources.tables import table_glob
from feedwright.streaming.payments import EVENT_SCHEMA

DAY = 24 * 3600
LATENESS = 3 * DAY  # how far the horizon lies behind the latest event, in seconds
HOUR = 3600

Step = Callable[[DataFrame, DataFrame, int | None, int | None], tuple[DataFrame, DataFrame]]


def watch(stream: DataFrame, store: TableStore, name: str, schema: str, step: Step, checkpoint: str) -> None:
    """Run ``step`` on everything that has landed since the last run.

    It gets the state (with columns ``schema``), the new events and the horizon before and after
    them, and returns the new state and the reports, which go to table ``name``.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        clock = store.handed_on(f"{name}_clock", batch_id, "latest long").first()
        latest = batch.agg(F.max("created")).first()[0]
        latest = max((x for x in (clock and clock.latest, latest) if x is not None), default=None)
        before, after = (x and x - LATENESS for x in (clock and clock.latest, latest))
        state, reports = step(store.handed_on(f"{name}_open", batch_id, schema), batch, before, after)
        store.write_batch(reports, name, batch_id)
        store.hand_on(state, f"{name}_open", batch_id)
        store.hand_on(batch.sparkSession.createDataFrame([(latest,)], "latest long"), f"{name}_clock", batch_id)

    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def all_reports(store: TableStore, name: str, schema: str) -> DataFrame:
    """The reports of all batches so far."""
    return store.read(name).drop("batch_id") if store.exists(name) else store.spark.createDataFrame([], schema)


def event_stream(spark: SparkSession, source: str) -> DataFrame:
    """Webhook events as they land. No limit on the files of a batch: see the module's description."""
    return pay.with_struct_payload(spark.readStream.schema(EVENT_SCHEMA).parquet(source))


def before_horizon(at: Column, horizon: int | None) -> Column:
    return F.lit(False) if horizon is None else at < horizon


OPEN_PAYMENTS = "intent_id string, opened long, paid long, failed long, latest long"


def unsettled_step(state: DataFrame, batch: DataFrame, before: int | None, after: int | None) -> tuple[DataFrame, DataFrame]:
    """Add events to the open payments; report those whose 24 hours ended before the horizon without success."""
    at = F.col("created")
    first = lambda kind: F.min(F.when(F.col("type") == kind, at))
    # Events of payments that were decided in an earlier batch change nothing.
    events = batch.where(pay.intent_id().isNotNull() & ~before_horizon(at + DAY, before))
    new = events.groupBy(pay.intent_id().alias("intent_id")).agg(
        first(pay.CREATED).alias("opened"), first(pay.SUCCEEDED).alias("paid"), first(pay.FAILED).alias("failed"), F.max(at).alias("latest")
    )
    payments = state.unionByName(new).groupBy("intent_id").agg(
        *[F.min(c).alias(c) for c in ("opened", "paid", "failed")], F.max("latest").alias("latest")
    )
    due = F.col("opened") + DAY
    # A payment whose opening is unknown is kept until it could no longer arrive.
    decided = before_horizon(F.coalesce(due, "latest"), after)
    in_time = lambda c: F.coalesce(F.col(c) <= due, F.lit(False))
    late = payments.where(decided & due.isNotNull() & ~in_time("paid"))
    reports = late.select("intent_id", dates.epoch_instant("opened").alias("opened_at"), in_time("failed").alias("failed"))
    return payments.where(~decided), reports


def unsettled_payments(spark: SparkSession, source: str, store: TableStore, checkpoint: str) -> DataFrame:
    """Take in what has landed and return all reports so far."""
    watch(event_stream(spark, source), store, "unsettled_payments", OPEN_PAYMENTS, unsettled_step, checkpoint)
    return all_reports(store, "unsettled_payments", "intent_id string, opened_at timestamp, failed boolean")


def stream_unsettled_payments(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Card payments that had not succeeded 24 hours after they were opened, each reported once."""
    store = store or TableStore.for_run(spark, "stream-unsettled")
    return unsettled_payments(spark, table_glob(data_dir, "payment_events"), store, scratch_folder(spark, "stream-ckpt"))


OPEN_EVENTS = "is_payment boolean, id string, intent_id string, created long, amount long, paired boolean"


def confirmations(events: DataFrame, horizon: int | None) -> tuple[DataFrame, DataFrame]:
    """Reports on the events whose partners must have arrived by ``horizon``, and the events left open.

    A pair is reported with the earlier of its events; the later one stays open, marked as paired.
    """
    final = before_horizon(F.col("created") + HOUR, horizon)
    side = lambda kind, name: events.where(F.col("is_payment") == kind).select(*[F.col(c).alias(f"{name}_{c}") for c in ("id", "intent_id", "created", "amount")])
    near = F.abs(F.col("c_created") - F.col("p_created")) <= HOUR
    pairs = side(True, "p").join(side(False, "c"), (F.col("p_intent_id") == F.col("c_intent_id")) & near)
    pairs = pairs.where(before_horizon(F.least("p_created", "c_created") + HOUR, horizon))
    ends = pairs.select(F.explode(F.array(*[F.struct(F.lit(kind).alias("is_payment"), F.col(c).alias("id")) for kind, c in ((True, "p_id"), (False, "c_id"))])).alias("e"))
    marked = events.join(ends.select("e.*", F.lit(True).alias("now")).distinct(), ["is_payment", "id"], "left")
    marked = marked.withColumn("paired", F.col("paired") | F.col("now").isNotNull()).drop("now")
    alone = marked.where(final & ~F.col("paired"))
    none = F.lit(None)
    reports = pairs.select(
        F.col("p_intent_id").alias("intent_id"),
        F.col("p_id").alias("payment_event_id"),
        F.col("c_id").alias("charge_event_id"),
        (F.col("c_created") - F.col("p_created")).alias("seconds_apart"),
        (F.col("c_amount") - F.col("p_amount")).alias("difference_cents"),
    ).unionByName(
        alone.select(
            "intent_id",
            F.when(F.col("is_payment"), F.col("id")).alias("payment_event_id"),
            F.when(~F.col("is_payment"), F.col("id")).alias("charge_event_id"),
            none.cast("long").alias("seconds_apart"),
            none.cast("long").alias("difference_cents"),
        )
    )
    return reports, marked.where(~final).select(*events.columns)


def confirmation_step(state: DataFrame, batch: DataFrame, before: int | None, after: int | None) -> tuple[DataFrame, DataFrame]:
    """Add events of both streams, each event id once, and report what no partner can change any more."""
    new = batch.where(~before_horizon(F.col("created") + HOUR, before)).select(*[c.split()[0] for c in OPEN_EVENTS.split(", ")])
    events = state.unionByName(new).groupBy("is_payment", "id").agg(
        F.min("intent_id").alias("intent_id"), F.min("created").alias("created"), F.max("amount").alias("amount"), F.bool_or("paired").alias("paired")
    )
    reports, still_open = confirmations(events, after)
    return still_open, reports


def charge_confirmations(spark: SparkSession, payments: str, charges: str, store: TableStore, checkpoint: str) -> DataFrame:
    """Take in what has landed in both streams; return all reports, and the open events as they stand now."""

    def side(source: str, kind: str, is_payment: bool) -> DataFrame:
        events = event_stream(spark, source).where((F.col("type") == kind) & pay.intent_id().isNotNull())
        return events.select(
            F.lit(is_payment).alias("is_payment"), "id", pay.intent_id().alias("intent_id"), "created", pay.amount_cents().alias("amount"), F.lit(False).alias("paired")
        )

    both = side(payments, pay.SUCCEEDED, True).unionByName(side(charges, pay.CHARGED, False))
    watch(both, store, "charge_confirmations", OPEN_EVENTS, confirmation_step, checkpoint)
    waiting, _ = confirmations(store.last_handed_on("charge_confirmations_open", OPEN_EVENTS), 1 << 60)
    return all_reports(store, "charge_confirmations", waiting.schema.simpleString()[7:-1]).unionByName(waiting)


def stream_charge_confirmation(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Succeeded card payments with their charge events within an hour, and both kinds that stay alone."""
    store = store or TableStore.for_run(spark, "stream-charges")
    source = table_glob(data_dir, "payment_events")
    return charge_confirmations(spark, source, source, store, scratch_folder(spark, "stream-ckpt"))
