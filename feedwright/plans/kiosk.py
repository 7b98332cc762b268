"""Jobs over kiosk self-checkout sales (daily JSON exports).

Kiosk time is the ISO ``timestamp`` text read as an instant (no zone means UTC) and
kiosk amount is ``total`` read as a plain decimal; rows either cannot parse become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import dates, files, money, numbers, text
from feedwright.operators import profile
from feedwright.sinks.store import TableStore
from feedwright.sources.feeds import stage_kiosk_frame
from feedwright.sources.tables import read_table


def _kiosk(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kiosk_sales")


def stage_kiosk_sales(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed kiosk rows, one per raw row, written to the ``stg_kiosk_sales`` table and read back."""
    store = store or TableStore.for_run(spark, "stage-kiosk")
    return store.overwrite(stage_kiosk_frame(_kiosk(spark, data_dir)), "stg_kiosk_sales")


def kiosk_basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct transactions, time range, distinct kiosks and venue names."""
    ts = dates.iso_instant("timestamp")
    return _kiosk(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.countDistinct("transaction_id").alias("unique_transactions"),
        F.min(ts).alias("min_timestamp"),
        F.max(ts).alias("max_timestamp"),
        F.countDistinct("kiosk_id").alias("unique_kiosks"),
        F.countDistinct("venue_name").alias("unique_venues"),
    )


def kiosk_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, mean and sample deviation of kiosk amounts read without stripping symbols."""
    return _kiosk(spark, data_dir).agg(*profile.amount_summary(money.plain_decimal("total")))


def kiosk_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing venue (NULL or ''), payment method and customer (NULL only), with percentages."""
    stats = _kiosk(spark, data_dir).agg(
        F.count_if(text.is_missing("venue_name")).alias("null_venue_name"),
        F.count_if(F.col("payment_method").isNull()).alias("null_payment_method"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return stats.select(
        "*",
        numbers.percent("null_venue_name", "total_rows").alias("pct_null_venue"),
        numbers.percent("null_payment_method", "total_rows").alias("pct_null_payment"),
        numbers.percent("null_customer_id", "total_rows").alias("pct_null_customer"),
    )


def kiosk_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per UTC day with the first and last transaction time (unparsed times: a NULL day)."""
    ts = dates.iso_instant("timestamp")
    rows = _kiosk(spark, data_dir).select(ts.alias("ts"))
    return rows.groupBy(dates.utc_day("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("transactions_per_day"),
        F.min("ts").alias("first_transaction"),
        F.max("ts").alias("last_transaction"),
    )


def kiosk_venue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per venue name as written and each one's share of all rows."""
    return profile.value_share(_kiosk(spark, data_dir), "venue_name", "venue_name", "transaction_count")


def kiosk_hourly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per UTC hour of day and each hour's share of all rows."""
    hour = F.hour(dates.iso_instant("timestamp")).cast("int")
    return profile.value_share(_kiosk(spark, data_dir), hour, "hour_of_day", "transaction_count")


def kiosk_master_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per kiosk id as written and whether it equals a location id."""
    return profile.master_check(
        _kiosk(spark, data_dir),
        F.col("kiosk_id").cast("string"),
        "kiosk_id",
        "transaction_count",
        read_table(spark, data_dir, "locations"),
        "location_id",
        "mapping_status",
        "MAPPED",
        "UNMAPPED",
    )


def kiosk_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kiosk file: rows, rows dated before the file's day, how late, and unparsed times."""
    kiosk = _kiosk(spark, data_dir).select(
        "source_file",
        dates.utc_day(dates.iso_instant("timestamp")).alias("day"),
    )
    days_late = F.datediff(files.file_date("source_file"), F.col("day"))
    return kiosk.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(days_late > 0).alias("late_rows"),
        F.max(F.when(days_late > 0, days_late)).cast("int").alias("max_days_late"),
        F.count_if(F.col("day").isNull()).alias("unparsed_times"),
    )


def _first_copy(rows: DataFrame) -> DataFrame:
    """Fold kiosk rows (with first_file and copies) to one row per transaction_id."""
    best = F.min(F.struct("first_file", "timestamp", "kiosk_id", "venue_name", "total"))
    folded = rows.groupBy("transaction_id").agg(best.alias("_r"), F.sum("copies").alias("copies"))
    return folded.select(
        "transaction_id",
        "_r.timestamp",
        "_r.kiosk_id",
        "_r.venue_name",
        "_r.total",
        "_r.first_file",
        F.col("copies").cast("bigint").alias("copies"),
    )


def dedupe_kiosk_transactions(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upsert kiosk rows into ``kiosk_sales_dedup``: one row per transaction from its earliest file.

    The fold (smallest file wins, copies add up) is associative, so files can be
    upserted in any batches and hot transaction ids collapse map-side.
    """
    store = store or TableStore.for_run(spark, "dedupe-kiosk")
    rows = _kiosk(spark, data_dir).select(
        "transaction_id",
        "timestamp",
        "kiosk_id",
        "venue_name",
        "total",
        F.col("source_file").alias("first_file"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    # Counts are kept per file, so a file that is loaded again replaces its own.
    row = F.min(F.struct("timestamp", "kiosk_id", "venue_name", "total")).alias("_r")
    per_file = rows.groupBy("transaction_id", "first_file").agg(row, F.sum("copies").alias("copies"))

    def newest(both: DataFrame) -> DataFrame:
        return both.groupBy("transaction_id", "first_file").agg(F.min("_r").alias("_r"), F.max("copies").alias("copies"))

    held = store.upsert(per_file, "kiosk_sales_copies", newest)
    return store.overwrite(_first_copy(held.select("transaction_id", "first_file", "_r.*", "copies")), "kiosk_sales_dedup")


def transactions_once(kiosk: DataFrame) -> DataFrame:
    """One row per transaction id with its earliest kiosk time, greatest amount and any kiosk id.

    Columns: transaction_id, ts, amount, kiosk_id (trimmed, NULL kept), source_file.
    """
    rows = kiosk.select(
        "transaction_id",
        dates.iso_instant("timestamp").alias("ts"),
        money.plain_decimal("total").alias("amount"),
        F.trim("kiosk_id").alias("kiosk_id"),
        "source_file",
    )
    return rows.groupBy("transaction_id").agg(
        F.min("ts").alias("ts"),
        F.max("amount").alias("amount"),
        F.min_by("kiosk_id", F.struct(F.col("ts").isNull(), "ts", "source_file")).alias("kiosk_id"),
        F.min("source_file").alias("source_file"),
    )


def fiscal_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue per fiscal week (Thursday 04:00 UTC to the next), each transaction once."""
    once = transactions_once(_kiosk(spark, data_dir)).where(F.col("ts").isNotNull())
    return once.groupBy(dates.fiscal_week_start("ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(money.MONEY).alias("revenue"),
    )


# Forecast horizon and history used by the hourly demand forecast.
FORECAST_DAYS = 7


def hourly_demand_forecast(spark: SparkSession, data_dir: str, horizon_days: int = FORECAST_DAYS) -> DataFrame:
    """Expected transactions per kiosk and hour for the days after the data ends.

    Each transaction counts once (earliest parsed time). For every kiosk id (NULL is one),
    the forecast for an hour is the mean count of the same weekday and hour over the observed
    days, hours without sales counting as zero. Columns: kiosk_id, venue (name of the location
    with that id, NULL if there is none), forecast_hour, expected_transactions, history_days
    (how many same-weekday days the mean covers).
    """
    kiosk = _kiosk(spark, data_dir)
    once = transactions_once(kiosk).where(F.col("ts").isNotNull())
    locations = read_table(spark, data_dir, "locations").select(
        F.col("location_id").alias("kiosk_id"), F.col("location_name").alias("venue")
    )
    hourly = once.groupBy("kiosk_id", F.date_trunc("hour", "ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    span = once.agg(F.min(dates.utc_day("ts")).alias("first_day"), F.max(dates.utc_day("ts")).alias("last_day"))
    last_day = span.select("last_day").scalar()
    # Days of the observed span, one row each (hundreds of rows), counted per weekday: 7 rows.
    days = span.select(F.explode(F.sequence("first_day", "last_day")).alias("day"))
    weekday_days = days.groupBy(F.dayofweek("day").alias("dow")).agg(F.count(F.lit(1)).alias("history_days"))
    by_slot = hourly.groupBy(
        "kiosk_id", F.dayofweek("hour").alias("dow"), F.hour("hour").alias("hour_of_day")
    ).agg(F.sum("n").alias("total"))
    # Each kiosk generates its own forecast hours; the grid is the output itself.
    kiosks = hourly.select("kiosk_id").distinct().join(locations, "kiosk_id", "left")
    hours = F.sequence(
        F.to_timestamp(F.date_add(last_day, 1)),
        F.to_timestamp(F.date_add(last_day, horizon_days)) + F.expr("INTERVAL 23 HOURS"),
        F.expr("INTERVAL 1 HOUR"),
    )
    grid = kiosks.select("kiosk_id", "venue", F.explode(hours).alias("forecast_hour")).select(
        "*", F.dayofweek("forecast_hour").alias("dow"), F.hour("forecast_hour").alias("hour_of_day")
    )
    same_slot = (
        F.col("g.kiosk_id").eqNullSafe(F.col("s.kiosk_id"))
        & (F.col("g.dow") == F.col("s.dow"))
        & (F.col("g.hour_of_day") == F.col("s.hour_of_day"))
    )
    out = (
        grid.join(F.broadcast(weekday_days), "dow").alias("g")
        .join(by_slot.alias("s"), same_slot, "left")
        .select(
            "g.kiosk_id",
            "venue",
            "forecast_hour",
            (F.coalesce("total", F.lit(0)) / F.col("history_days")).alias("expected_transactions"),
            F.col("history_days").cast("int").alias("history_days"),
        )
    )
    return out
