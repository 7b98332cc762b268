"""Jobs over retail order exports.

All jobs read "current orders": the rows of each campus's newest cumulative snapshot
(``sources.feeds.current_orders``); ``upsert_orders`` alone folds every snapshot.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions import dates, files, money, numbers, text
from feedwright.operators import profile, ranking
from feedwright.sinks.store import TableStore
from feedwright.sources.feeds import current_orders, snapshot_files, stage_orders_frame
from feedwright.sources.tables import ORDER_COLUMNS, read_table

# Percentiles reported by the amount profile.
AMOUNT_PERCENTILES = {"p25": 0.25, "p50_median": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
# Rank accuracy of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# Business-rule limits on order amounts and dates.
LARGE_AMOUNT = 1000
OLDEST_VALID_DAY = date(2020, 1, 1)


def _as_of(as_of) -> F.Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def latest_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campus's newest cumulative order snapshot, rows unchanged."""
    return current_orders(spark, data_dir).select(*ORDER_COLUMNS)


def stage_orders(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed staging of current orders, written to the ``stg_orders`` table and read back."""
    store = store or TableStore.for_run(spark, "stage-orders")
    return store.overwrite(stage_orders_frame(current_orders(spark, data_dir)), "stg_orders")


def orders_basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct order ids and venues, and the range of parsed order days."""
    orders = current_orders(spark, data_dir)
    day = dates.order_day("order_date")
    return orders.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("order_id").alias("unique_orders"),
        F.min(day).alias("min_date"),
        F.max(day).alias("max_date"),
        F.countDistinct("venue").alias("unique_venues"),
    )


def orders_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, mean and sample deviation of parsed order amounts."""
    amount = money.parse_money("total")
    return current_orders(spark, data_dir).agg(*profile.amount_summary(amount))


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 25th, 50th, 75th, 95th and 99th percentiles of order amounts (mergeable sketch)."""
    amount = money.parse_money("total")
    qs = list(AMOUNT_PERCENTILES.values())
    approx = current_orders(spark, data_dir).agg(
        F.percentile_approx(amount, qs, PERCENTILE_ACCURACY).alias("q")
    )
    return approx.select(*[F.get("q", i).cast(money.MONEY).alias(name) for i, name in enumerate(AMOUNT_PERCENTILES)])


def orders_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or '') customer and meal-plan ids, as counts and percentages."""
    stats = current_orders(spark, data_dir).agg(
        F.count_if(text.is_missing("customer_id")).alias("null_customer_id"),
        F.count_if(text.is_missing("meal_plan_id")).alias("null_meal_plan_id"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return stats.select(
        "*",
        numbers.percent("null_customer_id", "total_rows").alias("pct_null_customer"),
        numbers.percent("null_meal_plan_id", "total_rows").alias("pct_null_meal_plan"),
    )


def column_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL rate of every raw order column ('' is a value), from one scan."""
    orders = current_orders(spark, data_dir)
    nulls = profile.null_counts(orders, ORDER_COLUMNS)
    return nulls.select(
        "column_name",
        F.col("total_rows").alias("total"),
        F.col("null_rows").alias("null_count"),
        numbers.percent("null_rows", "total_rows").alias("pct_null"),
    )


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent order-date texts, each labelled with its format."""
    counts = current_orders(spark, data_dir).groupBy("order_date").agg(F.count(F.lit(1)).alias("frequency"))
    top = counts.orderBy(F.col("frequency").desc(), F.col("order_date").asc_nulls_last()).limit(10)
    return top.select("order_date", "frequency", dates.date_format_label("order_date").alias("date_format"))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on more than one current row (NULL a group), with their row counts."""
    return profile.duplicates(current_orders(spark, data_dir), "order_id")


def venue_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw venue spellings with their matching key."""
    venues = current_orders(spark, data_dir).select("venue").distinct()
    return venues.select("venue", text.venue_key("venue").alias("normalized_venue_name"))


def venue_master_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per raw venue spelling and whether it exactly equals a location name."""
    return profile.master_check(
        current_orders(spark, data_dir),
        "venue",
        "venue",
        "order_count",
        read_table(spark, data_dir, "locations"),
        "location_name",
        "in_master",
        "IN MASTER",
        "NOT IN MASTER",
    )


def venue_matches(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Each distinct non-NULL venue spelling of ``orders`` with its order count, match type and location.

    The first match that applies wins: 'EXACT' (equals a location name), 'ID' (trimmed
    text equals a location id), 'KEY' (the key matches one distinct location name),
    'AMBIGUOUS' (several names share the key) or 'NONE'. Spellings are counted first,
    so only distinct spellings meet the (size-checked) master lookups.
    """
    locations = locations.select("location_id", "location_name")
    venues = orders.where(F.col("venue").isNotNull()).groupBy("venue").agg(F.count(F.lit(1)).alias("order_count"))
    by_name = locations.groupBy(F.col("location_name").alias("venue")).agg(
        F.countDistinct("location_id").alias("_name_ids"), F.min("location_id").alias("_name_id")
    )
    by_id = locations.select(F.col("location_id").alias("_trimmed"), F.col("location_id").alias("_id_match")).distinct()
    by_key = locations.groupBy(text.venue_key("location_name").alias("_key")).agg(
        F.countDistinct("location_name").alias("_key_names"),
        F.countDistinct("location_id").alias("_key_ids"),
        F.min("location_id").alias("_key_id"),
    )
    out = (
        venues.withColumn("_trimmed", F.trim("venue"))
        .withColumn("_key", text.venue_key("venue"))
        .join(by_name, "venue", "left")
        .join(by_id, "_trimmed", "left")
        .join(by_key, "_key", "left")
    )
    match = (
        F.when(F.col("_name_ids").isNotNull(), "EXACT")
        .when(F.col("_id_match").isNotNull(), "ID")
        .when(F.col("_key_names") == 1, "KEY")
        .when(F.col("_key_names") > 1, "AMBIGUOUS")
        .otherwise("NONE")
    )
    location = (
        F.when(F.col("_name_ids").isNotNull(), F.when(F.col("_name_ids") == 1, F.col("_name_id")))
        .when(F.col("_id_match").isNotNull(), F.col("_id_match"))
        .when(F.col("_key_names") == 1, F.when(F.col("_key_ids") == 1, F.col("_key_id")))
    )
    return out.select("venue", "order_count", match.alias("match_type"), location.alias("location_id"))


def venue_key_master_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every raw venue spelling to a location by exact name, location id, or normalised key."""
    return venue_matches(current_orders(spark, data_dir), read_table(spark, data_dir, "locations"))


def location_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per location and order day, venue spellings resolved to locations.

    Current order rows (repeats included) are dated by order day and valued by parsed
    amount; rows without an order day are left out. A spelling resolves through
    ``venue_matches``; unresolved spellings (and missing venues) form the NULL location.
    Columns: location_id, location_name, category, date, order_rows, revenue (NULL when
    no row has an amount).
    """
    orders = current_orders(spark, data_dir)
    locations = read_table(spark, data_dir, "locations")
    resolved = venue_matches(orders, locations).select("venue", "location_id")
    days = orders.select("venue", dates.order_day("order_date").alias("date"), money.parse_money("total").alias("amount"))
    per_venue_day = days.where(F.col("date").isNotNull()).groupBy("venue", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    per_location = (
        # Both sides are aggregates (venue-days, venues): adaptive execution picks the join.
        per_venue_day.join(resolved, "venue", "left")
        .groupBy("location_id", "date")
        .agg(F.sum("n").cast("bigint").alias("order_rows"), F.sum("amount").cast(money.MONEY).alias("revenue"))
    )
    names = locations.groupBy("location_id").agg(F.min("location_name").alias("location_name"), F.min("category").alias("category"))
    out = per_location.join(names, "location_id", "left")
    return out.select("location_id", "location_name", "category", "date", "order_rows", "revenue")


def order_plan_master_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per meal-plan id: 'MISSING', 'IN MASTER' or 'NOT IN MASTER'."""
    checked = profile.master_check(
        current_orders(spark, data_dir),
        "meal_plan_id",
        "meal_plan_id",
        "order_count",
        read_table(spark, data_dir, "meal_plans"),
        "plan_id",
        "status",
        "IN MASTER",
        "NOT IN MASTER",
    )
    return checked.withColumn(
        "status", F.when(text.is_missing("meal_plan_id"), F.lit("MISSING")).otherwise(F.col("status"))
    )


def business_rule_violations(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Orders breaking each rule: negative amount, amount above 1000, day after ``as_of``, day before 2020.

    ``as_of`` defaults to today (UTC).
    """
    amount = money.parse_money("total")
    day = dates.order_day("order_date")
    return current_orders(spark, data_dir).agg(
        F.count_if(amount < 0).alias("negative_amounts"),
        F.count_if(amount > LARGE_AMOUNT).alias("very_large_amounts"),
        F.count_if(day > _as_of(as_of)).alias("future_dates"),
        F.count_if(day < F.lit(OLDEST_VALID_DAY)).alias("very_old_dates"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def rank_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current order row with an amount, numbered 1..n by amount descending, ties by order id."""
    rows = current_orders(spark, data_dir).select("order_id", money.parse_money("total").alias("amount"))
    rows = rows.where(F.col("amount").isNotNull())
    ranked = ranking.global_row_numbers(rows, [F.col("amount").desc(), F.col("order_id").asc()], "rank")
    total = ranked.select(F.count(F.lit(1))).scalar()
    return ranked.select("rank", "order_id", "amount", total.alias("total_rows"))


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order rows whose amount lies outside the interquartile fences (exact quartiles)."""
    rows = current_orders(spark, data_dir).select("order_id", "source_file", money.parse_money("total").alias("amount"))
    q = ranking.exact_quantiles(rows, "amount", {"q1": 0.25, "q3": 0.75})
    fences = q.select(
        (F.col("q1") - (F.col("q3") - F.col("q1")) * F.lit(Decimal("1.5"))).alias("low"),
        (F.col("q3") + (F.col("q3") - F.col("q1")) * F.lit(Decimal("1.5"))).alias("high"),
    )
    low = fences.select("low").scalar()
    high = fences.select("high").scalar()
    flagged = rows.select(
        "order_id",
        "source_file",
        "amount",
        F.when(F.col("amount") < low, "LOW").when(F.col("amount") > high, "HIGH").alias("side"),
    )
    return flagged.where(F.col("side").isNotNull())


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact order rows and approximate distinct customers per campus (mergeable HLL sketch).

    The sketch stays exact-in-practice at small counts (it keeps hash coupons until it fills).
    """
    orders = current_orders(spark, data_dir)
    customer = text.trim_to_null("customer_id")
    per_campus = orders.groupBy(files.campus_code("source_file", "retail_orders").alias("campus_code")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.hll_sketch_agg(customer, 14).alias("_sketch"),
    )
    return per_campus.select(
        "campus_code", "order_rows", F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_customers")
    )


def approx_top_venues(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent venue keys with their counts.

    Keys are counted with map-side partial aggregation, which collapses each partition
    to its distinct keys, so the counts are exact at the cost of one small shuffle.
    """
    key = text.venue_key("venue")
    counts = (
        current_orders(spark, data_dir)
        .where(~text.is_missing("venue"))
        .groupBy(key.alias("venue_key"))
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    return counts.orderBy(F.col("approx_count").desc(), F.col("venue_key").asc()).limit(k)


# Rules of the order quarantine, in reporting order.
QUARANTINE_RULES = ("bad_date", "bad_amount", "missing_venue", "repeated_order_id")


def checked_orders(orders: DataFrame) -> DataFrame:
    """Order rows with the rules that each fails, in ``reasons``.

    Rows are counted per file and order id where they lie, so they are read and shuffled once. A missing id repeats nothing.
    """
    same_id = F.count("order_id").over(Window.partitionBy("source_file", "order_id"))
    checked = orders.withColumn("_repeated", same_id > 1)
    reasons = F.filter(
        F.array(
            F.when(dates.order_day("order_date").isNull(), F.lit("bad_date")),
            F.when(money.parse_money("total").isNull(), F.lit("bad_amount")),
            F.when(text.is_blank("venue"), F.lit("missing_venue")),
            F.when(F.col("_repeated"), F.lit("repeated_order_id")),
        ),
        lambda r: r.isNotNull(),
    )
    return checked.select(*ORDER_COLUMNS, reasons.alias("reasons"))


def quarantine_order_rows(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Split current orders: clean rows go to ``stg_orders_clean``, failures with reasons to ``quarantine_orders``."""
    store = store or TableStore.for_run(spark, "quarantine-orders")
    # Both tables come from one pass; blocks lost with an executor are computed again.
    checked = checked_orders(current_orders(spark, data_dir)).persist()
    clean = checked.where(F.size("reasons") == 0).select(*ORDER_COLUMNS)
    store.overwrite(stage_orders_frame(clean), "stg_orders_clean")
    failed = checked.where(F.size("reasons") > 0)
    quarantined = failed.select("order_id", "source_file", F.explode("reasons").alias("reason"), "order_date", "venue", "total")
    out = store.overwrite(quarantined, "quarantine_orders")
    checked.unpersist()
    return out


def newest_row_per_order(rows: DataFrame) -> DataFrame:
    """One row per order id: the row of the newest snapshot holding it (fold used by the upsert)."""
    ranked = F.struct("snapshot_date", "source_file", "order_date", "venue", "total", "customer_id", "meal_plan_id")
    best = rows.groupBy("order_id").agg(F.max(ranked).alias("_best"))
    return best.select(
        "order_id",
        "_best.order_date",
        "_best.venue",
        "_best.total",
        "_best.customer_id",
        "_best.meal_plan_id",
        "_best.source_file",
        "_best.snapshot_date",
    )


def dated_orders(orders: DataFrame, store: TableStore) -> DataFrame:
    """Order rows with the ``snapshot_date`` of their file.

    Names are parsed once a file, not once a row. The list of files is stored as ``order_files``, so
    that its size is known and it is broadcast while it is small.
    """
    listed = store.overwrite(snapshot_files(orders).select("source_file", "snapshot_date"), "order_files")
    return orders.join(listed, "source_file", "left")


def upsert_orders(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge every order snapshot into the ``orders_current`` table; the newest snapshot of an id wins.

    The fold is a per-key maximum on (snapshot date, file), so applying snapshots one at a
    time, all at once, or again gives the same table.
    """
    store = store or TableStore.for_run(spark, "upsert-orders")
    snapshots = dated_orders(read_table(spark, data_dir, "retail_orders"), store)
    return store.upsert(snapshots, "orders_current", newest_row_per_order)
