"""Finds locations for misspelt and abbreviated venue names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions import text
from feedwright.plans.orders import venue_matches
from feedwright.sinks.store import TableStore
from feedwright.sources.feeds import current_orders
from feedwright.sources.tables import read_table

MOST_EDITS = 3
GRAM = 3  # letters of a gram
# An edit changes GRAM grams at most, so of this many grams one is left.
SURE_GRAMS = MOST_EDITS * GRAM + 1
# Shorter keys may have no gram left; they are compared with all that are short enough to be near.
SHORT = SURE_GRAMS + GRAM - 2 + MOST_EDITS


def _grams(key: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(key) - GRAM + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(key, i, F.lit(GRAM))))


def long_and_short_enough(left: DataFrame, right: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """Keys of ``left`` whose length lets them be near some key of ``right``; a long note has the most grams and is near none."""
    shortest, longest = (right.select(of(F.length("key"))).scalar() for of in (F.min, F.max))
    return left.where(F.length("key").between(shortest - most_edits, longest + most_edits))


def near_keys(left: DataFrame, right: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """All pairs of keys (columns ``key`` and ``near``) that ``most_edits`` edits turn into each other, with ``distance``.

    Two near keys share one of their rarest grams, so only keys that do are compared. Both sides
    have a column ``key`` without repeats or NULLs.
    """
    left = long_and_short_enough(left, right, most_edits)
    both = left.select("key", F.lit(True).alias("is_left")).unionByName(right.select("key", F.lit(False).alias("is_left")))
    grams = both.select("key", "is_left", F.explode(_grams(F.col("key"))).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    # A key's grams are few, so its window is small.
    rarest = Window.partitionBy("is_left", "key").orderBy("n", "gram")
    # There are few different grams. Rows that repeat a key shrink well when stored, so Spark would join
    # too many of them into one task to sort; a fixed number of partitions keeps them apart.
    tasks = int(grams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = grams.join(F.broadcast(counts), "gram").repartition(tasks, "is_left", "key")
    index = counted.withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= SURE_GRAMS)
    short = both.where(F.length("key") <= SHORT).select("key", "is_left", F.lit("").alias("gram"))
    index = index.select("key", "is_left", "gram").unionByName(short)
    one = index.where("is_left").select("gram", "key")
    other = index.where("NOT is_left").select("gram", F.col("key").alias("near"))
    met = one.join(other, "gram").where(F.abs(F.length("key") - F.length("near")) <= most_edits).select("key", "near").distinct()
    return met.withColumn("distance", F.levenshtein("key", "near", most_edits)).where("distance >= 0")


def venue_fuzzy_match(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The nearest location, by at most three edits of the matching key, for venues that nothing else matches.

    These venues are kept as table ``unmatched_venues``, so that the search reads them and not all orders again.
    """
    store = store or TableStore.for_run(spark, "venue-match")
    locations = read_table(spark, data_dir, "locations")
    venues = venue_matches(current_orders(spark, data_dir), locations).where("match_type = 'NONE'")
    venues = store.overwrite(venues.select("venue", "order_count", text.venue_key("venue").alias("key")), "unmatched_venues")
    named = locations.where("location_name IS NOT NULL").select(text.venue_key("location_name").alias("near"), "location_id")
    near = near_keys(venues.select("key").distinct(), named.select(F.col("near").alias("key")).distinct()).join(named, "near")
    best = near.groupBy("key", "distance").agg(F.min("location_id").alias("a"), F.max("location_id").alias("b"))
    best = best.groupBy("key").agg(F.min(F.struct("distance", "a", "b")).alias("m"))
    only = F.when(F.col("m.a") == F.col("m.b"), F.col("m.a"))
    return venues.join(best, "key", "left").select("venue", "order_count", F.col("m.distance").alias("distance"), only.alias("location_id"))
