"""One-to-one assignment of two sides by amount and nearness in time, each row used once at most.

Pairs are ranked by days apart, then by the ids of both sides, and going down the ranking a pair is
kept if both its rows are still free. On one day and for one amount this gives the first row of one
side to the first of the other, the second to the second, and so on, so rows of the same day are
paired by their numbers, without a list of pairs. What is left is cut into groups of one amount
whose days lie near each other. There each row takes the first free one at the least distance;
the free rows of a day are used in order, so a group is read through once for each distance.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def take_nearest(lefts: list[tuple[str, int]], rights: dict[int, list[str]], most_days: int) -> dict[str, tuple[str, int]]:
    """Assign left ids (with their days) to right ids, given by day: the partner and the days apart of each.

    ``lefts`` and the ids of each day are in order. Rows of the same day are assumed to be paired already.
    """
    taken: dict[str, tuple[str, int]] = {}
    used: dict[int, int] = defaultdict(int)  # how many ids of a day are taken
    for apart in range(1, most_days + 1):
        for left, day in lefts:
            free = [(rights[d][used[d]], d) for d in (day - apart, day + apart) if used[d] < len(rights.get(d, ()))]
            if left not in taken and free:
                right, at = min(free)
                taken[left] = right, apart
                used[at] += 1
    return taken


def assign_once(left: DataFrame, right: DataFrame, keys: list[str], most_days: int) -> DataFrame:
    """left_id, right_id and days_apart of every assigned pair.

    Both sides have an ``id`` without repeats, a ``day`` and the ``keys``; a pair agrees in the keys and
    is at most ``most_days`` apart. Rows with a NULL among these stay without a partner.
    """
    whole = [F.col(c).isNotNull() for c in ("id", "day", *keys)]
    both = left.select("id", "day", *keys, F.lit(True).alias("is_left")).unionByName(right.select("id", "day", *keys, F.lit(False).alias("is_left")))
    for condition in whole:
        both = both.where(condition)
    numbered = both.withColumn("number", F.row_number().over(Window.partitionBy(*keys, "day", "is_left").orderBy("id")))
    same = numbered.groupBy(*keys, "day", "number").agg(
        F.max(F.when(F.col("is_left"), F.col("id"))).alias("left_id"), F.max(F.when(~F.col("is_left"), F.col("id"))).alias("right_id")
    )
    same_day = same.where("left_id IS NOT NULL AND right_id IS NOT NULL").select("left_id", "right_id", F.lit(0).alias("days_apart"))
    # Per day only one side is left. A gap of more than ``most_days`` separates groups.
    rest = same.where("left_id IS NULL OR right_id IS NULL")
    days = rest.groupBy(*keys, "day").agg(F.bool_or(F.col("left_id").isNotNull()).alias("has_left"))
    in_order = Window.partitionBy(*keys).orderBy("day")
    days = days.withColumn("starts", F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > most_days, F.lit(True)).cast("int"))
    days = days.withColumn("stretch", F.sum("starts").over(in_order))
    sides = days.groupBy(*keys, "stretch").agg(F.min("has_left").alias("all_left"), F.max("has_left").alias("some_left"))
    open_days = days.join(sides.where("some_left AND NOT all_left"), [*keys, "stretch"]).select(*keys, "day", "stretch")

    def pair(table: pa.Table) -> pa.Table:
        lefts, rights = [], defaultdict(list)
        for left_id, right_id, day in zip(*(table[c].to_pylist() for c in ("left_id", "right_id", "number_of_day"))):
            if left_id is None:
                rights[day].append(right_id)
            else:
                lefts.append((left_id, day))
        found = take_nearest(sorted(lefts), {day: sorted(ids) for day, ids in rights.items()}, most_days)
        columns = [list(found), [right for right, _ in found.values()], [apart for _, apart in found.values()]]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.string(), pa.int32()))], names=["left_id", "right_id", "days_apart"])

    rest = rest.join(open_days, [*keys, "day"]).withColumn("number_of_day", F.datediff("day", F.lit("1970-01-01").cast("date")))
    near = rest.groupBy(*keys, "stretch").applyInArrow(pair, "left_id string, right_id string, days_apart int")
    return same_day.unionByName(near)
