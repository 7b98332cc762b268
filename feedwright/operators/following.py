"""Joins on time: for each row the next row of the other side with the same key.

Both sides are sorted together by key and time over range partitions, so a key with a large share
of all rows lies in several of them. In a partition one backward pass carries the next row along.
Only a partition's last key can continue in the next one. So each partition says which row its
first key begins with, a table with one row per partition, and rows without a successor in their
own partition take it from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.session import checkpoint_root


def next_rows(left: DataFrame, right: DataFrame, key: str, at: str, prefer: str, name: str = "next") -> DataFrame:
    """``left`` with ``name``: the row of ``right`` with the same ``key`` and the earliest later ``at``.

    ``key`` and ``at`` are columns of both sides. Of rows at the same time the smallest ``prefer``
    counts. The column is NULL if there is no such row, or if ``key`` or ``at`` is NULL.
    """
    checkpoint_root(left.sparkSession)
    one = F.struct(*[F.col(c) for c in left.columns])
    other = F.struct(*[F.col(c) for c in right.columns])
    no = lambda side: F.lit(None).cast(side.schema.simpleString())
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    # At one time the right side comes first, so that it never follows a row of the left side.
    both = left.select(F.col(key).alias("k"), F.col(at).alias("t"), F.lit(1).alias("side"), F.lit(None).alias("tie"), one.alias("l"), no(right).alias("r"))
    both = both.unionByName(
        right.where(usable).select(F.col(key).alias("k"), F.col(at).alias("t"), F.lit(0).alias("side"), F.col(prefer).alias("tie"), no(left).alias("l"), other.alias("r"))
    )
    order = ["k", "t", "side", "tie"]
    rows = both.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order, "row").sortWithinPartitions(*order)
    rows = rows.withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    backwards = Window.partitionBy("part", "k").orderBy(*[F.col(c).desc() for c in order])
    found = rows.withColumn("own", F.last("r", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.where("side = 1 AND l IS NOT NULL").join(_later_heads(rows, order), ["part", "k"], "left")
    return found.select("l.*", F.when(usable_left(), F.coalesce("own", "head")).alias(name))


def usable_left() -> Column:
    return F.col("k").isNotNull() & F.col("t").isNotNull()


def _later_heads(rows: DataFrame, order: list[str]) -> DataFrame:
    """For the last key of each partition, its first right row in a later one: part, k and head."""
    ends = rows.groupBy("part").agg(F.min("k").alias("first_key"), F.max("k").alias("last_key"))
    first = rows.where("side = 0").join(F.broadcast(ends.select("part", F.col("first_key").alias("k"))), ["part", "k"])
    heads = first.groupBy("part", "k").agg(F.min_by("r", F.struct("t", "tie")).alias("head"))
    heads = heads.select(F.col("part").alias("later"), "k", "head")
    # Both sides have one row per partition at most.
    met = ends.select("part", F.col("last_key").alias("k")).join(heads, "k").where("later > part")
    return F.broadcast(met.groupBy("part", "k").agg(F.min_by("head", "later").alias("head")))
