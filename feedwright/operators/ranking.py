"""Global order statistics without a single-task window.

A global row number or running total over all rows is usually written as a window
with no partition, which moves every row into one task. Here rows are range-
partitioned on the sort keys and sorted inside each partition; the result is
checkpointed so partition contents are fixed; each partition's row count becomes an
offset (a table with one row per partition, broadcast); and a row's global position is
its partition's offset plus its index inside the partition.

Range bounds are drawn from a sample of the sort keys plus a row-unique tie breaker,
so even a third of all rows sharing one key spreads over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.session import checkpoint_root

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sorted_partitions(df: DataFrame, order: Sequence[Column], tie_break: bool) -> DataFrame:
    checkpoint_root(df.sparkSession)
    keys = list(order)
    if tie_break:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        keys.append(F.col("_tie").asc())
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    if tie_break:
        ranged = ranged.drop("_tie")
    return ranged.checkpoint(eager=True)


def _partition_offsets(indexed: DataFrame, weight: Column) -> DataFrame:
    sizes = indexed.groupBy("_p").agg(F.sum(weight).alias("_size"))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the window runs over a handful of rows.
    return F.broadcast(sizes.select("_p", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset")))


def global_row_numbers(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1..n in the given order (ties in any order)."""
    fixed = _sorted_partitions(df, order, tie_break=True)
    indexed = fixed.withColumn("_p", F.spark_partition_id()).withColumn(
        "_i", F.monotonically_increasing_id() - F.shiftleft(F.col("_p").cast("bigint"), _PARTITION_BITS)
    )
    offsets = _partition_offsets(indexed, F.lit(1))
    out = indexed.join(offsets, "_p").withColumn(name, F.col("_offset") + F.col("_i") + 1)
    return out.drop("_p", "_i", "_offset")


def cumulative_sums(df: DataFrame, order: Sequence[Column], weight: str, name: str = "cumulative") -> DataFrame:
    """``df`` with ``name`` = running sum of ``weight`` in the given order (keys must be distinct)."""
    fixed = _sorted_partitions(df, order, tie_break=False)
    indexed = fixed.withColumn("_p", F.spark_partition_id())
    offsets = _partition_offsets(indexed, F.col(weight))
    running = Window.partitionBy("_p").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = indexed.withColumn("_local", F.sum(weight).over(running)).join(offsets, "_p")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_p", "_local", "_offset")


def exact_quantiles(values: DataFrame, column: str, quantiles: dict[str, float]) -> DataFrame:
    """One row: for each name, the smallest value whose share of values at or below it is at least q.

    That is the ceil(q * n)-th smallest of the n non-NULL values. Values are first
    counted per distinct value (collapsing repeats map-side), so only distinct values
    are sorted. All NULL when there are no values.
    """
    v = values.where(F.col(column).isNotNull()).select(F.col(column).alias("_v"))
    counts = v.groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    cum = cumulative_sums(counts, [F.col("_v").asc()], "_n", "_cum")
    n = v.select(F.count(F.lit(1))).scalar()
    return cum.agg(
        *[F.min(F.when(F.col("_cum") >= F.ceil(F.lit(q).cast("decimal(12,9)") * n), F.col("_v"))).alias(name) for name, q in quantiles.items()]
    )
