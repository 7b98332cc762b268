"""Generic profiling operators: counts, shares, duplicates, master-data checks.

Every operator is a single aggregation (partial aggregation on the map side, so hot
keys collapse before the shuffle) or a join against a small, size-checked side.
Shares divide by a scalar subquery over the input rather than by a window over all
groups, so no step gathers every group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.numbers import percent


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_count(df: DataFrame) -> Column:
    """The number of rows of ``df`` as a scalar subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def value_share(df: DataFrame, value, name: str, count_name: str, share_name: str = "pct_of_total") -> DataFrame:
    """Rows per value (NULL is a group) and each value's percent of all rows, half up to 2 places."""
    counts = df.groupBy(_col(value).alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    return counts.select(name, count_name, percent(F.col(count_name), row_count(df)).alias(share_name))


def duplicates(df: DataFrame, key: str, count_name: str = "duplicate_count") -> DataFrame:
    """Keys on more than one row, with their row count; NULL is a group like any other."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur on more than one row: value (text), occurrences."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_counts(df: DataFrame, columns) -> DataFrame:
    """Rows where each column is NULL and all rows, one output row per column, all from one scan."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"), "total_rows") for c in columns])).alias("r")
    ).select("r.*")


def master_check(
    df: DataFrame,
    key,
    key_name: str,
    count_name: str,
    master: DataFrame,
    master_key: str,
    status_name: str,
    found: str,
    missing: str,
) -> DataFrame:
    """Rows per key (NULL a group) and whether the key exactly equals a master key.

    Keys are counted first, then joined to the distinct master keys, so a key listed
    twice in the master cannot inflate counts.
    """
    counts = df.groupBy(_col(key).alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))
    keys = master.where(F.col(master_key).isNotNull()).select(F.col(master_key).alias(key_name)).distinct()
    keys = keys.withColumn("_found", F.lit(True))
    out = counts.join(keys, key_name, "left")
    return out.select(
        key_name,
        count_name,
        F.when(F.col("_found"), F.lit(found)).otherwise(F.lit(missing)).alias(status_name),
    )


def amount_summary(values: Column, prefix: str = "") -> list[Column]:
    """min, max, mean and sample deviation of a numeric column (NULLs skipped)."""
    return [
        F.min(values).alias(f"min_{prefix}amount"),
        F.max(values).alias(f"max_{prefix}amount"),
        F.avg(values).cast("double").alias(f"avg_{prefix}amount"),
        F.stddev_samp(values.cast("double")).alias(f"stddev_{prefix}amount"),
    ]
