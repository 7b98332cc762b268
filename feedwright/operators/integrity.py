"""Integrity operators: date spines, day ranges, gap detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def check_range(start: date | None, end: date | None) -> None:
    if start is not None and end is not None and start > end:
        raise ValueError(f"start {start} is after end {end}")


def range_condition(column: str, start: date | None, end: date | None) -> Column:
    """Whether ``column`` lies in [start, end]; an open side is unbounded."""
    check_range(start, end)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return cond


def in_range(df: DataFrame, column: str, start: date | None, end: date | None) -> DataFrame:
    """Rows whose ``column`` lies in [start, end]; an open side is unbounded."""
    return df.where(range_condition(column, start, end))


def day_bounds(df: DataFrame, column: str, start: date | None, end: date | None) -> tuple[Column, Column]:
    """The given bounds, or the data's first and last day as scalar subqueries."""
    check_range(start, end)
    lo = F.lit(start).cast("date") if start is not None else df.select(F.min(column)).scalar()
    hi = F.lit(end).cast("date") if end is not None else df.select(F.max(column)).scalar()
    return lo, hi


def days_between(lo: Column, hi: Column) -> Column:
    """All days from ``lo`` to ``hi`` as an array; NULL when either is, an error when ``lo`` is after ``hi``."""
    backwards = F.raise_error(F.concat(F.lit("start "), lo.cast("string"), F.lit(" is after end "), hi.cast("string")))
    return F.when(lo > hi, backwards.cast("array<date>")).otherwise(F.sequence(lo, hi))


def date_spine(df: DataFrame, lo: Column, hi: Column, name: str = "date") -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive (none when either is NULL)."""
    spark = df.sparkSession
    return spark.range(1).select(F.explode(days_between(lo, hi)).alias(name))


def date_gaps(df: DataFrame, column: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Every day of the range with status 'PRESENT' when some row has that day, else 'MISSING'."""
    lo, hi = day_bounds(df, column, start, end)
    spine = date_spine(df, lo, hi, "date")
    present = df.select(F.col(column).alias("date")).where(F.col("date").isNotNull()).distinct()
    present = present.withColumn("_present", F.lit(True))
    # Both sides hold one row per day; adaptive execution picks the join.
    out = spine.join(present, "date", "left")
    return out.select("date", F.when(F.col("_present"), "PRESENT").otherwise("MISSING").alias("status"))
