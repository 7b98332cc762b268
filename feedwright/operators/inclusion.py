"""Which columns hold each other's values, from one pass over all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def text_columns(schema: StructType, path: str = "") -> list[str]:
    """Paths of all string columns, those inside structs included."""
    found = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            found += text_columns(field.dataType, f"{path}{field.name}.")
        elif isinstance(field.dataType, StringType):
            found.append(path + field.name)
    return found


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """``value`` and ``name`` (table and column) of every distinct non-empty text of every column."""
    quoted = lambda path: ".".join(f"`{part}`" for part in path.split("."))

    def values(table: str, df: DataFrame) -> DataFrame:
        cells: list[Column] = [F.struct(F.lit(f"{table}.{path}").alias("name"), F.col(quoted(path)).alias("value")) for path in text_columns(df.schema)]
        return df.select(F.inline(F.array(*cells))).where("value != ''").distinct()

    parts = [values(table, df) for table, df in tables.items()]
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    return both


def shared_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ordered pair of columns with a common value: how many values one has, and how many of them the other.

    Values are grouped by the set of columns that hold them. There are few such sets, and only they
    are taken apart into pairs, so the work doesn't grow with the pairs of equal cells.
    """
    holders = column_values(tables).groupBy("value").agg(F.array_sort(F.collect_set("name")).alias("names"))
    sets = holders.groupBy("names").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select("n", F.explode("names").alias("column_name"), "names").select("n", "column_name", F.explode("names").alias("other_column"))
    counts = pairs.groupBy("column_name", "other_column").agg(F.sum("n").alias("shared_values"))
    own = counts.where("column_name = other_column").select("column_name", F.col("shared_values").alias("distinct_values"))
    out = counts.where("column_name != other_column").join(own, "column_name")
    included = F.col("shared_values") == F.col("distinct_values")
    return out.select("column_name", "other_column", "distinct_values", "shared_values", included.alias("included"))
