"""Table and column inventories, row counts and typed master data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import numbers
from feedwright.operators.inclusion import shared_values
from feedwright.session import scratch_folder
from feedwright.sources.tables import ALL_TABLES, read_table, table_path

# Fields of DESCRIBE TABLE EXTENDED ... AS JSON used by the inventory.
_DESCRIBE_SCHEMA = "table_name string, created_time string, statistics struct<size_in_bytes bigint, num_rows bigint>"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def table_row_counts(spark: SparkSession, data_dir: str, tables=ALL_TABLES) -> DataFrame:
    """Row count of each raw table, repeats included."""
    return _union(
        [read_table(spark, data_dir, t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t in tables]
    )


def register_tables(spark: SparkSession, data_dir: str, database: str, tables=ALL_TABLES) -> str:
    """Register the landed tables as external tables of ``database`` (created if absent)."""
    location = scratch_folder(spark, f"db-{database}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for t in tables:
        if not spark.catalog.tableExists(f"{database}.{t}"):
            spark.catalog.createTable(f"{database}.{t}", path=table_path(data_dir, t), source="parquet")
    return database


def table_inventory(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Tables of a database with row count, stored bytes and creation time, as the catalog reports them.

    The landed tables are registered as external tables of ``database`` (a new one by
    default), analysed, and described; nothing is copied.
    """
    database = database or f"feeds_{uuid.uuid4().hex[:10]}"
    register_tables(spark, data_dir, database)
    described = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        spark.sql(f"ANALYZE TABLE {database}.{t.name} COMPUTE STATISTICS")
        d = spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{t.name} AS JSON")
        described.append(d.select(F.from_json(d.columns[0], _DESCRIBE_SCHEMA).alias("j")).select("j.*"))
    out = _union(described)
    return out.select(
        "table_name",
        F.col("statistics.num_rows").alias("row_count"),
        F.col("statistics.size_in_bytes").alias("size_bytes"),
        F.to_timestamp("created_time").alias("creation_time"),
    )


def column_inventory(spark: SparkSession, data_dir: str, tables=ALL_TABLES) -> DataFrame:
    """Top-level columns of every table in stored order, with simple type names and nullability."""
    rows = []
    for t in tables:
        for i, field in enumerate(read_table(spark, data_dir, t).schema.fields, start=1):
            rows.append((t, i, field.name, field.dataType.simpleString(), field.nullable))
    return spark.createDataFrame(
        rows, "table_name string, ordinal_position int, column_name string, data_type string, is_nullable boolean"
    )


def typed_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog typed for joins: numeric calories, allergen list, repeated-id flag."""
    products = read_table(spark, data_dir, "products")
    repeated = (
        products.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("product_id", F.lit(True).alias("_repeated"))
    )
    allergens = F.filter(F.transform(F.split(F.coalesce("allergens", F.lit("")), r"\|"), lambda a: F.trim(a)), lambda a: a != "")
    out = products.join(repeated, "product_id", "left")
    return out.select(
        "product_id",
        "product_name",
        "category",
        "base_price",
        numbers.digits_to_int("calories").alias("calories_value"),
        allergens.alias("allergen_list"),
        "dietary_tags",
        F.coalesce("_repeated", F.lit(False)).alias("repeated_id"),
    )


def joinable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which text columns of the feeds and master data hold each other's values, and so can serve as join keys."""
    names = (*ALL_TABLES, "meal_plan_members")
    return shared_values({name: read_table(spark, data_dir, name) for name in names})
