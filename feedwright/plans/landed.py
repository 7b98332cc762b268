"""Landed files read from their text and compared with the rows loaded from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.functions.csv import csv_cells, csv_records
from feedwright.functions.files import FEED_PREFIX
from feedwright.sources.tables import read_table

# The table that each feed's files are loaded into.
FEED_TABLE = {feed: "swipe_report_lines" if feed == "plan_swipes" else feed for feed in FEED_PREFIX}


def _named(values: Column, names: list[str]) -> list[Column]:
    return [F.get(values, F.lit(i)).alias(name) for i, name in enumerate(names)]


def csv_rows(files: DataFrame, names: list[str]) -> DataFrame:
    """Rows of headered CSV texts, cells in the order of ``names``; an empty cell is NULL, a quoted empty one ''."""
    records = files.select("file_name", F.posexplode(csv_records(F.col("content"))).alias("pos", "record")).where("pos > 0")
    cells = records.select("file_name", csv_cells(F.col("record"), empty_as_null=True).alias("cells"))
    return cells.select("file_name", *_named(F.col("cells"), names))


def _json_array(content: Column, schema: StructType) -> Column:
    """The elements of a text that is one whole JSON array, else NULL.

    The text is parsed as a field of an object that goes on after it: a text that is cut off,
    or that goes on after its array, spoils the object.
    """
    wrapped = F.concat(F.lit('{"rows":'), content, F.lit(',"whole":true}'))
    parsed = F.from_json(wrapped, f"rows array<{schema.simpleString()}>, whole boolean")
    return F.when(F.ltrim(F.translate(content, "\r\n\t", "   ")).startswith("[") & parsed["whole"], parsed["rows"])


def json_rows(files: DataFrame, schema: StructType) -> DataFrame:
    """Elements of JSON array texts; absent fields are NULL. Unreadable texts give no rows."""
    return files.select("file_name", F.explode(_json_array(F.col("content"), schema)).alias("r")).select("file_name", "r.*")


def line_rows(files: DataFrame) -> DataFrame:
    """Numbered lines of texts; a final line end starts no further line."""
    text = F.regexp_replace("content", "\n\\z", "")
    return files.where("content != ''").select("file_name", F.posexplode(F.split(text, "\n", -1)).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def compare_feed(files: DataFrame, landed: DataFrame, feed: str) -> DataFrame:
    """Per file of one feed: rows read, rows landed, and the rows that only one side has.

    Equal rows are paired one to one by counting both sides of each distinct row.
    """
    files = files.where(F.col("file_name").startswith(FEED_PREFIX[feed])).select("file_name", "content")
    landed = landed.withColumnRenamed("source_file", "file_name")
    schema = StructType([f for f in landed.schema.fields if f.name != "file_name"])
    readable = F.lit(True)
    if feed == "retail_orders":
        read = csv_rows(files, schema.names)
    elif feed == "plan_swipes":
        read = line_rows(files)
    else:
        read = json_rows(files, schema)
        readable = (F.col("content") == "") | _json_array(F.col("content"), schema).isNotNull()
    landed = landed.join(files.select("file_name"), "file_name", "left_semi")
    sides = read.select("file_name", *schema.names, F.lit(1).alias("here"), F.lit(0).alias("there")).unionByName(
        landed.select("file_name", *schema.names, F.lit(0).alias("here"), F.lit(1).alias("there"))
    )
    rows = sides.groupBy("file_name", *schema.names).agg(F.sum("here").alias("here"), F.sum("there").alias("there"))
    counts = rows.groupBy("file_name").agg(
        F.sum("here").alias("rows_read"),
        F.sum("there").alias("rows_landed"),
        F.sum(F.greatest(F.col("there") - F.col("here"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("here") - F.col("there"), F.lit(0))).alias("extra_rows"),
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    listed = files.select("file_name", readable.alias("readable")).join(counts, "file_name", "left")
    if_readable = lambda c: F.when(F.col("readable"), count(c)).alias(c)
    return listed.select(
        "file_name",
        F.lit(feed).alias("feed"),
        if_readable("rows_read"),
        count("rows_landed").alias("rows_landed"),
        if_readable("missing_rows"),
        if_readable("extra_rows"),
    )


def scan_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every landed CSV, JSON and report file from its text and compare its rows with the feed tables."""
    files = read_table(spark, data_dir, "landed_file_text")
    return reduce(
        DataFrame.unionByName,
        [compare_feed(files, read_table(spark, data_dir, table), feed) for feed, table in FEED_TABLE.items()],
    )
