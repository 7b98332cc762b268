"""Readers for feed files as they land: headered CSV, JSON arrays, titled report files.

Every reader adds ``source_file`` (the landed file name) from Spark's file metadata, so
later steps can date rows by their file and validate per file.

A CSV file is read as one text and cut into records, so cells may hold line ends, and
files may have title lines before the header. Every file's cells are mapped by that file's
own header, so files whose columns come in another order are read correctly. One task
reads a file: a landed file holds one campus or master table, far below the 2 GB limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import files
from feedwright.functions.csv import csv_cells, csv_records
from feedwright.operators import integrity
from feedwright.session import prepare


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _records(spark: SparkSession, paths: str | Sequence[str], skip_rows: int) -> DataFrame:
    """CSV records with source_file and their 0-based index after the first ``skip_rows`` lines."""
    prepare(spark)
    text = F.regexp_replace("value", rf"\A(?:[^\n]*+\n){{{int(skip_rows)}}}", "")
    return spark.read.text(_paths(paths), wholetext=True).select(
        F.col("_metadata.file_name").alias("source_file"), F.posexplode(csv_records(text)).alias("_index", "text")
    )


def _cells(line: Column) -> Column:
    """The line's cells; empty ones are NULL."""
    return F.transform(csv_cells(line), lambda c: F.when(c != "", c))


def read_csv_raw(
    spark: SparkSession,
    paths: str | Sequence[str],
    skip_rows: int = 0,
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Headered CSV files with every column as text, plus source_file. Quoted cells may hold line ends.

    ``skip_rows`` lines before the header are dropped. Empty cells are NULL, and so are
    cells equal to one of ``null_values`` (none by default, so 'None' stays a value).
    Columns are the union of all files' header names, in order of file name; a file
    without a column gives NULL there.
    """
    records = _records(spark, paths, skip_rows)
    headers = records.where("_index = 0").select("source_file", _cells(F.col("text")).alias("_header"))
    names: list[str] = []
    distinct = headers.groupBy(F.filter("_header", lambda h: h.isNotNull()).alias("h")).agg(F.min("source_file").alias("first"))
    for row in distinct.orderBy("first").collect():
        names.extend(n for n in row["h"] if n not in names)
    data = records.where("_index > 0").where(F.col("text") != "")
    data = data.withColumn("_c", _cells(F.col("text"))).join(headers, "source_file")
    out = []
    for name in names:
        pos = F.array_position("_header", name)
        value = F.when(pos > 0, F.get("_c", (pos - 1).cast("int")))
        if null_values:
            value = F.when(~value.isin(list(null_values)), value)
        out.append(value.alias(name))
    return data.select(*out, "source_file")


def read_json_records(spark: SparkSession, paths: str | Sequence[str], schema: str | None = None) -> DataFrame:
    """JSON files holding an array of records (one row each) or a single record, plus source_file.

    Nested objects stay nested. With ``schema`` no inference pass is made.
    """
    prepare(spark)
    reader = spark.read.option("multiLine", True)
    if schema:
        reader = reader.schema(schema)
    return reader.json(_paths(paths)).withColumn("source_file", F.col("_metadata.file_name"))


def read_report_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Report files as (source_file, line_no, line), line numbers from 1, carriage returns kept.

    Report files are a few dozen lines, so each is read whole; zero-byte files give no row.
    """
    prepare(spark)
    whole = spark.read.text(_paths(paths), wholetext=True).select(
        F.col("_metadata.file_name").alias("source_file"), F.col("value")
    )
    exploded = whole.select("source_file", F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"), "value")
    # The text after a final line break is not a line.
    last = F.size(F.split("value", "\n", -1)) - 1
    kept = exploded.where(~((F.col("pos") == last) & (F.col("line") == "")))
    return kept.select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def list_feed_files(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Landed files of a feed in ``folder``: file_name, size_bytes, modified_at, subject, file_date.

    The listing is read by Spark's file source without reading file contents.
    """
    prefix = files.FEED_PREFIX[feed]
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"{prefix}_*")
        .load(folder)
        .select(
            F.col("path"),
            files.base_name("path").alias("file_name"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    return listing.select(
        "path",
        "file_name",
        "size_bytes",
        "modified_at",
        files.subject("file_name", prefix).alias("subject"),
        files.file_date("file_name").alias("file_date"),
    )


def _read_feed(spark: SparkSession, paths: list[str], feed: str, schema: str | None) -> DataFrame:
    if files.FEED_EXTENSION[feed] == "json":
        return read_json_records(spark, paths, schema)
    if feed == "plan_swipes":
        return read_report_lines(spark, paths)
    return read_csv_raw(spark, paths)


def read_daily(
    spark: SparkSession,
    folder: str,
    feed: str,
    start: date,
    end: date,
    schema: str | None = None,
) -> tuple[DataFrame | None, DataFrame]:
    """The feed's daily files dated start..end, and the days with no file.

    Returns (rows, missing) where ``missing`` lists the days of the range without any
    file of the feed; a missing day does not stop the read. ``rows`` is None when no
    file of the range exists.
    """
    integrity.check_range(start, end)
    listing = integrity.in_range(list_feed_files(spark, folder, feed), "file_date", start, end)
    listing = listing.where(F.col("size_bytes") > 0)
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("file_date"))
    missing = spine.join(listing.select("file_date").distinct(), "file_date", "left_anti")
    paths = [r.path for r in listing.select("path").collect()]
    rows = _read_feed(spark, paths, feed, schema) if paths else None
    return rows, missing


def read_latest_snapshot(spark: SparkSession, folder: str, feed: str = "retail_orders") -> DataFrame:
    """Rows of each subject's newest cumulative snapshot file (greatest file-name date)."""
    listing = list_feed_files(spark, folder, feed).where(F.col("size_bytes") > 0)
    newest = listing.groupBy("subject").agg(F.max(F.struct("file_date", "path")).alias("n"))
    paths = [r.path for r in newest.select("n.path").collect()]
    if not paths:
        raise FileNotFoundError(f"no {feed} snapshot in {folder}")
    return _read_feed(spark, paths, feed, None)


def read_master(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """A master-data CSV file with columns typed by ``types``; text that does not fit becomes NULL."""
    raw = read_csv_raw(spark, path).drop("source_file")
    types = types or {}
    return raw.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in raw.columns])
