"""Reading documents and keeping intermediate tables, shared by the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import feedwright
from feedwright.session import prepare, scratch_folder
from feedwright.sources.tables import table_path

# Rows per Arrow batch. Texts can be long, so batches hold fewer rows than Spark's default.
ROWS_PER_BATCH = 1000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text and further columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def python_session(spark: SparkSession) -> SparkSession:
    """Settings for jobs whose tasks run Python: small Arrow batches, and this package on the workers' path.

    The path serves sessions whose workers see this machine's files; a cluster installs the
    package on its nodes or gets it with ``--py-files``.
    """
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    home = os.path.dirname(os.path.dirname(os.path.abspath(feedwright.__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", home)
    return spark


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (string), whatever else the table holds."""
    python_session(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor makes later steps read the files again, not
    compute them again. The files stay until the folder's owner clears it.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
