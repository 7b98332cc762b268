"""Where jobs keep the tables they write.

A ``TableStore`` is a folder with one Parquet table per name. Writes support the three
modes the loads need: append, overwrite, and replacing only the partitions present in
the new rows (a reloaded day replaces that day and nothing else). Upserts merge new
rows with the table by key and write the result as the table's next version.

Jobs that are called without a store get a fresh one under the session's checkpoint
folder, so a run never touches tables it did not make.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.session import scratch_folder

# Folders of an upserted table's versions start with this.
VERSION = "version-"
# Folders of a stream's state between two micro-batches start with this.
STATE = "after-batch-"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "TableStore":
        """A new, empty store owned by this run."""
        return cls(spark, scratch_folder(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _hadoop_path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, path: str) -> list[str]:
        """Names in a folder; none if it does not exist."""
        folder = self._hadoop_path(path)
        fs = self._files(folder)
        return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []

    def _version(self, name: str) -> int | None:
        """The newest complete version of an upserted table; None for tables without versions."""
        found = sorted((n for n in self._names(self.path(name)) if n.startswith(VERSION)), reverse=True)
        done = (n for n in found if "_SUCCESS" in self._names(f"{self.path(name)}/{n}"))
        newest = next(done, None)
        return int(newest[len(VERSION):]) if newest else None

    def exists(self, name: str) -> bool:
        """True when the table folder holds data files, partition folders or a complete version."""
        names = [n for n in self._names(self.path(name)) if not n.startswith(("_", "."))]
        return any(not n.startswith(VERSION) for n in names) or self._version(name) is not None

    def read(self, name: str) -> DataFrame:
        version = self._version(name)
        path = self.path(name)
        return self.spark.read.parquet(path if version is None else f"{path}/{VERSION}{version:08d}")

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the whole table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Add rows to the table, creating it if absent."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def replace_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> DataFrame:
        """Replace only the partitions that ``df`` has rows for; others stay untouched.

        Rows are rebalanced on the partition columns first: each partition value gets
        few, full files, and adaptive execution splits a value that holds a large share
        of the rows over several tasks.
        """
        self._write_partitions(df, name, partition_by)
        return self.read(name)

    def _write_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
        (
            df.hint("rebalance", *partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def replace_groups(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Replace only the rows whose ``column`` has a value that ``df`` has too; others stay.

        For columns with too many values to give each a partition folder. The result becomes a
        new version of the table, as with ``upsert``.
        """
        if self.exists(name):
            old = self.read(name)
            new = df.select(F.col(column).alias("_new")).distinct()
            df = df.unionByName(old.join(new, F.col(column).eqNullSafe(F.col("_new")), "left_anti"))
        return self._write_version(df, name)

    def write_batch(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Keep the rows of one micro-batch apart from all others; a repeated batch replaces its own.

        Returns the rows of this batch and of all before it, with their batch_id.
        """
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name)).where(F.col("batch_id") <= batch_id)

    def hand_on(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Keep ``df`` as what micro-batch ``batch_id`` leaves to the next one, and return it as stored.

        A stopped stream goes on from the last complete batch, so only the two newest states are
        needed; older ones go if this store has written them itself.
        """
        written = self._written.setdefault(name, [])
        path = f"{self.path(name)}/{STATE}{batch_id:08d}"
        df.write.mode("overwrite").parquet(path)
        if path not in written:
            written.append(path)
        if len(written) > 2:
            oldest = self._hadoop_path(written.pop(0))
            self._files(oldest).delete(oldest, True)
        return self.spark.read.schema(df.schema).parquet(path)

    def handed_on(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """What the batch before ``batch_id`` left; nothing before the first."""
        path = f"{self.path(name)}/{STATE}{batch_id - 1:08d}"
        if "_SUCCESS" in self._names(path):
            return self.spark.read.schema(schema).parquet(path)
        if batch_id > 0:
            raise FileNotFoundError(f"{path}: a store belongs to one stream checkpoint")
        return self.spark.createDataFrame([], schema)

    def last_handed_on(self, name: str, schema: str) -> DataFrame:
        """What the last complete micro-batch left."""
        batches = [int(n[len(STATE):]) for n in self._names(self.path(name)) if n.startswith(STATE)]
        done = (b for b in sorted(batches, reverse=True) if "_SUCCESS" in self._names(f"{self.path(name)}/{STATE}{b:08d}"))
        return self.handed_on(name, next(done, -1) + 1, schema)

    def read_newest(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Rows of a table of micro-batches, each key's from the newest batch that wrote it."""
        newest = F.max("batch_id").over(Window.partitionBy(*keys))
        return self.read(name).withColumn("_newest", newest).where("batch_id = _newest").drop("_newest", "batch_id")

    def replace_range(self, df: DataFrame, name: str, column: str, inside: Column) -> DataFrame:
        """Make ``df`` all the rows for which ``inside`` holds; partitions of ``column``, a date, outside stay.

        Only partitions of the range are written: those that ``df`` has, and those for which
        there are no rows any more. Each of the latter is replaced by an empty one.
        """
        if not self.exists(name):
            self._write_partitions(df, name, [column])
            return self.read(name) if self.exists(name) else df.limit(0)
        old = self.read(name)
        gone = old.where(inside).select(column).distinct().join(df.select(column).distinct(), column, "left_anti")
        # A row for each withdrawn day.
        withdrawn = [row[0] for row in gone.collect()]
        self.replace_partitions(df, name, [column])
        for day in withdrawn:
            old.drop(column).limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{column}={day}")
        return self.read(name)

    def upsert(
        self,
        batch: DataFrame,
        name: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge ``batch`` into the table: ``merge`` folds the union of old and new rows by key.

        The result becomes a new version of the table, which readers see once it is complete,
        so a write that fails leaves the old rows in place. Of the versions that this store
        has written itself, only the last two are kept.
        """
        return self._write_version(merge(self.read(name).unionByName(batch) if self.exists(name) else batch), name)

    def _write_version(self, df: DataFrame, name: str) -> DataFrame:
        taken = [int(n[len(VERSION):]) for n in self._names(self.path(name)) if n.startswith(VERSION)]
        written = self._written.setdefault(name, [])
        written.append(f"{self.path(name)}/{VERSION}{max(taken, default=0) + 1:08d}")
        df.write.parquet(written[-1])
        if len(written) > 2:
            path = self._hadoop_path(written.pop(0))
            self._files(path).delete(path, True)
        return self.read(name)


def materialize(store: TableStore, df: DataFrame, name: str, kind: str = "table") -> DataFrame:
    """Keep ``df`` under ``name``: written as a table of the store, or as a session view.

    Either way ``name`` is also registered as a temporary view, so SQL and later jobs can
    refer to it; a view is recomputed on every use, a table is read back.
    """
    if kind == "table":
        out = store.overwrite(df, name)
    elif kind == "view":
        out = df
    else:
        raise ValueError(f"unknown kind {kind!r}; use 'table' or 'view'")
    out.createOrReplaceTempView(name)
    return out
