"""Lines that several documents share are kept in one document only."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm.corpus import id_and_text, read_documents, stored
from feedwright.llm.textarrays import mix, text_chunks

# Shorter lines (headings, list marks, brackets) repeat by chance and stay.
LEAST_LENGTH = 10
# Documents that hold a line before it counts as repeated.
LEAST_DOCUMENTS = 2
# Parts into which the documents of one line are dealt when its rows meet its decision.
SALTS = 16


def line_keys(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """One row per document and distinct line: doc_id, key_a, key_b, lines.

    A line's key is its text without outer white space, A-Z in lower case. ``key_a`` and
    ``key_b`` are two hashes of it, 128 bits in all; ``lines`` are the places (from 0) of the
    document's lines with that key. Keys under ``least_length`` code points are left out.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                lines = chunk.lines()
                place = np.arange(len(lines)) - np.searchsorted(lines.doc, lines.doc)
                inner = chunk.stripped(lines)
                some = np.flatnonzero(chunk.lengths(inner) >= least_length)
                a, b = (chunk.hashes(inner, lower=True, which=k)[some] for k in (0, 1))
                doc, place = lines.doc[some], place[some]
                order = np.lexsort((place, b, a, doc))
                doc, a, b, place = doc[order], a[order], b[order], place[order]
                new = np.ones(len(doc), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
                first = np.flatnonzero(new)
                doc_ids = batch.column(0).slice(chunk.rows.start, len(chunk)).take(pa.array(doc[first]))
                places = pa.ListArray.from_arrays(pa.array(np.append(first, len(doc)), pa.int32()), pa.array(place, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(a[first].view(np.int64)), pa.array(b[first].view(np.int64)), places],
                    ["doc_id", "key_a", "key_b", "lines"],
                )

    return id_and_text(docs).where("doc_id IS NOT NULL").mapInArrow(keys, "doc_id long, key_a long, key_b long, lines array<int>")


def repeated_lines(keys: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Lines to drop, from ``line_keys``: doc_id and ``dropped``, the places of its dropped lines.

    A line found in at least ``least_documents`` distinct documents stays in the smallest
    doc_id that holds it.
    """
    # Two distinct documents show as two distinct extremes; only more need a distinct count.
    documents = F.count(F.lit(1)) if least_documents <= 2 else F.count_distinct("doc_id")
    held = keys.select("doc_id", "key_a", "key_b").groupBy("key_a", "key_b")
    counted = held.agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"), documents.alias("n"))
    shared = counted.where((F.col("n") >= least_documents) & (F.col("keeper") < F.col("last")))
    # A very common line has as many rows as documents: they are dealt over SALTS parts.
    shared = shared.select("key_a", "key_b", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = keys.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    dropped = rows.join(shared, ["key_a", "key_b", "salt"]).where("doc_id > keeper")
    return dropped.groupBy("doc_id").agg(F.flatten(F.collect_list("lines")).alias("dropped"))


@F.pandas_udf(T.StringType())
def without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    """The texts without the lines at the given places; null for a null text."""

    def kept(text: str | None, dropped: np.ndarray | None) -> str | None:
        if text is None or dropped is None:
            return None
        lines, gone = text.split("\n"), set(dropped.tolist())
        return "\n".join(line for k, line in enumerate(lines) if k not in gone)

    return pd.Series([kept(a, b) for a, b in zip(text, dropped)], dtype=object)


def _deduplicated(docs: DataFrame, least_length: int, least_documents: int) -> DataFrame:
    """``row`` (all columns of a document), ``kept`` (its new text) and ``n_dropped``."""
    keys = stored(line_keys(docs, least_length), "line-keys")
    dropped = repeated_lines(keys, least_documents)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    both = rows.join(dropped, "doc_id", "left")
    text = F.col("row.text").cast("string")
    rebuilt = without_lines(F.when(F.col("dropped").isNotNull(), text), F.col("dropped"))
    n_dropped = F.coalesce(F.size("dropped"), F.lit(0))
    return both.select("row", F.when(F.col("dropped").isNull(), text).otherwise(rebuilt).alias("kept"), n_dropped.alias("n_dropped"))


def drop_repeated_lines(
    docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS, keep_emptied: bool = True
) -> DataFrame:
    """The documents with repeated lines kept only in the smallest doc_id that holds them.

    All columns stay; only ``text`` changes. All rows stay too, unless ``keep_emptied`` is false:
    then documents that lost their last words go, such as exact copies of earlier ones. Lines are compared without outer white
    space and with A-Z in lower case; lines under ``least_length`` code points always stay, as
    do null texts and rows with a null doc_id. Rows that share a doc_id count as one document.
    """
    out = _deduplicated(docs, least_length, least_documents)
    if not keep_emptied:
        out = out.where((F.col("n_dropped") == 0) | F.col("kept").rlike(r"[^\x20\x09-\x0D]"))
    return out.select(*[F.col("kept").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def line_report(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """What line deduplication does to each document: n_lines, n_dropped and the new text's SHA-256."""
    out = _deduplicated(docs, least_length, least_documents)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return out.select(
        "row.doc_id",
        n_lines.cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line deduplication of the documents, as a report."""
    return line_report(read_documents(spark, data_dir))
