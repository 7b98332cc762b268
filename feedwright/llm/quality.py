"""Quality filter: simple text rules, then a likelihood ratio between trusted and raw n-grams.

Words and word pairs are hashed into a fixed number of buckets. The share of each bucket in
trusted documents and in the whole corpus gives two multinomials. A document's score is the
mean log ratio of the two over its n-grams, so its length does not matter. The threshold
comes from labelled documents that the trusted counts did not use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.corpus import id_and_text, python_session, read_documents
from feedwright.llm.textarrays import TextChunk, ngrams, text_chunks
from feedwright.sources.tables import table_path

BUCKETS = 1 << 18
# Labelled documents used at most: half of them for the trusted counts, half for the threshold.
MOST_LABELLED = 40_000
# Prior count of every bucket, at the size of the trusted text.
SMOOTHING = 1.0

# Base rules: too short, or mostly repetition.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class QualityModel:
    """Log ratio of trusted to raw share per bucket, and the least score of a kept document."""

    ratios: np.ndarray
    threshold: float


def statistics(chunk: TextChunk) -> dict[str, np.ndarray]:
    """The base rules' figures for each text of a chunk.

    n_words and word_chars (their code points); n_symbols; n_dup_lines: lines with a word that
    equal an earlier line; n_repeat_words: words within three-word windows that occur twice or
    more in the text.
    """
    n, words = len(chunk), chunk.words()
    symbols = np.zeros(len(chunk.data) + 1, np.int64)
    np.cumsum(_SYMBOL[chunk.data], out=symbols[1:])
    lines = chunk.lines()
    inner = chunk.stripped(lines)
    full = inner.end > inner.start
    keys = pd.DataFrame({"doc": lines.doc[full], "line": chunk.hashes(lines)[full]})
    windows, at = ngrams(chunk.hashes(words), words.doc, 3)
    codes, _ = pd.factorize(windows ^ (words.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    at = at[np.bincount(codes)[codes] > 1] if len(codes) else at
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[at + k] = True
    return {
        "n_words": words.per_doc(n),
        "word_chars": np.bincount(words.doc, weights=chunk.lengths(words), minlength=n).astype(np.int64),
        "n_symbols": symbols[chunk.bounds[1:]] - symbols[chunk.bounds[:-1]],
        "n_dup_lines": np.bincount(keys["doc"][keys.duplicated()], minlength=n),
        "n_repeat_words": np.bincount(words.doc[repeated], minlength=n),
    }


def base_failures(found: dict[str, np.ndarray]) -> np.ndarray:
    repeated = 100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"]
    return (found["n_words"] < LEAST_WORDS) | repeated


def buckets(chunk: TextChunk, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and the text it is from."""
    words = chunk.words()
    single = chunk.hashes(words)
    pairs, at = ngrams(single, words.doc, 2)
    hashes = np.concatenate([single, pairs])
    return (hashes % np.uint64(n_buckets)).astype(np.int64), np.concatenate([words.doc, words.doc[at]])


def scores(chunk: TextChunk, ratios: np.ndarray) -> np.ndarray:
    """Mean log ratio of each text's n-grams; 0 for a text without words."""
    bucket, doc = buckets(chunk, len(ratios))
    total = np.bincount(doc, weights=ratios[bucket], minlength=len(chunk))
    return total / np.maximum(1, np.bincount(doc, minlength=len(chunk)))


def bucket_counts(docs: DataFrame, trusted: np.ndarray, n_buckets: int) -> np.ndarray:
    """N-grams per bucket, in all documents and in those whose ids are in ``trusted``: shape (2, n_buckets)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            good = np.isin(batch.column(0).fill_null(-1).to_numpy(), trusted)
            for chunk in text_chunks(batch.column(1)):
                bucket, doc = buckets(chunk, n_buckets)
                counts[0] += np.bincount(bucket, minlength=n_buckets)
                counts[1] += np.bincount(bucket[good[chunk.rows][doc]], minlength=n_buckets)
        some = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_pydict({"bucket": some, "raw": counts[0][some], "good": counts[1][some]})

    rows = id_and_text(docs).mapInArrow(count, "bucket long, raw long, good long").groupBy("bucket")
    found = rows.agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas()  # a row per bucket at most
    out = np.zeros((2, n_buckets))
    out[:, found["bucket"].to_numpy(np.int64)] = found[["raw", "good"]].to_numpy(np.float64).T
    return out


def best_threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """The cut with the best mean of kept good and rejected bad shares, midway between the scores around it.

    Of equally good cuts the lowest is taken, which keeps most. Without bad scores all is kept.
    """
    if not len(bad) or not len(good):
        return -np.inf
    values = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([[-np.inf], (values[1:] + values[:-1]) / 2])
    kept = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    rejected = np.searchsorted(np.sort(bad), cuts) / len(bad)
    return float(cuts[np.argmax(kept + rejected)])


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED, n_buckets: int = BUCKETS) -> QualityModel:
    """Learn from all documents and from labels (doc_id, quality: 1 good, 0 bad).

    At most ``most_labelled`` labels are used, chosen by a hash of the document's id; rows with
    nulls are left out. Raw counts cover every document.
    """
    python_session(docs.sparkSession)
    named = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    named = named.dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_labelled)
    known = named.toPandas()
    ids, good = known["doc_id"].to_numpy(np.int64), known["quality"].to_numpy(np.int64) > 0
    first = np.arange(len(ids)) % 2 == 0
    raw, trusted = bucket_counts(docs, ids[good & first], n_buckets)
    if not trusted.any():
        return QualityModel(np.zeros(n_buckets), -np.inf)
    # Both multinomials get the same prior for their size, so a bucket with little evidence has a ratio near 1.
    ratios = np.log((trusted + SMOOTHING) / (raw * (trusted.sum() / raw.sum()) + SMOOTHING))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                open_case = ~base_failures(statistics(chunk))  # the rules decide the others
                ids = batch.column(0).slice(chunk.rows.start, len(chunk))
                rows = pa.RecordBatch.from_arrays([ids, pa.array(scores(chunk, ratios))], ["doc_id", "score"])
                yield rows.filter(pa.array(open_case))

    held = docs.sparkSession.createDataFrame([(i,) for i in ids[~(good & first)].tolist()], "doc_id long")
    texts = id_and_text(docs).join(F.broadcast(held), "doc_id", "left_semi")
    scored = texts.mapInArrow(score, "doc_id long, score double").toPandas()  # bounded by most_labelled
    is_good = np.isin(scored["doc_id"], ids[good])
    return QualityModel(ratios, best_threshold(scored["score"][is_good].to_numpy(), scored["score"][~is_good].to_numpy()))


def judge(chunk: TextChunk, model: QualityModel) -> dict[str, np.ndarray]:
    """Statistics, ``base_failed``, ``score`` and ``kept`` for each text."""
    out = statistics(chunk)
    out["base_failed"] = base_failures(out)
    out["score"] = scores(chunk, model.ratios)
    out["kept"] = ~out["base_failed"] & (out["score"] >= model.threshold)
    return out


def quality_report(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: doc_id, the base figures, base_failed, kept and score.

    A null text has no words. Repeated rows are judged alike and all returned; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                found = judge(chunk, shared.value)
                ids = batch.column(0).slice(chunk.rows.start, len(chunk))
                columns = [*STATISTICS, "base_failed", "kept", "score"]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[c]) for c in columns)], ["doc_id", *columns])

    figures = ", ".join(f"{c} long" for c in STATISTICS)
    return id_and_text(docs).mapInArrow(report, f"doc_id long, {figures}, base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the rules and the model keep, with all their columns; repeated rows stay repeated."""
    python_session(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [judge(chunk, shared.value)["kept"] for chunk in text_chunks(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate([*kept, np.zeros(0, bool)]), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with a model of the corpus and its labels."""
    docs = read_documents(spark, data_dir)
    return quality_report(docs, fit(docs, read_labels(spark, data_dir)))
