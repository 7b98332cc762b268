"""Near duplicates: documents linked by the Jaccard similarity of their word shingles.

Circulant MinHash bands propose pairs and every link is confirmed on the full shingle sets.
Documents with equal sets are one class from the start. A bucket of many similar texts is not
expanded into pairs: its members are compared with one of them, its head. Members that are then
still in different components can only be linked if they differ from the head in the same
shingles, so these differences lead to the pairs that are left. Links inside a component cannot
change it, so the components are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.corpus import id_and_text, read_documents, stored
from feedwright.llm.minhash import bands, signatures
from feedwright.llm.textarrays import TextChunk, mix, shingles, text_chunks
from feedwright.operators.components import component_labels
from feedwright.session import checkpoint_root

WORDS = 5
SIMILARITY_PERCENT = 80
# A pair at a similarity of 0.8 shares no band with a probability of 3 in a million.
BANDS = 32
BAND_SIZE = 5
# Hash buckets that tell rare shingles from common ones. They order the search and decide nothing.
COUNTERS = 1 << 18
# Rows of differences that a task hands over at once.
ROWS_AT_ONCE = 100_000


def sketches(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles, set_a and set_b (128 bits that identify the set) and bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                grams, doc = chunk_shingles(chunk, words)
                count = np.bincount(doc, minlength=len(chunk))
                keys = bands(signatures(grams, doc, len(chunk), BANDS * BAND_SIZE), BANDS)
                cuts = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
                columns = [pa.array(count, pa.int64())]
                for salt in (1, 2):
                    sums = np.zeros(len(grams) + 1, np.uint64)
                    np.cumsum(mix(grams + np.uint64(salt)), out=sums[1:])
                    ends = np.cumsum(count)
                    columns.append(pa.array((sums[ends] - sums[ends - count]).view(np.int64)))
                ids = batch.column(0).slice(chunk.rows.start, len(chunk))
                lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([ids, *columns, lists], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    return id_and_text(docs).where("doc_id IS NOT NULL").mapInArrow(sketch, schema)


def chunk_shingles(chunk: TextChunk, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a chunk's texts, sorted by text and hash, and the text each is from."""
    found = chunk.words()
    return shingles(chunk.hashes(found, lower=True), found.doc, words)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for chunk in text_chunks(column):
        grams, doc = chunk_shingles(chunk, words)
        cuts = np.searchsorted(doc, np.arange(len(chunk) + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield grams[a:b]


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b and further columns) with both texts first. ``texts``: doc_id and text, once each."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("text_a", "text_b", *pairs.columns)


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(shingle_sets(batch.column(0), words), shingle_sets(batch.column(1), words)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([2, 3]).filter(pa.array(linked, pa.bool_()))

    return with_texts(pairs.select("a", "b"), texts).mapInArrow(compare, "a long, b long")


def bucket_members(found: DataFrame, percent: int) -> DataFrame:
    """Buckets that several sets share: band, doc_id, head, and whether the sizes of the two allow a link.

    A bucket's head is the document with the most company in all its buckets together. That is
    a text in the middle of a group, which is similar to most of the others.
    """
    rows = found.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rows = stored(rows.join(shared, "band"), "buckets")
    company = rows.groupBy("doc_id").agg(F.sum("size").alias("company"))
    rows = rows.drop("size").join(company, "doc_id")
    head = F.min(F.struct(-F.col("company"), F.col("doc_id").alias("head"), F.col("n_shingles").alias("n"))).alias("first")
    heads = rows.groupBy("band").agg(head).select("band", "first.head", "first.n")
    alike = 100 * F.least("n", "n_shingles") >= percent * F.greatest("n", "n_shingles")
    return stored(rows.join(heads, "band").select("band", "doc_id", "head", alike.alias("alike")), "bucket-members")


def open_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """a, b (the head) and component of the members of buckets that hold more than one component."""
    own = members.join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = own.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    rows = own.join(mixed.where("least < most").select("band"), "band")
    return rows.select(F.col("doc_id").alias("a"), F.col("head").alias("b"), "component").distinct()


def shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts hold a shingle, summed over the shingles of each of COUNTERS hash buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                grams, _ = chunk_shingles(chunk, words)
                counts += np.bincount((grams % COUNTERS).astype(np.int64), minlength=COUNTERS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": counts[some]})

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = rows.toPandas()  # a row per bucket at most
    out = np.zeros(COUNTERS, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def leading_differences(a: np.ndarray, head: np.ndarray, percent: int, counts: np.ndarray) -> tuple[bool, np.ndarray, int]:
    """Whether a set is linked with its head, the differences that lead to other links, and the number of all.

    Differences are the shingles that only one of the two has. Say x is not linked with the head
    but is with m. Then both share more than half of m's differences (if m has the head's size),
    and all but a quarter of x's size of either's own (at 80 percent). So they meet in the first
    differences of each, in any order that is the same for all. Here what the head lacks comes
    first, rare shingles before common ones, so that few others meet.
    """
    extra = np.setdiff1d(a, head, assume_unique=True)
    extra = extra[np.argsort(counts[(extra % COUNTERS).astype(np.int64)], kind="stable")]
    apart = np.concatenate([extra, np.setdiff1d(head, a, assume_unique=True)])
    both, n = len(a) - len(extra), len(apart)
    linked = 100 * both >= percent * (len(a) + len(head) - both)
    shared = max(1, -((len(a) * (100 - percent) - percent * n) // percent))
    if linked:
        half = (n * (100 + percent) + (len(head) - len(a)) * (100 - percent)) // (2 * (100 + percent))
        shared = max(shared, half + 1)
    return linked, apart[: max(0, n + 1 - shared)], n


def differences(rows: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The leading differences of each member from its head: a, b, component, linked, shingle, rest and need.

    ``rest`` counts the differences from this one on. Two sets are similar enough if they share
    at least the sum of their ``need`` / (200 + 2 * percent) differences.
    """
    counts = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts, words))

    def batch_of(found: list[list[np.ndarray]], pairs: pa.RecordBatch) -> pa.RecordBatch:
        row, *own = map(np.concatenate, zip(*found))
        columns = [*pairs.take(pa.array(row)).columns, *map(pa.array, own)]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "component", "linked", "shingle", "rest", "need"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, found, rows = batch.select([2, 3, 4]), [], 0
            sets = zip(shingle_sets(batch.column(0), words), shingle_sets(batch.column(1), words))
            for k, (a, head) in enumerate(sets):
                linked, apart, n = leading_differences(a, head, percent, counts.value)
                size = len(apart)
                need = (100 + percent) * n - (100 - percent) * len(a)
                found.append([np.full(size, k), np.full(size, linked), apart.view(np.int64), n - np.arange(size), np.full(size, need)])
                rows += size
                if rows >= ROWS_AT_ONCE:
                    yield batch_of(found, pairs)
                    found, rows = [], 0
            if found:
                yield batch_of(found, pairs)

    schema = "a long, b long, component long, linked boolean, shingle long, rest long, need long"
    return with_texts(rows, texts).mapInArrow(compare, schema)


def remaining_pairs(found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may share enough differences from one head.

    At the first difference that two sets share, both must have as many left as they need to share.
    Then one of them at least has enough left by its own need. Only such rows look for others, so
    pages that share no more than a template don't meet each other.
    """
    key = ["b", "shingle"]
    mixed = found.groupBy(*key).agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    found = found.join(mixed.select(*key), key)
    others = found.selectExpr(*key, "a other", "component there", "linked near", "rest others_rest", "need others_need")
    enough = 2 * (100 + percent) * F.least("rest", "others_rest") >= F.col("need") + F.col("others_need")
    strong = found.where((100 + percent) * F.col("rest") >= F.col("need"))
    met = strong.join(others, key).where("component != there AND NOT (linked AND near)").where(enough)
    return met.select(F.least("a", "other").alias("a"), F.greatest("a", "other").alias("b")).distinct()


def components(found: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id and component (its smallest doc_id) of each document with a link to a different set.

    ``found``: doc_id, n_shingles and bands, one row for each distinct set.
    """
    checkpoint_root(found.sparkSession)
    members = bucket_members(found, percent)
    texts = stored(id_and_text(docs).join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidates")

    def labelled(links: DataFrame) -> DataFrame:
        return component_labels(links, "a", "b").withColumnRenamed("vertex", "doc_id")

    pairs = members.where("alike AND doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct()
    links = stored(confirmed(pairs, texts, words, percent), "links")
    labels = labelled(links)
    apart = stored(differences(open_members(members, labels), texts, words, percent), "differences")
    more = stored(confirmed(remaining_pairs(apart, percent), texts, words, percent), "more-links")
    return labels if more.isEmpty() else labelled(links.union(more))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Component of near duplicates of every document: doc_id, n_shingles, component_id, kept.

    Words are runs without white space, A-Z in lower case; a text's set holds its distinct
    shingles of ``words`` words, or its whole word sequence if it has fewer. Two documents are
    linked when the intersection of their sets is at least ``percent`` percent of the union.
    ``component_id`` is the smallest doc_id that links lead to, and only that one is kept. A
    text without words is linked with nothing. Rows with a null doc_id are left out; rows that
    share a doc_id are one vertex.
    """
    found = stored(sketches(docs, words), "sketches")
    same = found.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
    classes = stored(same.agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("set_a", "set_b", "n_shingles", "first.*"), "classes")
    linked = components(classes.select("doc_id", "n_shingles", "bands"), docs, words, percent)
    named = classes.select("set_a", "set_b", F.col("doc_id").alias("first")).join(
        linked.select(F.col("doc_id").alias("first"), "component"), "first", "left"
    )
    named = stored(named.select("set_a", "set_b", F.coalesce("component", "first").alias("component")), "class-components")
    rows = found.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.coalesce("component", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents without their near duplicates: the smallest doc_id of each component stays.

    All columns stay, and so do rows with a null doc_id.
    """
    gone = near_duplicates(docs, words, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, docs["doc_id"].cast("long") == gone["doc_id"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among the documents by shingles of two words."""
    return near_duplicates(read_documents(spark, data_dir), words=2)
