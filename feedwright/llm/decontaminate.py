"""Benchmark passages in documents: rare n-grams as seeds, then Smith-Waterman alignment.

An item's rarest word pairs, counted over all documents, lead to the places where a document
may hold it. The text around each place is aligned word by word with the item, so copies with
changed, added or missing words are found too. Items are handled in blocks of bounded size,
each against all documents.

No copy is missed. Its alignment score is its matched words less its edits, and each edit parts
the matched words once at most. So a copy that reaches a score of s has at least s - 1 of the
item's n - 1 word pairs, and any n - s + 1 of them include one that it has.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.corpus import id_and_text, python_session, read_documents
from feedwright.llm.textarrays import Spans, TextChunk, ngrams, text_chunks
from feedwright.sources.tables import table_path

SEED_WORDS = 2
# A leak's alignment score as a share of the item's words; a match gives 1, a change or gap takes 1.
LEAST_SIMILARITY = 0.5
# The least score of a leak; a shorter item must be there as a whole. Stock phrases stay below it.
LEAST_WORDS = 8
# Shorter items are not looked for.
LEAST_ITEM_WORDS = 3
# Code points of items that are broadcast at once.
BLOCK_CHARACTERS = 16_000_000

_AROUND_WORDS = np.zeros(256, bool)
_AROUND_WORDS[list((string.punctuation + string.whitespace).encode())] = True


@dataclass
class ItemBlock:
    """Items as word hashes, the least score of a leak of each, and their seeds.

    Of a seed there are its hash, item and place in the item, sorted by hash.
    """

    item_ids: list
    words: list[np.ndarray]
    least: np.ndarray
    seeds: np.ndarray
    items: np.ndarray
    places: np.ndarray


def least_scores(sizes: np.ndarray) -> np.ndarray:
    """The alignment score from which a text holds an item of so many words."""
    return np.maximum(np.ceil(sizes * LEAST_SIMILARITY).astype(np.int64), np.minimum(sizes, LEAST_WORDS))


def bare_words(chunk: TextChunk) -> Spans:
    """The chunk's words without ASCII punctuation around them; words of nothing else stay."""
    found = chunk.words()
    bare = chunk.stripped(found, _AROUND_WORDS)
    some = bare.start < bare.end
    return Spans(found.doc, np.where(some, bare.start, found.start), np.where(some, bare.end, found.end))


def item_blocks(benchmark: DataFrame, most: int = BLOCK_CHARACTERS) -> Iterator[ItemBlock]:
    """The items in blocks of about ``most`` code points, with all their word pairs as seeds."""
    texts = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    count = max(1, math.ceil((texts.agg(F.sum(F.length("text"))).first()[0] or 0) / most))
    for k in range(count):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k).orderBy("item_id", "text").collect()
        words: list[np.ndarray] = []
        for chunk in text_chunks(pa.array([r.text for r in rows], pa.large_string())):
            found = bare_words(chunk)
            cuts = np.searchsorted(found.doc, np.arange(1, len(chunk)))
            words += np.split(chunk.hashes(found, lower=True), cuts)
        if not words:
            continue
        item = np.repeat(np.arange(len(words)), [len(w) for w in words])
        first = np.cumsum([0, *(len(w) for w in words)])
        seeds, at = ngrams(np.concatenate(words), item, SEED_WORDS)
        least = least_scores(np.array([len(w) for w in words]))
        long = np.array([len(w) for w in words])[item[at]] >= LEAST_ITEM_WORDS
        seeds, at = seeds[long], at[long]
        order = np.argsort(seeds, kind="stable")
        yield ItemBlock([r.item_id for r in rows], words, least, seeds[order], item[at][order], (at - first[item[at]])[order])


def seed_hits(chunk: TextChunk, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of the chunk, each word's text, and for each seed found its number and word place."""
    found = bare_words(chunk)
    words = chunk.hashes(found, lower=True)
    grams, at = ngrams(words, found.doc, SEED_WORDS)
    number = np.minimum(np.searchsorted(seeds, grams), max(0, len(seeds) - 1))
    hit = np.flatnonzero(seeds[number] == grams) if len(seeds) else np.zeros(0, np.int64)
    return words, found.doc, number[hit], at[hit]


def rare_seeds(docs: DataFrame, block: ItemBlock) -> ItemBlock:
    """The block with as many of each item's rarest seeds as every leak must share one of.

    Rare are those that few documents hold.
    """
    distinct = np.unique(block.seeds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(distinct), np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                _, doc, number, at = seed_hits(chunk, distinct)
                once = np.unique(doc[at] * len(distinct) + number)
                total += np.bincount(once % max(1, len(distinct)), minlength=len(distinct))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"seed": some, "n": total[some]})

    rows = id_and_text(docs).mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(len(distinct), np.int64)
    for r in rows:  # a row per seed of the block at most
        frequency[r.seed] = r.n
    often = frequency[np.searchsorted(distinct, block.seeds)]
    order = np.lexsort((block.places, often, block.items))
    items = block.items[order]
    rank = np.arange(len(items)) - np.searchsorted(items, items)
    enough = np.array([len(w) for w in block.words]) - block.least + 1
    kept = np.sort(order[rank < enough[items]])
    return replace(block, seeds=block.seeds[kept], items=block.items[kept], places=block.places[kept])


def align(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment score of the item with each row of word hashes."""
    steps = np.arange(windows.shape[1] + 1, dtype=np.int32)
    above = np.zeros((len(windows), windows.shape[1] + 1), np.int32)
    best = np.zeros(len(windows), np.int32)
    for word in item:
        row = np.zeros_like(above)
        np.maximum(above[:, :-1] + np.where(windows == word, 1, -1), above[:, 1:] - 1, out=row[:, 1:])
        np.maximum(row, 0, out=row)
        # A gap in the item costs 1 a word: the best earlier score less the distance to it.
        above = np.maximum.accumulate(row + steps, axis=1) - steps
        best = np.maximum(best, above.max(axis=1))
    return best


def leaks(chunk: TextChunk, block: ItemBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and similarity of every item that a text of the chunk holds."""
    words, doc, low, at = seed_hits(chunk, block.seeds)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    high = np.searchsorted(block.seeds, block.seeds[low], side="right")
    # A seed may be in several items: one candidate for each.
    count = high - low
    seed = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at, item = np.repeat(at, count), block.items[seed]
    sizes = np.array([len(w) for w in block.words])
    # Where the item would begin. Starts in one stretch of the item's length share a window.
    cell = (at - block.places[seed]) // sizes[item]
    _, first = np.unique(np.stack([doc[at], item, cell]), axis=1, return_index=True)
    owner, item, cell = doc[at[first]], item[first], cell[first]
    bounds = np.searchsorted(doc, np.arange(len(chunk) + 1))
    pairs = np.zeros(len(words), np.uint64)
    grams, places = ngrams(words, doc, SEED_WORDS)
    pairs[places] = grams
    order = np.argsort(item, kind="stable")
    found = [np.zeros((3, 0))]
    for mine in np.split(order, np.flatnonzero(np.diff(item[order])) + 1):
        k = item[mine[0]]
        size, least = sizes[k], block.least[k]
        # A leak has at most size - least added words, before the seed or after it.
        place = cell[mine][:, None] * size + np.arange(least - size, 3 * size - least)
        inside = (place >= bounds[owner[mine]][:, None]) & (place < bounds[owner[mine] + 1][:, None])
        place = np.clip(place, 0, len(words) - 1)
        own = np.sort(ngrams(block.words[k], np.zeros(size, np.int64), SEED_WORDS)[0])
        near = pairs[place]
        shared = inside & (own[np.minimum(np.searchsorted(own, near), len(own) - 1)] == near)
        enough = shared.sum(axis=1) >= least - 1
        if enough.any():
            windows = np.where(inside, words[place], np.uint64(0))[enough]
            score = align(block.words[k], windows)
            found.append(np.stack([owner[mine][enough], np.full(len(score), k), score / size])[:, score >= least])
    owner, item, similarity = np.concatenate(found, axis=1)
    order = np.lexsort((-similarity, item, owner))
    owner, item, similarity = owner[order].astype(np.int64), item[order].astype(np.int64), similarity[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (item[1:] != item[:-1])
    return owner[new], item[new], similarity[new]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id and similarity, the best of each pair.

    ``similarity`` is 1 for an exact copy. Words are compared with A-Z in lower case and without
    punctuation around them. Items of up to eight words count only as a whole. Null texts hold
    nothing, and items of fewer than three words are not looked for.
    """
    spark = python_session(docs.sparkSession)
    kind = benchmark.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"doc_id long, item_id {kind}, similarity double")
    for block in item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(rare_seeds(docs, block))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_chunks(batch.column(1)):
                    doc, item, similarity = leaks(chunk, shared.value)
                    ids = batch.column(0).slice(chunk.rows.start, len(chunk)).take(pa.array(doc))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(item), pa.array(similarity)], ["doc_id", "item", "similarity"])

        found = id_and_text(docs).mapInArrow(find, "doc_id long, item long, similarity double")
        names = spark.createDataFrame(list(enumerate(block.item_ids)), f"item long, item_id {kind}")
        out = out.union(found.join(F.broadcast(names), "item").select("doc_id", "item_id", "similarity"))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    spark = python_session(docs.sparkSession)
    column = docs.columns.index("text")
    out = docs
    for block in item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(rare_seeds(docs, block))

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for chunk in text_chunks(batch.column(column)):
                    clean[chunk.rows.start + leaks(chunk, shared.value)[0]] = False
                yield batch.filter(pa.array(clean))

        out = out.mapInArrow(keep, docs.schema)
    return out


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that the documents hold."""
    return benchmark_leaks(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
