"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns the documents that it
keeps; the last returns their places in training sequences. Between stages the documents are
written to the shared checkpoint folder, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.llm import decontaminate, linededup, neardup, packing, quality
from feedwright.llm.corpus import read_documents, stored
from feedwright.llm.tokens import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the likelihood ratio reject."""
    return quality.keep_good(docs, quality.fit(docs, quality.read_labels(spark, data_dir)))


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines that documents share in one document only, and drop documents that have no words left."""
    return linededup.drop_repeated_lines(docs, keep_emptied=False)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardup.keep_one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, decontaminate.read_benchmark(spark, data_dir))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near dedup", one_of_each),
    ("benchmark decontamination", clean_of_benchmarks),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
