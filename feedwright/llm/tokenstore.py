"""A corpus as token files: written in document order by one task per file, and read back."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from feedwright.llm.corpus import id_and_text, read_documents
from feedwright.llm.textarrays import text_chunks
from feedwright.llm.tokenfile import TokenFileReader, TokenFileWriter
from feedwright.llm.tokens import piece_tokenizer, tokenizer_file, with_end
from feedwright.session import scratch_folder

SHARDS = "shards.parquet"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write all ids to ``folder``, in ascending order of doc_id.

    Each range of document ids becomes one file, written under a name of its own and renamed
    when whole, so a task that is run again replaces its file. ``shards.parquet`` lists the
    files with the number of ids before each. ``folder`` must be shared by all executors.
    Each document ends with ``end_id``. A null text has that id only; rows with a null doc_id
    are left out; rows that share a doc_id are all written, in order of their text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        first = next(batches, None)
        if first is None:
            return
        context = TaskContext.get()
        part = context.partitionId()
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{root}/part-{part:06d}"
        unfinished = f"{name}-{context.taskAttemptId()}.unfinished"
        encoder = piece_tokenizer(tokenizer)
        with files.open_output_stream(unfinished) as out:
            writer = TokenFileWriter(out)
            for batch in chain([first], batches):
                doc_ids = batch.column(0).to_numpy()
                for chunk in text_chunks(batch.column(1)):
                    ids, sizes = with_end(*encoder.encode(chunk), end_id)
                    writer.add(doc_ids[chunk.rows], sizes, ids)
            writer.close()
        files.move(unfinished, f"{name}.ids")
        yield pa.RecordBatch.from_pydict({"part": [part], "n_docs": [writer.n_docs], "n_ids": [writer.n_ids]})

    texts = id_and_text(docs).where("doc_id IS NOT NULL")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # One row per file comes back: which files hold which stretch of the id stream.
    shards = sorted(ordered.mapInArrow(write, "part long, n_docs long, n_ids long").collect())
    starts = np.cumsum([0, *(s.n_ids for s in shards)]).tolist()
    rows = [(f"part-{s.part:06d}.ids", start, s.n_docs, s.n_ids) for s, start in zip(shards, starts)]
    spark = docs.sparkSession
    spark.createDataFrame(rows, "file string, start long, n_docs long, n_ids long").coalesce(1).write.parquet(f"{folder}/{SHARDS}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files, as written by ``write_token_files``.

    Columns: doc_id, start (ids of all documents before it), ids (little-endian unsigned
    32-bit integers), n_tokens and ids_crc32 (CRC-32 of ``ids``).
    """
    shards = sorted(spark.read.parquet(f"{folder}/{SHARDS}").select("file", "start").collect())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for k in batch.column(0).to_pylist():
                with files.open_input_file(f"{root}/{shards[k].file}") as file:
                    rows: list[tuple[int, int, bytes]] = []
                    size = 0
                    for doc_id, start, ids in TokenFileReader(file).documents():
                        rows.append((doc_id, shards[k].start + start, ids.tobytes()))
                        size += ids.nbytes
                        if size > 4 << 20:
                            yield _documents(rows)
                            rows, size = [], 0
                    yield _documents(rows)

    # One row per file, each in a partition of its own.
    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(read, "doc_id long, start long, ids binary, n_tokens long, ids_crc32 long")


def _documents(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc_ids, pa.int64()),
            pa.array(starts, pa.int64()),
            pa.array(ids, pa.binary()),
            pa.array([len(x) // 4 for x in ids], pa.int64()),
            pa.array([zlib.crc32(x) for x in ids], pa.int64()),
        ],
        ["doc_id", "start", "ids", "n_tokens", "ids_crc32"],
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' ids of a 50k byte-level vocabulary and return what the files hold.

    One row per document: doc_id, start (ids before it), n_tokens and the CRC-32 of its ids.
    """
    folder = scratch_folder(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
