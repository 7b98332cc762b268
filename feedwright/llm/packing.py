"""Training sequences of bounded length, packed from whole documents by best-fit decreasing."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.corpus import id_and_text, read_documents, stored
from feedwright.llm.textarrays import text_chunks
from feedwright.llm.tokens import piece_tokenizer, tokenizer_file, with_end

# Tokens that a sequence holds at most.
CAPACITY = 4096
# Pieces packed together at least, for a good fit, and the full sequences that their tokens make at
# least: a group may leave one part-filled sequence, so short pieces waste a tenth of a percent at most.
GROUP_PIECES, GROUP_SEQUENCES = 8192, 1024

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


class OpenBins:
    """Open bins by what they can still take, in a segment tree over the capacities.

    A node counts the open bins below it, so the tightest bin that takes a length is found,
    and the tree updated, in as many steps as the capacity has bits.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, number: int, room: int) -> None:
        """Open a bin, or give one back, with ``room`` left."""
        self.bins[room].append(number)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``length``, and that room."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.bins[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length: longest first, each into the open bin that it fills best."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, tree = 0, OpenBins(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        number, room = found
        bins[i], offsets[i] = number, capacity - room
        if room > length:
            tree.put(number, room - length)
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, cut where a document is longer than ``capacity``.

    Columns: doc_id, piece (from 0), start (the document's ids before it), length, ids_crc32
    and ids (little-endian unsigned 32-bit integers). A null text has its end token only.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_tokenizer(tokenizer)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                ids, sizes = with_end(*encoder.encode(chunk), end_id)
                count = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                data = memoryview(ids.astype("<u4").tobytes())
                first = (np.cumsum(sizes) - sizes)[row] + start
                parts = [data[4 * a : 4 * b] for a, b in zip(first.tolist(), (first + length).tolist())]
                doc_ids = batch.column(0).slice(chunk.rows.start, len(chunk)).take(pa.array(row))
                crc = pa.array([zlib.crc32(x) for x in parts], pa.int64())
                columns = [doc_ids, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), crc]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.binary())], PIECES.replace(",", "").split()[::2])

    return id_and_text(docs).mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece a sequence and a place in it; other columns stay.

    ``pieces`` is counted first, so it should be a stored table. Pieces are dealt by a hash of
    document and piece into groups, whatever their source, and each group is packed by one task.
    A group has about ``group_pieces``, or more if those are short. Columns added: sequence_id
    and offset. Sequences are gapless from offset 0 and hold at most ``capacity`` tokens; a piece
    must not be longer.
    """
    count, tokens = pieces.agg(F.count("*"), F.sum("length")).first()
    groups = max(1, min(math.ceil(count / group_pieces), (tokens or 0) // (GROUP_SEQUENCES * capacity)))
    names = pieces.columns

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("length", "doc_id", "piece")])
        bins, offsets = best_fit(table["length"].to_numpy(), capacity)
        sequence = table["pack_group"].to_numpy().astype(np.int64) * (1 << 32) + bins
        return table.select(names).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int")
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as best fit finds.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only
    documents longer than a sequence are cut. An empty table gives no rows; repeated rows are
    packed as often as they occur.
    """
    pieces = token_pieces(docs, tokenizer, end_id, capacity).drop("ids")
    return pack_pieces(stored(pieces, "pieces"), capacity)


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The training sequences themselves: sequence_id, doc_ids, lengths and ids.

    ``doc_ids`` and ``lengths`` name the pieces of a sequence in order; ``ids`` are their
    token ids, one after another.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity), "token-pieces")
    places = pack_pieces(pieces.select("doc_id", "piece", "length", "ids_crc32"), capacity)
    ids = pieces.select("doc_id", "piece", "ids_crc32", "ids").dropDuplicates(["doc_id", "piece", "ids_crc32"])
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"i.{c}")) for c in ("doc_id", "piece", "ids_crc32")]
    placed = places.alias("p").join(ids.alias("i"), same).select("sequence_id", F.struct("offset", "p.doc_id", "length", "ids").alias("part"))
    parts = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    whole = F.aggregate("parts.ids", F.unhex(F.lit("")), lambda a, b: F.concat(a, b))
    return parts.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias("lengths"), whole.alias("ids"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents' ids of a 49k lower-case vocabulary into sequences of 4,096 tokens."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)
