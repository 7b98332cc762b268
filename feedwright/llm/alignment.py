"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end at one byte, they cut a text into
groups, the smallest stretches that both cover with whole tokens. Inside a group, tokens of one
are linked with the tokens of the other that share bytes with them. Counting linked ids over the
corpus tells which token of one vocabulary usually stands for one of the other, for example to
carry embeddings over.

Texts are handled as Arrow columns, many at a time: token lists are flattened with their parent
indices, byte ends are cumulative sums of token lengths, and an Acero join on the ends lines both
sides up. Every stretch between two neighbouring ends is one link. Each part of the corpus counts
its links with a group-by, and Spark adds the parts up and brings the totals back to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.corpus import id_and_text, read_documents, stored
from feedwright.llm.textarrays import Spans, TextChunk, text_chunks
from feedwright.llm.tokens import KnownPieces, PieceTokenizer, in_parts, pieces, tokenizer_file

# Stands for a piece whose tokens don't spell its bytes. Texts that hold one are not aligned.
MISFIT = 0xFFFFFFFF
# Bytes of texts that are aligned at a time and counted together, one text at least.
PART_BYTES = 2 << 20
SPACE = "▁"  # how word-piece vocabularies write a space

ALIGNED = (
    "part long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links array<int>, link int, a int, b int, times long"
)


@cache
def byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as signs from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Side:
    """A tokenizer, how it cuts chunks of texts that begin with a space, and the bytes of its tokens."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = token_bytes
        self.lengths = np.array([len(x) for x in token_bytes], np.int64)
        self.known = KnownPieces(self._checked)

    def _checked(self, texts: list[str]) -> list[list[int]]:
        spelt = lambda ids: b"".join(self.token_bytes[i] for i in ids)
        return [ids if spelt(ids) == text.encode() else [MISFIT] for text, ids in zip(texts, self.encode_pieces(texts))]

    def encode(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunk's texts in order, and the number of ids of each text."""
        return in_parts(chunk, lambda part: self.known.encode(part, self.cut(part)))


class ByteSide(Side):
    """A byte-level tokenizer of the ``tokenizers`` library; special tokens in texts are plain text."""

    def __init__(self, path: str):
        tokenizer = PieceTokenizer(path, plain=True)
        inner, sign = tokenizer.tokenizer, byte_of_sign()
        tokens = [inner.id_to_token(i) or "" for i in range(inner.get_vocab_size())]
        super().__init__([bytes(sign[c] for c in t) if all(c in sign for c in t) else t.encode() for t in tokens])
        self.encode_pieces, self.cut = tokenizer.encode_texts, pieces


class WordPieceSide(Side):
    """A ``sentencepiece`` model that puts a space before a text and whose tokens hold spaces at their start only."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        tokens = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in t.lstrip(SPACE) for t in tokens):
            raise ValueError(f"{path}: tokens that reach over a word's end are not supported")
        self.space = self.model.piece_to_id(SPACE)
        as_bytes = lambda i, t: bytes([int(t[1:-1], 16)]) if self.model.is_byte(i) else t.replace(SPACE, " ").encode()
        super().__init__([as_bytes(i, t) for i, t in enumerate(tokens)])

    def encode_pieces(self, texts: list[str]) -> list[list[int]]:
        """The model adds the space that every piece begins with, but not to an empty text."""
        found = self.model.encode([text[1:] for text in texts], num_threads=1)
        return [ids or [self.space] for ids in found]

    def cut(self, chunk: TextChunk) -> Spans:
        """The chunk's texts cut at every space that follows another character."""
        space, cut = chunk.data == 0x20, chunk.first_bytes()
        cut[1:] |= space[1:] & ~space[:-1]
        start = np.flatnonzero(cut)
        return Spans(chunk.docs_of(start), start, np.append(start[1:], len(chunk.data)))


@cache
def sides(byte_file: str, piece_file: str) -> tuple[Side, Side]:
    """This worker's tokenizers, with what they have learnt in earlier tasks."""
    return ByteSide(byte_file), WordPieceSide(piece_file)


@cache
def written_ids(size: int) -> pa.Array:
    """Every id in decimal, followed by each of the signs that can come after it in a group."""
    return pa.array([f"{i}{sign}" for i in range(size) for sign in (",", "|", ";", "")])


def token_lists(ids: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids, pa.uint32()))


def fitting(tokens: pa.ListArray) -> np.ndarray:
    """True for texts whose tokens spell them."""
    good = np.ones(len(tokens), bool)
    parents = pc.list_parent_indices(tokens).to_numpy()
    good[parents[np.flatnonzero(pc.equal(pc.list_flatten(tokens), MISFIT).to_numpy(zero_copy_only=False))]] = False
    return good


def token_ends(tokens: pa.ListArray, side: Side, name: str) -> pa.Table:
    """Ids, the text of each token, and the byte where it ends, counted over all texts."""
    ids = pc.list_flatten(tokens)
    ends = pc.cumulative_sum(pa.array(side.lengths).take(ids))
    return pa.table({"end": ends, name: ids, f"text_{name}": pc.list_parent_indices(tokens)})


def group_digests(a: pa.Table, b: pa.Table, shared: np.ndarray, n_texts: int, size: int) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    group_a, group_b = (np.searchsorted(shared, t["end"].to_numpy()) for t in (a, b))
    place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
    text_a, text_b = a["text_a"].to_numpy(), b["text_b"].to_numpy()
    last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
    written = np.empty(len(a) + len(b), np.int64)
    written[place_a] = a["a"].to_numpy() * np.int64(4) + last_a
    written[place_b] = b["b"].to_numpy() * np.int64(4) + 2 * last_b + (np.diff(text_b, append=-1) != 0)
    pieces = written_ids(size).take(pa.array(written))
    _, offsets, data = pieces.buffers()
    cuts = np.frombuffer(offsets, np.int32)[np.searchsorted(text_a, np.arange(n_texts + 1)) + np.searchsorted(text_b, np.arange(n_texts + 1))]
    data = memoryview(data)
    return [hashlib.sha256(data[x:y]).hexdigest() for x, y in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def aligned(ids: pa.Array, chunks: list[TextChunk], byte_side: Side, piece_side: Side, part: int) -> Iterator[pa.RecordBatch]:
    """Rows of a part: one for each text, and one for each pair of ids that are linked in the part."""
    used = []
    filled = np.concatenate([np.diff(c.bounds) > 1 for c in chunks])  # more than the space in front
    for side in (byte_side, piece_side):
        found, sizes = zip(*(side.encode(c) for c in chunks))
        used.append(token_lists(np.concatenate(found), np.concatenate(sizes)))
    good = filled & fitting(used[0]) & fitting(used[1])
    a, b = (token_ends(x.filter(pa.array(good)), side, name) for x, side, name in zip(used, (byte_side, piece_side), "ab"))
    n_texts, columns = int(good.sum()), {}
    links = a.join(b, "end", join_type="full outer", use_threads=False).sort_by("end")
    both = pc.and_(pc.is_valid(links["a"]), pc.is_valid(links["b"])).to_numpy()
    text = pc.fill_null_backward(links["text_a"]).to_numpy()
    pair = pa.table({name: pc.fill_null_backward(links[name]) for name in "ab"})
    columns["n_a"], columns["n_b"] = (np.bincount(t[f"text_{name}"].to_numpy(), minlength=n_texts) for t, name in ((a, "a"), (b, "b")))
    columns["n_groups"], columns["n_links"] = np.bincount(text[both], minlength=n_texts), np.bincount(text, minlength=n_texts)
    size = max(len(byte_side.lengths), len(piece_side.lengths))
    digests = group_digests(a, b, links["end"].to_numpy()[both], n_texts, size)

    # Pairs are numbered within the part; a text keeps the numbers of its links.
    code = pc.add(pc.multiply(pair["a"].cast(pa.int64()), size), pair["b"].cast(pa.int64())).combine_chunks()
    code = code.dictionary_encode()
    counted = pa.table({"link": code.indices}).group_by("link", use_threads=False).aggregate([([], "count_all")])
    codes = code.dictionary.take(counted["link"].combine_chunks()).to_numpy()
    numbers = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(columns["n_links"])), pa.int32()), code.indices)

    where = np.cumsum(good) - 1
    at = pa.array(np.where(good, where, 0), mask=~good)
    rows = {name: pc.fill_null(pa.array(x, pa.int64()).take(at), 0) for name, x in columns.items()}
    rows |= {"doc_id": ids, "groups_sha256": pc.fill_null(pa.array(digests, pa.string()).take(at), ""), "links": numbers.take(at)}
    pairs = {"link": counted["link"], "a": pa.array(codes // size), "b": pa.array(codes % size), "times": counted["count_all"]}
    names = ALIGNED.replace(",", "").split()[::2]
    kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
    schema = pa.schema(list(zip(names, kinds)))
    for found, n in ((rows, len(ids)), (pairs, len(codes))):
        found["part"] = pa.array(np.full(n, part))
        table = pa.table([found[c].cast(kind) if c in found else pa.nulls(n, kind) for c, kind in zip(names, kinds)], schema=schema)
        yield from table.combine_chunks().to_batches(max_chunksize=50_000)


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Groups and links of every text, and the linked pairs of ids of every part of the corpus.

    Rows with a ``doc_id`` or ``links`` are texts: n_a, n_b, n_groups, n_links, groups_sha256, and the
    number of each link's pair in its part. The other rows are these pairs: part, link, a, b and times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_side, piece_side = sides(byte_file, piece_file)
        part = TaskContext.get().partitionId() << 32
        ids, chunks, size = [], [], 0
        for batch in batches:
            spaced = pc.binary_join_element_wise(" ", pc.fill_null(batch.column(1), ""), "")
            for chunk in text_chunks(spaced):
                ids.append(batch.column(0).slice(chunk.rows.start, len(chunk)))
                chunks.append(chunk)
                size += len(chunk.data)
                if size >= PART_BYTES:
                    yield from aligned(pa.concat_arrays(ids), chunks, byte_side, piece_side, part)
                    part, ids, chunks, size = part + 1, [], [], 0
        if chunks:
            yield from aligned(pa.concat_arrays(ids), chunks, byte_side, piece_side, part)

    return id_and_text(docs).mapInArrow(run, ALIGNED)


def pair_counts(found: DataFrame) -> DataFrame:
    """Linked ids over the whole corpus: a, b, count, and whether no other ``a`` is linked with ``b`` more often."""
    counts = found.where("link IS NOT NULL").groupBy("a", "b").agg(F.sum("times").alias("count"))
    # At most one row for each token of the first vocabulary shares a ``b``.
    most = F.max("count").over(Window.partitionBy("b"))
    return counts.withColumn("best", F.col("count") == most)


def vocabulary_links(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Which ids of the two vocabularies stand for the same bytes, and how often: a, b, count and best."""
    return pair_counts(stored(align(docs, byte_file, piece_file), "aligned"))


def aligned_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document, how its tokens under both tokenizers correspond.

    Columns: doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair of ids is the most
    frequent one of its ``b`` in the corpus, ties included), count_sum (the corpus-wide counts of its
    links, added up) and groups_sha256. ``byte_file`` is a byte-level vocabulary (a), ``piece_file`` a
    word-piece model (b), which both read a text with a space before it.

    Null and empty texts have no tokens, and neither have those that a tokenizer doesn't spell
    exactly: all their numbers are 0 and the digest is ''. There is one row per row of ``docs``,
    repeated ones included, and each counts for the corpus; an empty table gives no rows.
    """
    found = stored(align(docs, byte_file, piece_file), "aligned")
    pairs = found.where("link IS NOT NULL").select("part", "link", "a", "b")
    totals = pairs.join(pair_counts(found), ["a", "b"]).select(F.col("part").alias("in_part"), "link", "count", "best")
    texts = found.where("link IS NULL").select("part", "doc_id", "n_a", "n_b", "n_groups", "n_links", "links", "groups_sha256")

    def add_up(texts: pa.Table, totals: pa.Table) -> pa.Table:
        count, best = np.zeros((2, len(totals)), np.int64)
        link = totals["link"].to_numpy()
        count[link], best[link] = totals["count"].to_numpy(), totals["best"].to_numpy()
        links = texts["links"].combine_chunks()
        at = pc.list_flatten(links).to_numpy()
        cuts = np.append(0, np.cumsum(texts["n_links"].to_numpy()))
        sums = [np.diff(np.append(0, np.cumsum(x[at]))[cuts]) for x in (best, count)]
        columns = [*texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"]).columns, *map(pa.array, sums), texts["groups_sha256"]]
        return pa.table(columns, names=schema.replace(",", "").split()[::2])

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return texts.groupBy("part").cogroup(totals.groupBy("in_part")).applyInArrow(add_up, schema)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the documents' tokens in a 50k byte-level and a 32k word-piece vocabulary correspond."""
    return aligned_documents(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
