"""Token ids, token files and packing against the tokenizer itself and plain searches."""

from __future__ import annotations

import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedwright.llm import packing, tokenstore
from feedwright.llm.textarrays import text_chunks
from feedwright.llm.tokenfile import TokenFileReader, TokenFileWriter
from feedwright.llm.tokens import PieceTokenizer, tokenizer_file
from feedwright.session import scratch_folder

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
TEXTS = [None, "", " ", "a b\n\nc  d  e", "It's 12,5 <|endoftext|> x", "word " * 5000, "same", "same"]


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_the_whole_text(name):
    random.seed(1)
    signs = [*"ab \n\t é́'st.,1  　\u0085中\r", "<|endoftext|>", "<|startoftext|>", "<|endof", "text|>"]
    texts = ["".join(random.choice(signs) for _ in range(random.randrange(30))) for _ in range(3000)] + TEXTS
    encoder, tokenizer = PieceTokenizer(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    for chunk in text_chunks(pa.array(texts), 5000):
        ids, sizes = encoder.encode(chunk)
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [ids_of(tokenizer, t) for t in chunk.texts()]


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 70_000])
@pytest.mark.parametrize("most", [1, 50_000, 2**32])
def test_token_file_round_trip(n, most):
    ids = np.random.default_rng(n).integers(0, most, n, np.uint64).astype(np.uint32)
    sizes = np.array([0, n // 3, n - n // 3, 0])
    file = io.BytesIO()
    writer = TokenFileWriter(file)
    writer.add(np.arange(2), sizes[:2], ids[: n // 3])
    writer.add(np.arange(2, 4), sizes[2:], ids[n // 3 :])
    writer.close()
    reader = TokenFileReader(file)
    docs = list(reader.documents())
    assert [(d, len(x)) for d, _, x in docs] == list(enumerate(sizes.tolist()))
    assert np.array_equal(np.concatenate([x for *_, x in docs]), ids)
    assert np.array_equal(reader.ids(100, 300), ids[100:300])


def test_files_hold_all_documents_in_order(spark, documents):
    folder = scratch_folder(spark, "token-files")
    tokenstore.write_token_files(documents(TEXTS), folder, tokenizer_file(FILES[0]), end_id=2)
    tokenizer, start = Tokenizer.from_file(tokenizer_file(FILES[0])), 0
    for k, row in enumerate(sorted(tokenstore.read_token_files(spark, folder).collect())):
        ids = np.array([*ids_of(tokenizer, TEXTS[k]), 2], "<u4").tobytes()
        assert (row.doc_id, row.start, bytes(row.ids), row.ids_crc32) == (k, start, ids, zlib.crc32(ids))
        start += row.n_tokens


def test_no_documents_give_no_files(spark, documents):
    folder = scratch_folder(spark, "token-files")
    tokenstore.write_token_files(documents([]), folder, tokenizer_file(FILES[0]), end_id=2)
    assert tokenstore.read_token_files(spark, folder).count() == 0


def test_best_fit_takes_the_tightest_bin():
    lengths = np.random.default_rng(3).integers(1, 101, 500)
    bins, _ = packing.best_fit(lengths, 100)
    rooms = []
    for length in sorted(lengths.tolist(), reverse=True):
        fit = min((k for k, room in enumerate(rooms) if room >= length), key=lambda k: rooms[k], default=None)
        if fit is None:
            rooms.append(100 - length)
        else:
            rooms[fit] -= length
    assert len(set(bins.tolist())) == len(rooms)
    assert np.bincount(bins, weights=lengths).max() <= 100


def test_sequences_are_gapless_and_whole(spark, documents):
    docs, tokenizer = documents(TEXTS), tokenizer_file(FILES[1])
    rows = packing.pack_documents(docs, tokenizer, end_id=1, capacity=64).collect()
    plain = Tokenizer.from_file(tokenizer)
    assert sum(r.length for r in rows) == sum(len(ids_of(plain, t)) + 1 for t in TEXTS)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_documents(documents([]), tokenizer, end_id=1).count() == 0


def test_short_pieces_fill_their_sequences(spark):
    columns = ["id AS doc_id", "0 AS piece", "0L AS start", "20L AS length", "0L AS ids_crc32"]
    rows = packing.pack_pieces(spark.range(60_000).selectExpr(*columns))
    assert rows.select("sequence_id").distinct().count() == -(-60_000 // (packing.CAPACITY // 20))


def test_a_full_memory_of_pieces_changes_no_ids(monkeypatch):
    monkeypatch.setattr("feedwright.llm.tokens.MOST_PIECES", 50)
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(40)) for _ in range(60)]
    encoder, tokenizer = PieceTokenizer(tokenizer_file(FILES[0])), Tokenizer.from_file(tokenizer_file(FILES[0]))
    for chunk in text_chunks(pa.array(texts), 300):
        ids, sizes = encoder.encode(chunk)
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [ids_of(tokenizer, t) for t in chunk.texts()]
