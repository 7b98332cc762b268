"""A binary file of token ids in patched frame-of-reference blocks.

The ids of all documents form one stream, cut into blocks of 256. A block stores its least id
and, for every id, the difference to it in as many bits as a chosen percentile of the
differences needs. Larger differences are patched: their low bits are packed with the others
and their high bits go to an exception list with their place in the block.

Layout, little-endian: ``MAGIC``, then for each run of blocks their packed words and their
exceptions, then the block index (least id, width, exceptions, and where words and exceptions
begin), the document index (doc_id, first id) and a footer. A reader can therefore fetch any
range of ids without the rest of the file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

MAGIC = b"PFORIDS1"
BLOCK = 256
# Share of a block's ids whose differences fit the packed width.
PERCENTILE = 0.98
# Blocks packed or unpacked at a time.
RUN = 2048

_FOOTER = struct.Struct("<QQQQ8s")  # place of the index, blocks, documents, ids, magic
_PATCH = np.dtype([("place", "u1"), ("high", "<u4")])
_BLOCKS = np.dtype([("least", "<u4"), ("width", "u1"), ("patches", "<u2"), ("words_at", "<u8"), ("patches_at", "<u8")])
_DOCS = np.dtype([("doc_id", "<i8"), ("first", "<u8")])


def bit_widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs; 0 for 0."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 256 values under 2**width, as rows of 4 * width 64-bit words."""
    columns = np.ascontiguousarray(values.T.astype(np.uint64))
    out = np.zeros((4 * width, len(values)), np.uint64)
    for i in range(BLOCK if width else 0):
        word, bit = divmod(i * width, 64)
        out[word] |= columns[i] << np.uint64(bit)
        if bit + width > 64:
            out[word + 1] |= columns[i] >> np.uint64(64 - bit)
    return out.T


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack``."""
    columns = np.ascontiguousarray(words.T)
    out = np.zeros((BLOCK, len(words)), np.uint64)
    for i in range(BLOCK if width else 0):
        word, bit = divmod(i * width, 64)
        out[i] = columns[word] >> np.uint64(bit)
        if bit + width > 64:
            out[i] |= columns[word + 1] << np.uint64(64 - bit)
    return (out & np.uint64((1 << width) - 1)).T


class TokenFileWriter:
    """Writes documents one after another; memory holds one run of blocks and the indexes."""

    def __init__(self, out: BinaryIO, percentile: float = PERCENTILE):
        self.out, self.rank = out, min(BLOCK - 1, int(percentile * BLOCK))
        self.at = out.write(MAGIC)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.n_docs = 0
        self.blocks: list[np.ndarray] = []
        self.docs: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Append documents: their ids back to back, and how many each has."""
        docs = np.zeros(len(doc_ids), _DOCS)
        docs["doc_id"], docs["first"] = doc_ids, self.n_ids + np.cumsum(sizes) - sizes
        self.docs.append(docs)
        self.n_docs += len(docs)
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= RUN * BLOCK:
            ids = np.concatenate(self.waiting)
            full = len(ids) // BLOCK * BLOCK
            self.waiting, self.n_waiting = [ids[full:]], len(ids) - full
            for k in range(0, full, RUN * BLOCK):
                self._write(ids[k : min(k + RUN * BLOCK, full)].reshape(-1, BLOCK))

    def _write(self, ids: np.ndarray) -> None:
        index = np.zeros(len(ids), _BLOCKS)
        least = ids.min(axis=1)
        rest = ids - least[:, None]
        width = bit_widths(np.partition(rest, self.rank, axis=1)[:, self.rank])
        high = rest >> width[:, None]
        row, place = np.nonzero(high)
        patches = np.zeros(len(row), _PATCH)
        patches["place"], patches["high"] = place, high[row, place]
        index["least"], index["width"] = least, width
        index["patches"] = count = np.bincount(row, minlength=len(ids))
        n_words = 4 * width.astype(np.int64)
        first = np.cumsum(n_words) - n_words
        words = np.zeros(int(n_words.sum()), np.uint64)
        for w in np.unique(width).tolist():
            some = np.flatnonzero(width == w)
            low = rest[some] & np.uint32((1 << w) - 1)
            words[first[some][:, None] + np.arange(4 * w)] = pack(low, w)
        index["words_at"] = self.at + 8 * first
        self.at += self.out.write(words.tobytes())
        index["patches_at"] = self.at + _PATCH.itemsize * (np.cumsum(count) - count)
        self.at += self.out.write(patches.tobytes())
        self.blocks.append(index)

    def close(self) -> None:
        """Write what is left and the indexes. The stream stays open."""
        ids = np.concatenate([*self.waiting, np.zeros(0, np.uint32)]).astype(np.uint32)
        if len(ids):
            self._write(np.pad(ids, (0, -len(ids) % BLOCK), "edge").reshape(-1, BLOCK))
        n_blocks = sum(map(len, self.blocks))
        index = self.at
        for part in (*self.blocks, *self.docs):
            self.out.write(part.tobytes())
        self.out.write(_FOOTER.pack(index, n_blocks, self.n_docs, self.n_ids, MAGIC))


class TokenFileReader:
    """Reads a token file from a seekable stream."""

    def __init__(self, file: BinaryIO):
        self.file = file
        size = file.seek(0, 2)
        if size < len(MAGIC) + _FOOTER.size:
            raise ValueError("not a token file")
        index, n_blocks, n_docs, self.n_ids, magic = _FOOTER.unpack(self._bytes(size - _FOOTER.size, _FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.blocks = np.frombuffer(self._bytes(index, n_blocks * _BLOCKS.itemsize), _BLOCKS)
        docs = np.frombuffer(self._bytes(index + self.blocks.nbytes, n_docs * _DOCS.itemsize), _DOCS)
        self.doc_ids, self.bounds = docs["doc_id"], np.append(docs["first"], self.n_ids).astype(np.int64)

    def _bytes(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` up to ``end`` of the file."""
        start, end = max(0, start), min(end, self.n_ids)
        if start >= end:
            return np.zeros(0, np.uint32)
        first = start // BLOCK
        last = (end - 1) // BLOCK + 1
        runs = [self._run(a, min(a + RUN, last)) for a in range(first, last, RUN)]
        return np.concatenate(runs)[start - first * BLOCK : end - first * BLOCK]

    def _run(self, first: int, last: int) -> np.ndarray:
        index = self.blocks[first:last]
        begin = int(index["words_at"][0])
        stop = int(index["patches_at"][-1]) + int(index["patches"][-1]) * _PATCH.itemsize
        data = np.frombuffer(self._bytes(begin, stop - begin), np.uint8)
        out = np.zeros((len(index), BLOCK), np.uint32)
        for w in np.unique(index["width"]).tolist():
            some = np.flatnonzero(index["width"] == w)
            at = (index["words_at"][some] - np.uint64(begin)).astype(np.int64)
            words = data[at[:, None] + np.arange(32 * w)].reshape(len(some), -1).view("<u8") if w else np.zeros((len(some), 0), np.uint64)
            out[some] = unpack(words, w)
        count = index["patches"].astype(np.int64)
        row = np.repeat(np.arange(len(index)), count)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = (index["patches_at"] - np.uint64(begin)).astype(np.int64)[row] + nth * _PATCH.itemsize
        patches = data[at[:, None] + np.arange(_PATCH.itemsize)].reshape(-1).view(_PATCH)
        out[row, patches["place"]] |= patches["high"] << index["width"][row].astype(np.uint32)
        return (out + index["least"][:, None]).reshape(-1)

    def documents(self, most: int = RUN * BLOCK) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, first id, ids) of every document in order, reading about ``most`` ids at a time."""
        at = 0
        while at < len(self.doc_ids):
            to = max(at + 1, int(np.searchsorted(self.bounds, self.bounds[at] + most, side="right")) - 1)
            to = min(to, len(self.doc_ids))
            base = int(self.bounds[at])
            ids = self.ids(base, int(self.bounds[to]))
            for k in range(at, to):
                yield int(self.doc_ids[k]), int(self.bounds[k]), ids[self.bounds[k] - base : self.bounds[k + 1] - base]
            at = to
