"""Token ids of whole texts from the ``tokenizers`` library, each distinct word encoded once.

Sub-word tokenizers first split a text into words and encode each by itself, and no word
crosses the border between white space and other characters. So a text can be cut at these
borders, and the ids of its pieces, one after another, are the ids of the text. A piece is a
word with the space before it, and most pieces of a corpus repeat. A worker keeps the ids of
pieces that it has seen, up to a bound.

A special token in a text, such as ``<|endoftext|>``, is a piece of its own, and the text
before and after it is cut as if it were a text by itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd

from feedwright.llm.textarrays import Spans, TextChunk

# Distinct pieces a worker keeps, and their ids: some 20 MB. Beyond either it keeps those of the text at hand.
MOST_PIECES = 600_000
MOST_IDS = 2_000_000
# New pieces encoded at a time; the library takes about a kilobyte for each.
AT_ONCE = 10_000
# Bytes of text cut into pieces at a time, some 100 bytes of memory each.
MOST_BYTES = 1 << 20

_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# White space outside ASCII, as UTF-8.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def white_space(data: np.ndarray) -> np.ndarray:
    """True at each byte of a white space character, those outside ASCII included."""
    space = _ASCII_SPACE[data]
    lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    for code in _WIDE_SPACES:
        at = lead[data[lead] == code[0]]
        at = at[at + len(code) <= len(data)]
        for k in range(1, len(code)):
            at = at[data[at + k] == code[k]]
        for k in range(len(code)):
            space[at + k] = True
    return space


def token_borders(chunk: TextChunk, special: re.Pattern[bytes]) -> list[int]:
    """Where special tokens begin and end in the chunk's texts."""
    data = chunk.data.tobytes()
    if not special.search(data):
        return []
    bounds = chunk.bounds.tolist()
    return [at for a, b in zip(bounds, bounds[1:]) for m in special.finditer(data, a, b) for at in m.span()]


def pieces(chunk: TextChunk, special: re.Pattern[bytes] | None = None) -> Spans:
    """The chunk's texts cut at special tokens, at words and at the white space character before each word.

    Byte-level tokenizers give that last character to the word if it is a space, and else
    keep it apart from the white space before it; so it begins a piece, and so does the word
    unless the character is a space.
    """
    data, n = chunk.data, len(chunk.data)
    space, cut = white_space(data), chunk.first_bytes()
    if special:
        borders = np.array(token_borders(chunk, special), np.int64)
        cut[borders[borders < n]] = True
    word = np.flatnonzero(space[:-1] & ~space[1:] & ~cut[1:]) + 1
    cut[1:] |= ~space[:-1] & space[1:]
    last = word - 1  # the white space character before each word
    for _ in range(2):
        last -= (data[last] & 0xC0) == 0x80
    cut[last] = True
    cut[word[data[last] != 0x20]] = True
    start = np.flatnonzero(cut)
    return Spans(chunk.docs_of(start), start, np.append(start[1:], n))


def parts(chunk: TextChunk, most: int = MOST_BYTES) -> Iterator[TextChunk]:
    """A chunk in parts of about ``most`` bytes, cut where a word ends, so that every part has whole pieces."""
    data, at = chunk.data, 0
    while len(data) - at > most:
        for a in range(at + most, len(data), most):
            window = _ASCII_SPACE[data[a - 1 : a + most]]
            ends = np.flatnonzero(~window[:-1] & window[1:])
            if len(ends):
                cut = a + int(ends[0])
                break
        else:
            break
        yield chunk.part(at, cut)
        at = cut
    yield chunk.part(at, len(data)) if at else chunk


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several stretches of an array, one stretch after another."""
    sizes = sizes.astype(np.int64)
    ends = np.cumsum(sizes)
    return np.arange(int(sizes.sum())) + np.repeat(starts - (ends - sizes), sizes)


class KnownPieces:
    """The ids of pieces that were met before, found by the pieces' hashes. ``learn`` encodes new ones."""

    def __init__(self, learn: Callable[[list[str]], list[list[int]]]):
        self.learn = learn
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.ids = np.zeros(0, np.uint32)

    def _keep(self, places: np.ndarray) -> None:
        """Forget all pieces but these."""
        self.ids = self.ids[stretches(self.starts[places], self.sizes[places])]
        self.keys, self.sizes = self.keys[places], self.sizes[places]
        self.starts = (np.cumsum(self.sizes, dtype=np.int64) - self.sizes).astype(np.uint32)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Places of the keys, -1 for unknown ones."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def _add(self, keys: np.ndarray, texts: Iterator[str]) -> None:
        sizes, ids = np.zeros(len(keys), np.uint32), []
        for a in range(0, len(keys), AT_ONCE):
            found = self.learn(list(islice(texts, AT_ONCE)))
            sizes[a : a + len(found)] = list(map(len, found))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        starts = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
        self.ids = np.concatenate([self.ids, *ids])
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.starts, self.sizes = np.insert(self.starts, at, starts[order]), np.insert(self.sizes, at, sizes[order])

    def encode(self, chunk: TextChunk, cut: Spans) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunk's pieces in order, and the number of ids of each text."""
        if not len(cut):
            return np.zeros(0, np.uint32), np.zeros(len(chunk), np.int64)
        codes, keys = pd.factorize(chunk.hashes(cut))
        place = self._places(keys)
        new = np.flatnonzero(place < 0)
        if len(new):
            if len(self.keys) + len(new) > MOST_PIECES or len(self.ids) > MOST_IDS:
                self._keep(np.sort(place[place >= 0]))  # the pieces of this chunk are likely to come again
            example = np.empty(len(keys), np.int64)
            example[codes] = np.arange(len(codes))
            example = example[new]
            data = chunk.data.tobytes()
            self._add(keys[new], (data[a:b].decode("utf-8", "replace") for a, b in zip(cut.start[example].tolist(), cut.end[example].tolist())))
            place = self._places(keys)
        place = place[codes]
        sizes = self.sizes[place]
        return self.ids[stretches(self.starts[place], sizes)], np.bincount(cut.doc, weights=sizes, minlength=len(chunk)).astype(np.int64)


def in_parts(chunk: TextChunk, encode: Callable[[TextChunk], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """``encode`` on parts of a chunk, put together again."""
    ids, sizes = zip(*map(encode, parts(chunk)))
    return np.concatenate(ids), np.sum(sizes, axis=0)


class PieceTokenizer:
    """Encodes chunks of texts with one tokenizer file. With ``plain``, special tokens in texts are ordinary text."""

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        added = [] if plain else self.tokenizer.get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added):
            raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
        # The longest of several that begin at one place counts.
        contents = sorted((t.content.encode() for t in added), key=len, reverse=True)
        if any(_ASCII_SPACE[list(content)].any() for content in contents):
            raise ValueError(f"{path}: added tokens with white space are not supported")
        self.special = re.compile(b"|".join(map(re.escape, contents))) if contents else None
        self.known = KnownPieces(self.encode_texts)

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunk's texts in order, and the number of ids of each text."""
        return in_parts(chunk, lambda part: self.known.encode(part, pieces(part, self.special)))


_OPEN: dict[str, PieceTokenizer] = {}


def piece_tokenizer(path: str) -> PieceTokenizer:
    """This worker's tokenizer for a file, with what it has learnt in earlier tasks."""
    if path not in _OPEN:
        _OPEN[path] = PieceTokenizer(path)
    return _OPEN[path]


def with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text, and the new sizes."""
    return np.insert(ids, np.cumsum(sizes), np.uint32(end_id)), sizes + 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


