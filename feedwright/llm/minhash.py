"""Circulant MinHash signatures: two permutations give every coordinate.

Shingles are placed on a ring by a first permutation. A second permutation gives each place of
the ring a value, and coordinate k is the least value of a set's shingles after the ring has
been turned by k places. Two sets agree in a coordinate about as often as their Jaccard
similarity says.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from feedwright.llm.textarrays import mix

RING = 1 << 20
# Shingles handled at a time; each takes 4 bytes per coordinate.
STEP = 1 << 13


@cache
def turned_values(size: int) -> np.ndarray:
    """The second permutation, and its first ``size`` values again at the end."""
    values = np.random.Generator(np.random.PCG64(11)).permutation(RING).astype(np.uint32)
    return np.concatenate([values, values[:size]])


def signatures(shingles: np.ndarray, doc: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """A row of ``size`` coordinates per text, from distinct shingle hashes sorted by text."""
    # The hash is itself a random placement, so its top bits serve as the first permutation.
    place = (mix(shingles) >> np.uint64(64 - 20)).astype(np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(turned_values(size), size)
    out = np.full((n_docs, size), np.iinfo(np.uint32).max, np.uint32)
    for a in range(0, len(place), STEP):
        owner = doc[a : a + STEP]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        least = np.minimum.reduceat(windows[place[a : a + STEP]], first, axis=0)
        out[owner[first]] = np.minimum(out[owner[first]], least)
    return out


def bands(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """One 64-bit key per band of equally many coordinates; the band's number is part of the key."""
    n_docs, size = signature.shape
    parts = signature.reshape(n_docs, n_bands, size // n_bands).astype(np.uint64)
    out = np.broadcast_to(np.arange(1, n_bands + 1, dtype=np.uint64), (n_docs, n_bands)).copy()
    for k in range(parts.shape[2]):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return out
