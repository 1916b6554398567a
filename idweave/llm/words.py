"""Vectorised word hashing over Arrow batches.

A word is a run of characters other than space and the ASCII control
spaces (``[^\\x20\\x09-\\x0D]+``).  Whole batches of texts are hashed with a
few numpy passes over their UTF-8 bytes, without making a Python string per
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in slices of about this many bytes, which bounds memory
# whatever the batch size is (a longer text forms a slice of its own).
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = _SPACE.copy()
_PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = {"n": 0}


def mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-spread 64-bit hash of 64-bit integers."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _POWERS["n"] < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
        _POWERS["n"] = size
    return _POWERS["up"][:n], _POWERS["down"]


@dataclass
class Words:
    """Hashed words of consecutive texts; ``first[i]:first[i+1]`` are text i's words."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and where each starts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[binary.offset : binary.offset + len(binary) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``limit`` bytes together."""
    _, offsets = text_bytes(texts)
    low = 0
    while low < len(offsets) - 1:
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = max(high, low + 1)
        yield low, high
        low = high


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the given spans of bytes; equal bytes get equal hashes."""
    n = len(data)
    up, down = _powers(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


def hash_words(texts: pa.Array, plain: bool = False) -> Words:
    """Hash every word of the given texts; equal words get equal hashes.

    With ``plain``, case does not matter and ASCII punctuation separates words.
    """
    if plain:
        texts = pc.utf8_lower(texts)
    data, offsets = text_bytes(texts)
    n = len(data)
    solid = ~(_PUNCTUATION if plain else _SPACE)[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | np.concatenate([[True], ~solid[:-1]])[:n]))
    ends = np.flatnonzero(solid & (edge[1:] | np.concatenate([~solid[1:], [True]])[:n])) + 1
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a text, and the text of each.

    A text with fewer words has one shingle, made of all its words; a text
    without words has none.
    """
    counts = words.counts
    total = len(words.hashes)
    out = np.zeros(total, dtype=np.uint64)
    owner = words.owners()
    last = words.first[1:][owner]
    position = np.arange(total)
    for step in range(size):
        inside = position + step < last
        if step == 0:
            out = mix64(words.hashes)
        else:
            out[inside] = mix64(out[inside] * np.uint64(31) + words.hashes[position[inside] + step])
    keep = (position + size <= last) | ((position == words.first[:-1][owner]) & (counts[owner] < size))
    return out[keep], owner[keep]
