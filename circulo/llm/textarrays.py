"""Words and word shingles of whole texts as numpy arrays.

Spark hands each task its texts as Arrow record batches.  These helpers work on the
UTF-8 bytes of a batch at once, in pieces of about half a megabyte, so memory stays bounded
and no Python object is made for a word.  Words are runs of anything but ASCII white
space, with A-Z lower-cased unless a caller asks for them as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_AS_IS = np.arange(256, dtype=np.uint64)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: spreads 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def randoms(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    start = np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    return mix(start + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@dataclass
class Piece:
    """Some consecutive texts of a batch: ``data`` holds their bytes, text i is data[offsets[i]:offsets[i+1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Split a string column into pieces of whole texts; a text over ``limit`` is a piece of its own.

    A null is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Piece(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


@dataclass
class Words:
    """Words of a piece in order: text index, byte range and 64-bit hash of the word."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


_position = randoms(64, 1)


def words(piece: Piece, lower: bool = True) -> Words:
    global _position
    data, n = piece.data, len(piece.data)
    inside = ~_SPACE[data]
    edge = piece.offsets[:-1][np.diff(piece.offsets) > 0]
    before = np.empty(n, bool)
    before[1:] = inside[:-1]
    before[edge] = False
    start = np.flatnonzero(inside & ~before)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    after = np.empty(n, bool)
    after[:-1] = inside[1:]
    after[np.append(edge[1:], n) - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    within = np.arange(start[0], n) - np.repeat(start, np.diff(np.append(start, n)))
    longest = int((end - start).max())
    if longest > len(_position):
        _position = randoms(2 * longest, 1)
    # Spaces add nothing, so a word's sum may run on to the next word's start.
    parts = ((_LOWER if lower else _AS_IS)[data[start[0]:]] + np.uint64(1)) * _position[np.minimum(within, len(_position) - 1)]
    parts[~inside[start[0]:]] = 0
    text = np.searchsorted(piece.offsets, start, "right") - 1
    return Words(text, start, end, mix(np.add.reduceat(parts, start - start[0])))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, first word index and hash of each run of ``size`` words.

    A text with fewer words has one shingle, of all its words; one without words has none.
    """
    n = len(w.hash)
    by = randoms(size, 2)
    runs = max(0, n - size + 1)
    at = np.flatnonzero(w.text[:runs] == w.text[size - 1:]) if runs else np.zeros(0, np.int64)
    value = np.zeros(len(at), np.uint64)
    for i in range(size):
        value += w.hash[at + i] * by[i]
    text, first, count = np.unique(w.text, return_index=True, return_counts=True)
    few = count < size
    if few.any():
        short = np.zeros(int(few.sum()), np.uint64)
        for i in range(size - 1):
            has = count[few] > i
            short[has] += w.hash[first[few][has] + i] * by[i]
        at = np.concatenate([at, first[few]])
        value = np.concatenate([value, short + count[few].astype(np.uint64)])
        order = np.argsort(at, kind="stable")
        at, value = at[order], value[order]
    return w.text[at], at, mix(value)
