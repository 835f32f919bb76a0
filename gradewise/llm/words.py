"""Columnar word splitting and hashing over Arrow string columns.

Texts stay in one byte buffer with offsets; words, hashes and shingles are
numpy arrays over the whole buffer, so no Python object is made per word.
Hashes have 64 bits: two different words or shingles share one with a
probability of about 2^-60 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes handled at a time; one longer text makes a piece of its own.
PIECE_BYTES = 1 << 20
_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Word separators: the space and the control characters from tab to carriage return.
WHITE_SPACE = byte_table((0x20, 0x20), (0x09, 0x0D))
#: Word separators when only digits, letters and non-ASCII characters make words.
PUNCTUATION = byte_table((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def _folded(codes: np.ndarray) -> np.ndarray:
    """The byte codes with A-Z mapped to the codes of a-z."""
    codes = codes.copy()
    codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


_FOLDED_CODES = _folded(_BYTE_CODES)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    if len(offsets) == 0:
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole texts of about `size` bytes: (first row, end row, bytes, offsets)."""
    data, offsets = text_buffer(column)
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
    """Start and end byte of every word, and per text the n + 1 offsets into these words."""
    inside = ~separators[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, with A-Z read as a-z if asked."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `size` words, with n + 1 offsets.

    A text of fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    counts = np.diff(word_offsets)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    offsets = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(word_offsets[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(offsets[-1], dtype=np.uint64)
    for j in range(size):
        out = out * _STEP + padded[at + j]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        total = np.uint64(counts[text])
        with np.errstate(over="ignore"):
            for word in words[word_offsets[text]:word_offsets[text + 1]]:
                total = total * _STEP + word
        out[offsets[text]] = ~total
    return mix(out), offsets
