"""Hashes of words, word shingles and lines for whole Arrow batches of texts.

A word's hash is a polynomial over its UTF-8 bytes, taken from running sums
over the batch, so no Python object is made for a word. Hashes are 64 bits
wide and equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = bytes([0x20, *range(0x09, 0x0E)])
# Bytes of text hashed at once: bounds the memory that running sums take.
SLICE_BYTES = 1 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the output (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        factors = np.full(max(size, SLICE_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:size]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about SLICE_BYTES: (first row, end row, bytes, text offsets).

    A null text has no bytes. A text longer than a slice is a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def token_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every run of bytes that ``inside`` marks, never across texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = inside[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = word[edges]
    last[edges - 1] = word[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A hash of the bytes of every span, with A-Z taken as a-z if ``lower``."""
    value = _BYTE.copy()
    if lower:
        value[65:91] = value[97:123]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(value[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts])


def white_words() -> np.ndarray:
    """Marks the bytes of words that white space alone separates."""
    inside = np.ones(256, dtype=bool)
    inside[list(WHITE)] = False
    return inside


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles of each text, and their bounds by text.

    ``bounds[i]:bounds[i + 1]`` are the words of text i. A text with fewer
    words, but not none, has one shingle: all of its words.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    total = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        total += np.where(length > k, padded[at + k] * _PLACE[k], np.uint64(0))
    return mix(total), out


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text (white-space words, A-Z as a-z)."""
    inside, sets = white_words(), []
    for _, _, data, offsets in text_slices(texts):
        starts, ends = token_spans(data, offsets, inside)
        bounds = np.searchsorted(starts, offsets)
        hashes, cuts = shingle_hashes(span_hashes(data, starts, ends), bounds, size)
        sets += [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return sets
