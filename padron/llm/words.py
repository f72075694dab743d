"""Words of whole Arrow text columns as 64-bit fingerprints, without a Python loop over words.

A text column is one buffer of bytes with offsets.  Every word's fingerprint is a polynomial
over its bytes (each byte first replaced by a fixed random 64-bit number), read off running sums,
so the cost is a few vector operations per byte.  Two different words share a fingerprint with a
chance of about 2**-64.  Texts are taken in slices of about a megabyte, which bounds memory; a text
longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32  # A-Z only: bytes of other letters stay as they are
_RANDOM = np.random.Generator(np.random.PCG64(20240601)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _byte_class(separators: bytes) -> np.ndarray:
    word = np.ones(256, dtype=bool)
    word[list(separators)] = False
    return word


#: Words are runs of anything but white space (space and 0x09-0x0D).
SPACED = _byte_class(b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of characters beyond ASCII.
ALPHANUMERIC = _byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def mix(h: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if len(have) <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows holding at most ``limit`` bytes of text (or one longer row)."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(size), 0
    while start < len(size):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def words(texts: pa.Array, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """(row, fingerprint) of every word in page order; A-Z count as a-z, NULL as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    cut = np.zeros(len(data) + 1, dtype=bool)  # a word never runs from one text into the next
    cut[offsets] = True
    joined = inside[1:] & inside[:-1] & ~cut[1:-1]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], joined)))
    ends = np.flatnonzero(inside & ~np.concatenate((joined, [False]))) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_RANDOM[data] * _power(_BASE, len(data)), out=sums[1:])
    value = (sums[ends] - sums[starts]) * _power(pow(_BASE, -1, 1 << 64), len(data))[starts]
    return np.searchsorted(offsets, starts, "right") - 1, mix(value)
