"""Shingle sets of texts and their similarity sketches, for whole Arrow batches at once.

A sketch has ``size`` coordinates.  In each round every element of the set is hashed to one coordinate
and leaves the round's number and a hash value there; the smallest stays.  After ``size`` rounds, each
further round fills one given coordinate with all elements, so none is ever empty, and sets of any size
have full sketches after few rounds.  Two sets agree in each coordinate with a probability equal to
their Jaccard similarity, and the share of equal coordinates is as concentrated as for independent
hash functions.
"""

from __future__ import annotations

import numpy as np

from padron.llm.words import mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_SLOTS = np.uint64((1 << 20) - 1)


def distinct(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, value) pairs, ordered by row; ``row`` must not decrease."""
    keys = mix(value) + mix(row.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    slot = (keys & _SLOTS).astype(np.int64)
    marked = np.zeros(int(_SLOTS) + 1, dtype=bool)  # only pairs in the slot of a repeated key are looked at closely
    marked[(ordered[1:][ordered[1:] == ordered[:-1]] & _SLOTS).astype(np.int64)] = True
    maybe = np.flatnonzero(marked[slot])
    _, first = np.unique(keys[maybe], return_index=True)
    stays = np.ones(len(keys), dtype=bool)
    stays[maybe] = False
    stays[maybe[first]] = True
    return row[stays], value[stays]


def word_shingles(row: np.ndarray, word: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` consecutive words; a shorter text is one shingle."""
    if not len(word):
        return row, word
    step = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    first = np.flatnonzero(np.diff(row, prepend=-1))
    length = np.diff(np.append(first, len(row)))
    short = length < size
    total = np.zeros(len(word), dtype=np.uint64)
    for j in range(size):
        total[:len(word) - j] += word[j:] * step[j]
    whole = np.ones(len(word), dtype=bool)
    whole[max(0, len(word) - size + 1):] = False
    whole[:len(word) - size + 1] = row[size - 1:] == row[:len(word) - size + 1]
    for i in np.flatnonzero(short):  # at most four words each
        part = word[first[i]:first[i] + length[i]]
        total[first[i]] = (part * step[:len(part)]).sum() + np.uint64(length[i])
        whole[first[i]] = True
    return distinct(row[whole], mix(total[whole]))


def similarity_sketches(row: np.ndarray, element: np.ndarray, rows: int, size: int) -> np.ndarray:
    """rows x size coordinates; rows without elements keep the largest number everywhere."""
    sketch = np.full((rows, size), _EMPTY)
    flat = sketch.reshape(-1)
    for turn in range(2 * size):
        if not len(row):
            break
        value = mix(element + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        at = ((value & np.uint64(0xFFFFFF)) * np.uint64(size) >> np.uint64(24)).astype(np.int64) if turn < size \
            else turn - size
        np.minimum.at(flat, row * size + at, np.uint64(turn << 40) | (value >> np.uint64(24)))
        present = np.unique(row) if turn == 0 else present
        present = present[(sketch[present] == _EMPTY).any(axis=1)]
        unfilled = np.zeros(rows, dtype=bool)
        unfilled[present] = True
        going = unfilled[row]
        row, element = row[going], element[going]
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """rows x bands numbers; two rows share a number where their coordinates agree in the whole band."""
    rows, size = sketch.shape
    per_band = sketch.reshape(rows, bands, size // bands)
    step = mix(np.arange(1, size // bands + 1, dtype=np.uint64)) | np.uint64(1)
    return mix(mix(per_band * step).sum(axis=2) + np.arange(1, bands + 1, dtype=np.uint64)).astype(np.int64)


def set_keys(row: np.ndarray, element: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(number of elements, fingerprint of the whole set) of each row."""
    first = np.searchsorted(row, np.arange(rows + 1))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(element ^ np.uint64(0x5851F42D4C957F2D)))))
    return np.diff(first), mix(sums[first[1:]] - sums[first[:-1]]).astype(np.int64)
