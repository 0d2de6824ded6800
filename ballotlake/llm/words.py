"""Words, shingles and n-grams of many texts at once, straight from Arrow string columns.

A word is a run of bytes other than space and the control characters 9 to 13, with A-Z in lower case.
The functions work on slices of about a megabyte, so memory is bounded by the slice and the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(7).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a fixed one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, UTF-8 bytes, offsets of the texts in them); a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, content[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def _powers_of(base: int, length: int) -> np.ndarray:
    """base to the powers 0 to length, modulo 2**64."""
    if base not in _powers or len(_powers[base]) <= length:
        steps = np.full(max(length, SLICE_BYTES) + 1, base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][: length + 1]


def word_spans(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (with the total at the end)."""
    solid = ~_SPACE[content]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    finishes = solid.copy()
    finishes[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(content))]
    begins[inner] = solid[inner]
    finishes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(content: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the index of each text's first word (with the total at the end)."""
    starts, ends, firsts = word_spans(content, offsets)
    values = _BYTE_VALUES[_LOWER[content] if fold_case else content]
    sums = np.zeros(len(content) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(content))[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(content))[starts]), firsts


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield (index of the first text, sorted distinct shingle hashes of each text) slice by slice.

    Shingles are five successive words; a text of one to four words is a single shingle, one without words has none.
    """
    for first, content, offsets in text_slices(column):
        words, firsts = word_hashes(content, offsets)
        count = max(0, len(words) - SHINGLE_WORDS + 1)
        hashes = np.zeros(count, dtype=np.uint64)
        for place, factor in enumerate(_PLACES):
            hashes += words[place : place + count] * factor
        hashes = mixed(hashes)
        sets = []
        for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if end - start >= SHINGLE_WORDS:
                own = np.sort(hashes[start : end - SHINGLE_WORDS + 1])
                sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
            elif end > start:
                short = (words[start:end] * _PLACES[: end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
                sets.append(mixed(np.array([short], dtype=np.uint64)))
            else:
                sets.append(np.zeros(0, dtype=np.uint64))
        yield first, sets
