"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_DRAW = np.random.default_rng(11)
#: A random number per byte, with A-Z as a-z.
_BYTES = _DRAW.integers(0, 1 << 63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BASE = 0x9E3779B97F4A7C15
_MORE = _DRAW.integers(0, 1 << 63, 16, np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(np.concatenate([[np.uint64(1)], np.full(n - 1, np.uint64(b % (1 << 64)), np.uint64)]).cumprod(dtype=np.uint64)
                        for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers whose every bit depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_sums(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of the texts in ``data`` a polynomial in its bytes, its start and its end."""
    blank = SPACE[data]
    first = ~blank
    first[1:] &= blank[:-1]
    texts = ends[:-1][np.diff(ends) > 0]
    first[texts] = ~blank[texts]
    starts = np.flatnonzero(first)
    last = ~blank
    last[:-1] &= blank[1:] | first[1:]
    stops = np.flatnonzero(last) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:-1], out=sums[1:])
    return (sums[stops] - sums[starts]) * down[starts], starts, stops


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of the texts in ``data``, and where each text's words begin."""
    sums, starts, _ = _word_sums(data, ends)
    return mixed(sums), np.searchsorted(starts, ends)


def long_text_words(data: np.ndarray, size: int) -> np.ndarray:
    """The word hashes of one text, taken ``size`` bytes at a time; words may span several pieces."""
    parts, held, length = [], np.zeros(0, np.uint64), 0
    for start in range(0, len(data), size):
        piece = data[start:start + size]
        sums, starts, stops = _word_sums(piece, np.array([0, len(piece)]))
        before = 0
        if len(held) and len(sums) and starts[0] == 0:
            before = length
            sums[:1] = held + sums[:1] * np.uint64(pow(_BASE, length, 1 << 64))
        else:
            parts.append(held)
        open_ = int(len(sums) > 0 and stops[-1] == len(piece))
        held = sums[len(sums) - open_:]
        length = int(stops[-1] - starts[-1]) + (before if len(sums) == 1 else 0) if open_ else 0
        parts.append(sums[:len(sums) - open_])
    return mixed(np.concatenate([*parts, held]))


def long_text_set(data: np.ndarray, words: int, size: int) -> np.ndarray:
    """The distinct shingles of one text, as ``shingle_sets`` gives them, in steps of ``size`` bytes and words."""
    hashes = long_text_words(data, size)
    parts = [sets_of_hashes(part, np.array([0, len(part)]), words)[0]
             for k in range(0, max(1, len(hashes) - words + 1), size)
             for part in [hashes[k:k + size + words - 1]]]
    return np.unique(np.concatenate(parts))


def shingle_sets(data: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, end to end, and where each text's begin.

    A text with fewer than ``words`` words has one shingle of all of them; one without words has none.
    """
    return sets_of_hashes(*word_hashes(data, ends), words)


def sets_of_hashes(hashes: np.ndarray, begins: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_sets`` of texts given by their words' hashes."""
    counts = np.diff(begins)
    sizes = np.where(counts >= words, counts - words + 1, (counts > 0).astype(np.int64))
    of = np.repeat(np.arange(len(counts)), sizes)
    at = begins[of] + np.arange(len(of)) - np.concatenate([[0], np.cumsum(sizes)[:-1]])[of]
    total = np.zeros(len(of), np.uint64)
    for k in range(words):
        inside = at + k < begins[of + 1]
        total[inside] += (hashes[at[inside] + k] + np.uint64(k)) * _MORE[k]
    total = mixed(total)
    order = np.lexsort([total, of])
    total, of = total[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (total[1:] != total[:-1]) | (of[1:] != of[:-1])
    return total[new], np.searchsorted(of[new], np.arange(len(counts) + 1))
