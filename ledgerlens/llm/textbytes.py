"""Views of Arrow text columns as bytes, and hashes of byte windows."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled by one vectorised step; it makes several 8-byte numbers for each.
STEP_BYTES = 1 << 19


#: Gives memory that was freed back to the system, where the C library can.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: None)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each begins (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return (every[ends[0]:ends[-1]], ends - ends[0]) if len(ends) else (every, np.zeros(1, np.int64))


def steps(ends: np.ndarray, size: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``size`` bytes, or one longer text.

    Python workers live on from stage to stage, so what a batch needed is given back after it.
    """
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, last
        first = last
    pa.default_memory_pool().release_unused()
    _trim(0)


def pieces(ends: np.ndarray, reach: int, size: int = STEP_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of texts as in ``steps``, each with the bytes to look at, so that no step is much longer than ``size``.

    A text longer than that comes in several pieces, which overlap so that every window
    of ``reach`` bytes lies in exactly one of them.
    """
    for first, last in steps(ends, size):
        begin, end = int(ends[first]), int(ends[last])
        if end - begin <= size:
            yield first, last, begin, end
            continue
        for start in range(begin, max(begin + 1, end - reach + 1), size):
            yield first, last, start, min(end, start + size + reach - 1)


def window_hashes(data: np.ndarray, doublings: int) -> np.ndarray:
    """A 64-bit hash of every window of ``2 ** doublings`` bytes, each from two halves."""
    seed = np.random.default_rng(20).integers(1, 1 << 63, 256 + doublings, np.uint64) | np.uint64(1)
    hashes = seed[:256][data]
    for k in range(doublings):
        half = 1 << k
        if len(hashes) <= half:
            return hashes[:0]
        hashes = hashes[:-half] * seed[256 + k] + hashes[half:]
        hashes ^= hashes >> np.uint64(29)
    return hashes
