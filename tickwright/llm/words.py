"""Words, shingles and their hashes, computed with numpy inside tasks.

A word is a longest run of characters other than space and the control
characters 9 to 13.  In UTF-8 those six never occur inside another character,
so words can be cut and hashed on the bytes of a text.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240517)
_BYTE_KEYS = _RNG.integers(1, 2 ** 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2 ** 64)
_MIX, _FINAL = np.uint64(_STEP), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, up to ``n``."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((_STEP, _BACK)):
            row = np.full(max(n, 1 << 16), factor, np.uint64)
            row[0] = 1
            _powers[k] = np.cumprod(row, dtype=np.uint64)
    return _powers[0], _powers[1]


def mixed_bits(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * _FINAL
    x = (x ^ (x >> _SHIFT)) * _FINAL
    return x ^ (x >> _SHIFT)


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text; a null text is empty."""
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def word_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word in turn; ``lower`` folds A to Z."""
    inside = _IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1 if len(data) else np.empty(0, np.int64)
    if len(data) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts = edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _tables(len(data))
    # Each word is the sum of its bytes' keys times powers of the step, moved back to its start.
    terms = _BYTE_KEYS[_LOWER[data] if lower else data]
    terms *= up[:len(data)]
    terms[~inside] = 0
    return mixed_bits(np.add.reduceat(terms, starts) * down[starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words."""
    n = len(hashes) - width + 1
    if n <= 0 or not width:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _MIX
        out ^= out >> _SHIFT
        out += hashes[k:k + n]
    return mixed_bits(out)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting beats hashing on arrays of this size."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text in lower
    case; a shorter text is one shingle, a text without words has none."""
    hashes = word_hashes(text_bytes(text), lower=True)
    return distinct(window_hashes(hashes, min(width, len(hashes))))
