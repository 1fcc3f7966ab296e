"""Hashed word shingles of whole texts, computed with array operations."""

from __future__ import annotations

import numpy as np

#: A-Z lower-cased; other bytes stay. Words end at blanks and at the control characters from tab to carriage return.
_LOWER = bytes(b | 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_draw = np.random.default_rng(5)
_BYTE = _draw.integers(0, 1 << 64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = _draw.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    if not text:
        return np.zeros(0, np.uint64)
    b = np.frombuffer(text.encode("utf-8", "replace").translate(_LOWER), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[b], [False]])
    edges = np.flatnonzero(inside[:-1] != inside[1:])
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(b), _BASE)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[b] * np.cumprod(powers))])
    back = np.full(len(b), _INVERSE)
    back[0] = 1
    return mixed((sums[ends] - sums[starts]) * np.cumprod(back)[starts])


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """The distinct hashes, sorted, of all runs of ``words`` words; a shorter text is one run."""
    w = word_hashes(text)
    if not len(w):
        return w
    size = min(words, len(w))
    runs = sum((w[k : len(w) - size + k + 1] * _STEP[k] for k in range(size)), np.zeros(1, np.uint64))
    return np.unique(mixed(runs + np.uint64(size)))
