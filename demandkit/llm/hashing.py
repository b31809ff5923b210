"""Vectorized 64-bit hash functions."""

from __future__ import annotations

import numpy as np

# 2^64 divided by the golden ratio: an odd constant with well-distributed bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values, in about ``log2(width)`` passes."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    span = 1
    while span < width:
        step = min(span, width - span)
        combined = values[:-step] * np.uint64(int(GOLDEN_GAMMA) + 2 * span)
        combined ^= combined >> 29
        combined += values[step:]
        values, span = combined, span + step
    return mix64(values)
