"""Polynomial rolling hashes of code points, modulo 2**64, for hashing any substring in O(1)."""

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def code_points(text: str) -> np.ndarray:
    """Return the code points plus 1, so that NUL does not hash like a missing character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint64(1)


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 to ``count``, modulo 2**64."""
    return np.full(count, base, np.uint64).cumprod()


def ngram_hashes(text: str, size: int) -> np.ndarray:
    """Return a well-mixed, position-independent hash of each n-gram of ``size`` characters."""
    prefix_sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(code_points(text) * powers(BASE, len(text)), out=prefix_sums[1:])
    hashes = prefix_sums[size:] - prefix_sums[:-size]
    hashes *= powers(BASE_INVERSE, len(hashes))
    hashes ^= hashes >> 32
    hashes *= BASE
    return hashes
