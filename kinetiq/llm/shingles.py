"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying loses nothing


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words in a UTF-8 text.

    Words are runs of anything but ASCII white space, compared without regard to ASCII case. A
    text of fewer words has its whole sequence as one shingle; without words the set is empty.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    s = h[:n].copy()
    for i in range(1, size):
        s *= _STEP
        s += h[i : i + n]
    return np.unique(mixed(s))
