"""Word shingles of texts as 64-bit hashes, and one-permutation MinHash signatures of them."""

from __future__ import annotations

import numpy as np
import pandas as pd

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A-Z are lower-cased; words are what lies between ASCII white space.  A text
    with fewer than `width` words has its whole sequence as one shingle; one
    without words has none.
    """
    words = [text.encode().lower().split() for text in texts]
    flat = [w for own in words for w in own]
    if not flat:
        return [np.zeros(0, np.uint64)] * len(texts)
    hashes = pd.util.hash_array(np.array(flat, dtype=object), categorize=False)
    out, start = [], 0
    for own in words:
        h = hashes[start : start + len(own)]
        start += len(own)
        size = min(width, len(h))
        if not size:
            out.append(h)
            continue
        found = np.full(len(h) - size + 1, np.uint64(size))
        for k in range(size):
            found = mixed(found * _ODD + h[k : len(h) - size + 1 + k])
        found.sort()
        out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
    return out


def signature(found: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash: the smallest hash of each of `bins` equal ranges.

    An empty bin takes the value of another bin, which a hash of (bin, attempt)
    picks anew until it finds a filled one (optimal densification), so equal
    sets and similar sets fill their gaps alike.
    """
    bits = bins.bit_length() - 1
    at = (found >> np.uint64(64 - bits)).astype(np.int64)
    first = np.concatenate([[True], at[1:] != at[:-1]])
    out, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    out[at[first]], filled[at[first]] = found[first], True
    empty, attempt, source = np.flatnonzero(~filled), 0, out.copy()
    while len(empty):
        attempt += 1
        pick = (mixed((empty.astype(np.uint64) << np.uint64(32)) + np.uint64(attempt)) >> np.uint64(64 - bits)).astype(np.int64)
        hit = filled[pick]
        out[empty[hit]] = source[pick[hit]]
        empty = empty[~hit]
    return out


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of `rows` signature values."""
    bands = values.reshape(-1, rows)
    keys = np.arange(len(bands), dtype=np.uint64)
    for k in range(rows):
        keys = mixed(keys * _ODD + bands[:, k])
    return keys


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a and b| >= percent * |a or b|, for sorted distinct arrays."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small) or 100 * len(small) < percent * len(large):
        return False
    at = np.searchsorted(large, small)
    common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)
