"""Word-shingle sets of texts, and their min-max signatures."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words in a shingle.
WIDTH = 5

#: Signature values per band, and bands. Two sets of similarity s share a band with
#: probability 1 - (1 - s^5)^24: above 0.999999 from 0.85 on, and 0.53 at 0.5.
ROWS, BANDS = 5, 24

_numbers = np.random.default_rng(5)
_WORD = _numbers.integers(0, 2**64, WIDTH, dtype=np.uint64) | np.uint64(1)
#: Each permutation gives two signature values, its smallest and its largest.
_SCALE = _numbers.integers(0, 2**64, ROWS * BANDS // 2, dtype=np.uint64) | np.uint64(1)
_SHIFT = _numbers.integers(0, 2**64, ROWS * BANDS // 2, dtype=np.uint64)
_BAND = _numbers.integers(0, 2**64, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Hashes of the text's distinct 5-word shingles, sorted.

    Words stand between ASCII white space and A-Z count as a-z. Fewer than five
    words are one shingle together; no words give an empty set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - WIDTH + 1)
    joined = np.full(count, min(len(words), WIDTH), dtype=np.uint64)
    for k in range(min(len(words), WIDTH)):
        joined += hashed[k : k + count] * _WORD[k]
    return np.unique(mixed(joined))


def band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BANDS numbers for each non-empty set; similar sets share some.

    Min-max hashing keeps both the smallest and the largest hash under each
    permutation, which takes half the permutations of plain min-hashing and
    estimates the same similarity, with less variance.
    """
    starts = np.cumsum([0, *map(len, sets[:-1])])
    hashes = np.concatenate(sets)
    least, most = [], []
    for scale, shift in zip(_SCALE, _SHIFT):
        permuted = hashes * scale + shift
        least.append(np.minimum.reduceat(permuted, starts))
        most.append(np.maximum.reduceat(permuted, starts))
    signature = mixed(np.stack(least + most, axis=1)).reshape(len(sets), BANDS, ROWS)
    return mixed((signature * _BAND).sum(axis=2, dtype=np.uint64))
