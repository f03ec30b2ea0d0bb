"""Word shingles of texts as 64-bit hashes, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

WORDS = 5
SLICE = 1 << 20
BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64

_rng = np.random.default_rng(5)
_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUES[_SPACE] = 0
_PLACES = _rng.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _series(base: int, n: int) -> np.ndarray:
    terms = np.full(n, base, dtype=np.uint64)
    terms[0] = 1
    return np.cumprod(terms, dtype=np.uint64)


def _slice_hashes(data: np.ndarray) -> np.ndarray:
    global _powers, _inverses
    if len(data) > len(_powers):
        n = 1 << len(data).bit_length()
        _powers, _inverses = _series(BASE, n), _series(pow(BASE, -1, 1 << 64), n)
    solid = ~_SPACE[data]
    starts = np.flatnonzero(solid & np.concatenate([[True], ~solid[:-1]]))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.add.reduceat(_VALUES[data] * _powers[:len(data)], starts)
    return _mixed(sums * _inverses[starts])


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word between ASCII white space, A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if len(data) <= SLICE:
        return _slice_hashes(data)
    found, at = [], 0
    while at < len(data):
        end = at + SLICE
        while end < len(data) and not _SPACE[data[end:end + SLICE]].any():
            end += SLICE
        end = end + int(_SPACE[data[end:end + SLICE]].argmax()) if end < len(data) else end
        found.append(_slice_hashes(data[at:end]))
        at = end
    return np.concatenate(found)


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct shingles of ``words`` words; a shorter text is one shingle."""
    hashes = word_hashes(text) if text else np.zeros(0, dtype=np.uint64)
    if not len(hashes):
        return hashes
    n = max(1, len(hashes) - words + 1)
    total = np.full(n, min(len(hashes), words), dtype=np.uint64)
    for k in range(min(words, len(hashes))):
        total += hashes[k:k + n] * _PLACES[k % WORDS]
    return np.unique(_mixed(total))
