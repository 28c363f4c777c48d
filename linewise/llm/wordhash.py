"""Words of many texts at once: where they lie, and a 64-bit hash of each, in numpy.

A word is a run of bytes other than space and U+0009 to U+000D.  Hashes depend
on the word's bytes alone, so equal words hash alike in every task.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of a run of texts; text ``t`` owns the words ``first[t]`` to ``first[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base % 2**64, np.uint64)])


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** n`` modulo 2**64 and at least that many."""
    return _powers(base, 1 << max(16, (n + 1).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def find_words(texts: list[str]) -> Words:
    """The words of each text."""
    encoded = [t.encode() for t in texts]
    data = b"\n".join([b"", *encoded, b""])
    space = _SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([1, *(len(t) + 1 for t in encoded)])
    return Words(data, starts, ends, np.searchsorted(starts, begins))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """A hash of each span ``codes[start:end]``, whatever stands around it."""
    up = powers(base, len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    down = powers(pow(base, -1, 2**64), len(codes))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word."""
    return span_hashes(_BYTE_CODES[np.frombuffer(words.data, np.uint8)], words.starts, words.ends)
