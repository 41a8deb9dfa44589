"""Hashes of words and of word shingles for whole Arrow batches of texts, without a loop over words.

A word is a run of bytes other than white space; letters A-Z count as a-z.  Its
hash is a polynomial in its bytes modulo 2**64, read off a running sum over the
batch, so equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes handled at once, beyond which only a single longer text goes.
CHUNK = 1 << 18
BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype="u8")
LOWER[65:91] += 32
IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([np.ones(1, "u8"), np.full(n, x, "u8")])) for x in (BASE, inverse))


@dataclass
class Words:
    """Words of some consecutive texts: hash, and first and end byte within the chunk; text t has words
    ends[t] to ends[t + 1], and begins at byte text_starts[t]."""

    first_text: int
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def words(texts: pa.Array) -> Iterator[Words]:
    """The words of a batch of texts, chunk by chunk; null texts have none."""
    texts = texts if pa.types.is_large_binary(texts.type) else texts.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1]
    octets = np.frombuffer(texts.buffers()[2] or b"", "u1")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK, "right")) - 1)
        part, at = octets[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        size = 1 << max(18, len(part).bit_length())
        powers, inverses = _powers(size)
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = IS_WORD[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[at] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        stops = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        sums = np.zeros(len(part) + 1, "u8")
        np.cumsum((LOWER[part] + np.uint64(1)) * powers[:len(part)], out=sums[1:])
        hashes = mix((sums[stops] - sums[starts]) * inverses[starts] + (stops - starts).astype("u8"))
        yield Words(first, hashes, starts, stops, np.searchsorted(starts, at), at)
        first = last


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the k-word shingles at each word where one begins, and the index of that word.

    A text with fewer than k words has one shingle, all its words; one without words has none.
    """
    n = len(found.hashes)
    position = np.arange(n)
    text_first = np.repeat(found.ends[:-1], np.diff(found.ends))
    text_end = np.repeat(found.ends[1:], np.diff(found.ends))
    where = np.flatnonzero((position + k <= text_end) | (position == text_first))
    padded = np.concatenate([found.hashes, np.zeros(k, "u8")])
    total = np.zeros(len(where), "u8")
    for j in range(k):
        word = padded[where + j]
        if j:
            word[where + j >= text_end[where]] = 0
        total = total * np.uint64(BASE) + word
    return mix(total), where


def stretches(found: Words, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the words from each `first` to before each `last`."""
    powers, inverses = _powers(1 << max(18, len(found.hashes).bit_length()))
    sums = np.zeros(len(found.hashes) + 1, "u8")
    np.cumsum(found.hashes * powers[:len(found.hashes)], out=sums[1:])
    return mix((sums[last] - sums[first]) * inverses[first] + (last - first).astype("u8"))
