"""Hashes of words, word runs and byte strings for many texts at once, on Arrow buffers.

Sums of ``value(byte) * BASE ** place`` modulo 2**64, kept for every prefix, give the hash of any
stretch from two of them. The same bytes hash alike in every process and at every place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x5851F42D4C957F2D
#: Texts are taken together up to this many bytes, which bounds the arrays made for them.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit numbers without pattern."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


VALUES = constants(256, 11)
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
#: The same for a byte in either case.
FOLDED_VALUES = VALUES[_FOLDED]
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


INVERSE = pow(BASE, -1, 1 << 64)


def prefix_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The bytes of consecutive texts (strings or binaries without nulls): the index of the first
    text, the bytes, and the texts' bounds in them. A text above ``size`` comes alone."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]
        at = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, values: np.ndarray = FOLDED_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (stretches without ASCII white space) and each text's bounds in them.
    By default A-Z count as a-z."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = prefix_sums(data, values)
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts]), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of runs of ``size`` words, in order; of all words if they are fewer."""
    if not len(words):
        return words
    runs, scale = min(size, len(words)), constants(size, 23)
    total = np.full(len(words) - runs + 1, runs, np.uint64)
    for i in range(runs):
        total += words[i:len(words) - runs + 1 + i] * scale[i]
    return np.unique(mix(total))
