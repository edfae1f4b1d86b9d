"""Vectorised hashes of the byte strings and words inside a column of texts.

A byte's random 64-bit number is weighted by a power of an odd base for its place.
The hash of any stretch is then a difference of two running sums, divided by the
power of its start (all modulo 2**64), so equal stretches hash alike wherever they stand.
"""

from __future__ import annotations

import numpy as np

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_BYTES = [np.random.default_rng(seed).integers(0, 2**64, 256, np.uint64) for seed in (11, 12)]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of a base modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Stretches:
    """Hashes of stretches of one byte array."""

    def __init__(self, data: np.ndarray, which: int = 0) -> None:
        base = _BASES[which]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[which][data] * _power(base, len(data)), out=self.sums[1:])
        self.inverse = _power(pow(base, -1, 2**64), len(data) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the stretches from each start to each end; slices name runs of places."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (stretch without ASCII white space), and how many words come
    before each text and after the last."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1] | edge[1:-1]]))
    ends = np.flatnonzero(inside & np.concatenate([~inside[1:] | edge[1:-1], [True]])) + 1
    return mix(Stretches(data).of(starts, ends)), np.searchsorted(starts, offsets)


def shingles(hashed: np.ndarray, before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and how many runs come before each text.

    A text of fewer words has one run of all of them; a text without words has none.
    """
    counts = np.diff(before)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    places = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(places[-1]) + np.repeat(before[:-1] - places[:-1], runs)
    left = np.repeat(before[1:], runs) - first
    padded = np.concatenate([hashed, np.zeros(size, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    short = bool((counts < size).any())
    for i in range(size):
        part = mix(padded + np.uint64(i + 1))[first + i]
        total = total * np.uint64(_BASES[0]) + (np.where(left > i, part, np.uint64(0)) if short else part)
    return mix(total), places
