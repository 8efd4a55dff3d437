"""Hashes of all substrings of a byte array, vectorised."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 20


def scramble(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> U(32))
    x = x * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


@lru_cache(2)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    def up(b: int) -> np.ndarray:
        out = np.full(n, b, U)
        out[0] = 1
        return np.cumprod(out, dtype=U)
    return up(base), up(pow(base, -1, 1 << 64))


class Rolling:
    """Hashes of any substring from two passes over the bytes."""

    def __init__(self, data: np.ndarray, base: int = BASE):
        size = 1 << int(max(len(data), 1 << 20) + 1).bit_length()
        self.up, self.down = _powers(base, size)
        value = np.random.default_rng(base & 0xFFFF).integers(1, 1 << 63, 256, dtype=U)
        self.sums = np.zeros(len(data) + 1, U)
        np.cumsum(value[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self.sums[end] - self.sums[start]) * self.down[start])


def substring_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = BASE) -> np.ndarray:
    """The same hashes for rising ``start`` and ``end``, from one piece of the bytes at a time.

    Memory grows with the number of substrings, not with the bytes."""
    before, after, down, total = np.zeros(len(start), U), np.zeros(len(end), U), np.zeros(len(start), U), 0
    for a in range(0, len(data) + 1, PIECE):
        roll = Rolling(data[a:a + PIECE], base)
        up = pow(base, a, 1 << 64)
        for where, sums in ((start, before), (end, after)):
            i, j = np.searchsorted(where, (a, a + PIECE))
            sums[i:j] = roll.sums[where[i:j] - a] * U(up) + U(total)
        i, j = np.searchsorted(start, (a, a + PIECE))
        down[i:j] = roll.down[start[i:j] - a] * U(pow(base, -a, 1 << 64))
        total = (total + int(roll.sums[-1]) * up) % (1 << 64)
    return scramble((after - before) * down)
