"""Hashes of byte windows, and the anchors by which equal windows find each other."""

from __future__ import annotations

import numpy as np

from cinerank._shipping import ship_by_value
from cinerank.llm.text import mix, smallest_in_stretches

_BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_GRAM = 8


class Powers:
    """Powers of the base and of its inverse, as many as the longest text so far needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if len(self.up) <= size:
            self.up, self.down = (np.full(max(size + 1, 1 << 16), np.uint64(base)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)


class Hashed:
    """A text whose byte ranges can be hashed in one step each."""

    def __init__(self, data: bytes, powers: Powers):
        powers.reach(len(data))
        self._down = powers.down
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[np.frombuffer(data, np.uint8)] * powers.up[: len(data)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def anchors(data: bytes, window: int, lead: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): every window of `window` bytes has its anchor where
    the hash of eight bytes is smallest among its first `lead` places, so equal
    windows have it at the same distance.  first and last are the starts of the
    windows that share an anchor."""
    starts = len(data) - window + 1
    if starts < 1:
        return (np.zeros(0, np.int64),) * 3
    grams = np.ndarray(starts + lead - 1, "<u8", data, strides=(1,))
    return smallest_in_stretches(mix(grams), lead)


ship_by_value(__name__)
