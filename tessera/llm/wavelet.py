"""Wavelet matrix: a sequence of numbers as bit planes that answer access, rank and select."""

from __future__ import annotations

import numpy as np

#: Bits between two stored ranks.
STEP = 2048
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class WaveletMatrix:
    """Bit planes from the highest bit down, each in the order left by the planes above.

    After each plane the numbers are parted: those with bit 0 first, then those
    with bit 1, both in order.  ``ranks`` holds, for every ``STEP`` bits of a
    plane, the number of ones before; ``zeros`` the zeros of each plane.
    """

    def __init__(self, size: int, planes: list[np.ndarray], zeros: list[int], ranks: list[np.ndarray]):
        self.size, self.planes, self.zeros, self.ranks = size, planes, zeros, ranks

    @classmethod
    def of(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros, ranks = [], [], []
        for bit in reversed(range(bits)):
            ones = (values & values.dtype.type(1 << bit)) != 0
            low, high = np.flatnonzero(~ones), np.flatnonzero(ones)
            planes.append(np.packbits(ones))
            zeros.append(low.size)
            ranks.append(np.searchsorted(high, np.arange(0, values.size + 1, STEP)).astype(np.uint32))
            values = np.concatenate((values.take(low), values.take(high)))
        return cls(len(values), planes, zeros, ranks)

    def values(self, dtype: type) -> np.ndarray:
        """The whole sequence, put together from the last plane up."""
        values = np.zeros(self.size, dtype)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size).view(bool)
            merged = np.empty(self.size, dtype)
            merged[np.flatnonzero(~ones)] = values[:zeros]
            merged[np.flatnonzero(ones)] = values[zeros:] | dtype(1 << bit)
            values = merged
        return values

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        near = i // STEP
        plane = self.planes[level]
        ones = int(self.ranks[level][near]) + int(_ONES[plane[near * STEP // 8 : i // 8]].sum())
        return ones + (int(_ONES[plane[i // 8] >> (8 - i % 8)]) if i % 8 else 0)

    def access(self, i: int) -> int:
        """The number at position ``i``."""
        value = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[i // 8]) >> (7 - i % 8) & 1
            ones = self._rank(level, i)
            i = self.zeros[level] + ones if one else i - ones
            value = value << 1 | one
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie after the last plane."""
        start = 0
        for level in range(len(self.planes)):
            before, through = self._rank(level, start), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + before, self.zeros[level] + through
            else:
                start, end = start - before, end - through
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value``, or those before position ``end``."""
        if value >> len(self.planes):
            return 0
        start, end = self._range(value, self.size if end is None else end)
        return end - start

    def locate(self, value: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``value``, counted from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(f"{value} has no occurrence {k}")
        i = self._range(value, self.size)[0] + k
        for level in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - level) & 1
            i = self._select(level, one, i - self.zeros[level] * one)
        return i

    def _select(self, level: int, one: int, k: int) -> int:
        """Position of the ``k``-th bit of a plane that equals ``one``."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if one else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low
