"""Where a block of numbers occurs again in the window behind it, found by exact convolution.

A block x matches a window t at an offset if the sum of (x - t)² over the block
is zero.  That sum is the squares of both less twice their product sum, and the
product sums for all offsets together are a convolution.  It is computed with a
number-theoretic transform, so there is no rounding; all blocks of a scale go
through the transform together.
"""

from __future__ import annotations

from functools import cache

import numpy as np

#: A prime of the form k * 2^23 + 1, with 3 as a generator.
PRIME, GENERATOR = 998_244_353, 3


@cache
def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.int64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * pow(root, len(powers), PRIME) % PRIME])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, with its values in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low - high) * _powers(half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def _inverse(rows: np.ndarray) -> np.ndarray:
    """Undoes :func:`_transform`."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _powers(half, True) % PRIME
        rows = np.stack([low + high, low - high], axis=2) % PRIME
        half *= 2
    return rows.reshape(len(rows), -1) * pow(size, -1, PRIME) % PRIME


def product_sums(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of products of each block with its window, twice as long, at the offsets below the block's length.

    Modulo :data:`PRIME`.  Lengths are powers of two.
    """
    size = blocks.shape[1]
    turned = np.zeros(windows.shape, np.int64)
    turned[:, 0], turned[:, : size : -1] = blocks[:, 0], blocks[:, 1:]
    return _inverse(_transform(turned % PRIME) * _transform(windows % PRIME) % PRIME)[:, :size]


def next_places(numbers: np.ndarray) -> np.ndarray:
    """How far on each number occurs again; a distance beyond all others if it does not."""
    keys = np.sort(numbers << 32 | np.arange(len(numbers)))  # by number, then place
    places, again = keys & (2**32 - 1), np.full(len(numbers), 2**32)
    equal = np.diff(keys >> 32) == 0
    again[places[:-1][equal]] = np.diff(places)[equal]
    return again


def repeats(numbers: np.ndarray, again: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` numbers that occur again ``size`` to ``2 * size - 1`` places on, as does the next block.

    Returns the starts of the blocks and the distances.  Sums are known modulo
    a prime, so a rare result may be no match.  ``size`` is a power of two;
    ``numbers`` are not negative and below 2^31.  ``again`` is their
    :func:`next_places`: a block holding a number that does not occur again
    within its window cannot match and is not transformed.
    """
    count = max(len(numbers) // size - 2, 0)
    kept = np.flatnonzero((again[: count * size].reshape(count, size) < 2 * size).all(axis=1))
    kept = kept[np.isin(kept + 1, kept) | np.isin(kept - 1, kept)]
    if not len(kept):
        return kept, kept
    places = kept[:, None] * size
    squares = np.concatenate([[0], np.cumsum(numbers * numbers % PRIME)])
    own = squares[places + size] - squares[places]
    offsets = places + size + np.arange(size)
    other = squares[offsets + size] - squares[offsets]
    products = product_sums(numbers[places + np.arange(size)], numbers[places + size + np.arange(2 * size)])
    same = (own + other - 2 * products) % PRIME == 0
    block, offset = np.nonzero(same[:-1] & same[1:] & (np.diff(kept) == 1)[:, None])
    return kept[block] * size, offset + size
