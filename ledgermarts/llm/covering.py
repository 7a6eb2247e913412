"""Anchor points for 64-bit values: codewords of a covering code near which similar values meet.

The bits of a value are cut into blocks, each with a perfect code: every block
value lies within the code's radius of exactly one codeword. An anchor is one
codeword per block. Two values that differ in at most ``2 * half`` bits have a value
between them that is at most ``half`` bits from both. So both lie within the covering radius
plus ``half`` of that value's anchor, and comparing the values around each anchor misses no pair.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

#: Perfect cyclic codes, as (length in bits, generator polynomial, radius): two Golay codes and a Hamming code.
CODES = ((23, 0b101011100011, 3), (23, 0b101011100011, 3), (15, 0b10011, 1))
#: Values up to which the first two codes, 2^24 anchors, are enough to keep unrelated values apart.
TWO_CODES = 2**21


def codes_for(values: int) -> tuple:
    """More values get more anchors, so that the number of unrelated ones around an anchor stays small."""
    return CODES[:2] if values <= TWO_CODES else CODES


def _remainders(values: np.ndarray, length: int, generator: int) -> np.ndarray:
    """Remainders of polynomial division; values with equal ones differ by a codeword."""
    degree = generator.bit_length() - 1
    for bit in reversed(range(degree, length)):
        values = np.where(values >> bit & 1, values ^ (generator << (bit - degree)), values)
    return values


@lru_cache(maxsize=None)
def _offsets(code: tuple, half: int) -> tuple[np.ndarray, np.ndarray]:
    """For each remainder: what leads from a value to its codewords nearby, and the bits beyond the radius that each takes."""
    length, generator, radius = code
    vectors = [sum(1 << i for i in bits) for weight in range(radius + half + 1) for bits in combinations(range(length), weight)]
    vectors = np.array(vectors, np.int64)
    beyond = np.maximum(np.bitwise_count(vectors).astype(np.int64) - radius, 0)
    remainders = _remainders(vectors, length, generator)
    order = np.argsort(remainders, kind="stable")
    counts = np.bincount(remainders)
    column = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    table = np.zeros((len(counts), counts.max()), np.int64)
    excess = np.full(table.shape, half + 1)
    table[remainders[order], column] = vectors[order]
    excess[remainders[order], column] = beyond[order]
    return table, excess


def anchors(values: np.ndarray, codes: tuple, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within the covering radius plus ``half`` of each 64-bit value, as (place of the value, anchor)."""
    place = np.arange(len(values))
    anchor = np.zeros(len(values), np.int64)
    spent = np.zeros(len(values), np.int64)
    low = 0
    for code in codes:
        length, generator, _ = code
        block = (values.astype(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << length) - 1)
        table, excess = _offsets(code, half)
        remainder = _remainders(block, length, generator)[place]
        used = spent[:, None] + excess[remainder]
        row, column = np.nonzero(used <= half)
        anchor = anchor[row] << length | (block[place][row] ^ table[remainder[row], column])
        place, spent = place[row], used[row, column]
        low += length
    return place, anchor
