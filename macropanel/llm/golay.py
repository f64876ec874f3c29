"""Fuzzy hash keys from the binary Golay code of length 23, in which every word is within 3 bits of one codeword."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
LENGTH, CHECK_BITS = 23, 11


@cache
def error_patterns() -> np.ndarray:
    """By syndrome: the 6 error patterns that lead from a word to its codewords within 4 bits (the nearest first).

    Words within 2 bits of a codeword have no second one so near; their row repeats the first pattern.
    """
    def remainder(word: int) -> int:
        for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - CHECK_BITS)
        return word

    single = [remainder(1 << bit) for bit in range(LENGTH)]
    found: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= single[bit]
            if weight < 4 or bin(found[syndrome][0]).count("1") == 3:
                found[syndrome].append(sum(1 << bit for bit in bits))
    return np.array([(row * 6)[:6] if len(row) == 1 else row for row in found], dtype=np.uint64)


@cache
def syndromes() -> np.ndarray:
    """The syndrome of every 12-bit message part, so that a word's syndrome is one lookup and one xor."""
    table = np.arange(1 << (LENGTH - CHECK_BITS), dtype=np.uint64) << np.uint64(CHECK_BITS)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        table ^= (table >> np.uint64(bit) & np.uint64(1)) * np.uint64(GENERATOR << (bit - CHECK_BITS))
    return table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """``n x 6`` indices (12 bits) of the codewords within 4 bits of each word; column 0 is the nearest one.

    Two words that differ in one bit at most share an index, and one of them has it in column 0.
    """
    syndrome = syndromes()[words >> np.uint64(CHECK_BITS)] ^ (words & np.uint64((1 << CHECK_BITS) - 1))
    return (words[:, None] ^ error_patterns()[syndrome]) >> np.uint64(CHECK_BITS)
