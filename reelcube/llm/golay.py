"""Nearby codewords of the binary Golay code [23, 12, 7], for blocks of words."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
LENGTH, CHECK_BITS = 23, 11


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of the words, read as polynomials, after division by the generator."""
    rest = words.astype(np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ GENERATOR << (bit - CHECK_BITS), rest)
    return rest


@cache
def _near_errors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, all error patterns of at most four bits, padded, and their number."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(LENGTH), n)])
    syndromes = _syndromes(patterns)
    order = np.argsort(syndromes, kind="stable")
    patterns, syndromes = patterns[order], syndromes[order]
    counts = np.bincount(syndromes, minlength=1 << CHECK_BITS)
    first = np.cumsum(counts) - counts
    table = np.zeros((1 << CHECK_BITS, counts.max()), np.int64)
    table[syndromes, np.arange(len(patterns)) - first[syndromes]] = patterns
    return table, counts


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (12 bits) of all codewords within four bits of each word, and which are real.

    There are one or six of them. Two words that differ in at most two bits always
    share one: with the nearest codeword at distance three, the codewords at distance
    four cover every way to change one more bit.
    """
    table, counts = _near_errors()
    syndromes = _syndromes(words)
    codewords = words.astype(np.int64)[:, None] ^ table[syndromes]
    return codewords >> CHECK_BITS, np.arange(table.shape[1]) < counts[syndromes][:, None]
