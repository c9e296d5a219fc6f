"""A minimal perfect hash function over many 64-bit keys, built and probed in blocks.

Keys are thrown into a bit array; keys that fall alone own their bit, the others try
again in the next, smaller array. A key's slot is the number of bits set before its
own, so n keys have the slots 0 to n-1 and take about four bits each.
"""

from __future__ import annotations

import numpy as np

SPARE = 2  # bits per key in each array


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    """A different shuffle of the keys' bits for each level."""
    mixed = keys + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % (1 << 64))
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class PerfectHash:
    """Slots for a set of distinct keys. Other keys get some slot or -1."""

    def __init__(self, word_counts: np.ndarray, words: np.ndarray):
        self.word_counts, self.words = word_counts, words
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        word_counts, arrays = [], []
        while len(keys):
            count = -(-SPARE * len(keys) // 64)
            bits = _mix(keys, len(arrays)) % np.uint64(64 * count)
            taken = np.bincount(bits.astype(np.int64), minlength=64 * count)
            arrays.append(np.packbits(taken == 1, bitorder="little").view(np.uint64))
            word_counts.append(count)
            keys = keys[taken[bits.astype(np.int64)] > 1]
        return cls(np.array(word_counts, np.int64), np.concatenate([np.empty(0, np.uint64), *arrays]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        open_keys, first = np.arange(len(keys)), 0
        for level, count in enumerate(self.word_counts.tolist()):
            bits = _mix(keys[open_keys], level) % np.uint64(64 * count)
            word, bit = first + (bits >> np.uint64(6)).astype(np.int64), bits & np.uint64(63)
            here = self.words[word]
            hit = (here >> bit & np.uint64(1)).astype(bool)
            rank = self.before[word] + np.bitwise_count(here & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_keys[hit]] = rank[hit]
            open_keys, first = open_keys[~hit], first + count
        return found
