"""A minimal perfect hash of 64-bit keys.

Keys are placed on a row of bits, twice as long as there are keys; those that meet
another key go on to a further row.  A key's number is how many bits are set up to
its own, so ``n`` keys get the numbers 0 to n - 1 at about three bits a key, and a
look-up takes constant time on average.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROOM = 2  # bits a key on each row


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A different one-to-one scrambling of 64-bit keys for each seed."""
    x = keys ^ np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    """``rows`` has the words of 64 bits of each row, ``words`` all of them."""

    rows: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build from distinct keys."""
        left, rows, words = keys.astype(np.uint64), [], []
        while len(left):
            size = -(-len(left) * _ROOM // 64)
            at = (mixed(left, len(rows)) % np.uint64(size * 64)).astype(np.int64)
            alone = np.bincount(at, minlength=size * 64) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            rows.append(size)
            left = left[~alone[at]]
        return cls(np.array(rows, np.int64), np.concatenate(words) if words else np.zeros(0, np.uint64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1, or any number, for a key that was not built in."""
        found = np.full(len(keys), -1, np.int64)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        left, first = np.arange(len(keys)), 0
        keys = keys.astype(np.uint64)
        for row, size in enumerate(self.rows):
            at = (mixed(keys[left], row) % np.uint64(size * 64)).astype(np.int64)
            word, bit = first + at // 64, (at % 64).astype(np.uint64)
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (before[word] + np.bitwise_count(below))[hit]
            left, first = left[~hit], first + size
        return found
