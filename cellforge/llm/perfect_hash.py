"""Minimal perfect hashing: n distinct 64-bit keys get the numbers 0 to n - 1, at about four bits a key."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cellforge.llm.word_hashes import mix


@dataclass
class PerfectHash:
    """Levels of bit maps. A key's number is the rank of its bit in the first level where it has one of its own.

    The keys themselves aren't kept: other keys get some number too, or -1, so callers verify what they look up.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct uint64 values. Keys that meet in a level move on to the next one."""
        levels, numbered = [], 0
        while len(keys):
            slot = _slots(keys, len(levels), 64 * -(-2 * len(keys) // 64))
            alone = np.bincount(slot, minlength=64 * -(-2 * len(keys) // 64)) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            ranks = numbered + np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            levels.append((words, ranks))
            numbered += int(alone.sum())
            keys = keys[~alone[slot]]
        return cls(levels)

    def __len__(self) -> int:
        """How many keys it was built from."""
        return sum(int(np.bitwise_count(words).sum()) for words, _ in self.levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 where no level has its bit."""
        found, open_keys = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (words, ranks) in enumerate(self.levels):
            slot = _slots(keys[open_keys], level, 64 * len(words))
            word, bit = words[slot >> 6], (slot & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_keys[here]] = (ranks[slot >> 6] + below)[here]
            open_keys = open_keys[~here]
        return found


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)
