"""Small per-worker helpers on words: bounded caches and stable 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np
import xxhash

find_words = re.compile(r"\w+").findall


class Cache(dict):
    """``cache[key]`` computes a missing value once; the cache is emptied when it is full.

    Text repeats its words, so most look-ups cost one dictionary access, and the size limit keeps
    a worker's memory fixed however many different words a corpus has.
    """

    def __init__(self, make, limit: int = 250_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode())


def digest(data: bytes) -> int:
    """A signed 64-bit digest, as a ``long`` column holds it."""
    x = xxhash.xxh64_intdigest(data)
    return x - 2**64 if x >= 2**63 else x


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
