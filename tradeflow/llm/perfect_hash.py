"""A minimal perfect hash: n known keys get the numbers 0 to n - 1, each its own.

Every level is a bit array.  A key that is alone at its place of a level sets the bit and is done;
the others try the next level.  A key's number is the count of set bits before its own.
Unknown keys get any number or none, so whoever looks a key up has to compare it with the one stored there.
"""

from __future__ import annotations

import numpy as np

ROOM = 1.5
"""Places of a level for each key that enters it."""


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each key, given as two 64-bit integers that are random already."""
    mixed = (keys[:, 0] + np.uint64(level) * keys[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[bytes]:
    """Levels, as packed bits, for distinct keys (an n x 2 array of uint64)."""
    levels = []
    while len(keys):
        size = 8 * (int(ROOM * len(keys)) // 8 + 1)
        at = _places(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        keys = keys[~alone[at]]
    return levels


def numbers(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Number of each key, or -1 for keys that are certainly unknown."""
    found = np.full(len(keys), -1, np.int64)
    left, before = np.arange(len(keys)), 0
    for level, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        ranks = np.cumsum(bits, dtype=np.int64) - 1
        at = _places(keys[left], level, len(bits))
        hit = bits[at] == 1
        found[left[hit]] = before + ranks[at[hit]]
        left, before = left[~hit], before + int(ranks[-1]) + 1
    return found
