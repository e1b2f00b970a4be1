"""SetSketch registers: exponentially spaced, truncated minima of a set's hashes.

Register i of a set holds K = floor(1 - log_b(min over the set of E_i(x))), cut to
0..LIMIT, where E_i(x) is an exponential variate seeded by the element and the
register.  The registers of a union are the element-wise maxima of two sketches,
and two registers agree about as often as the sets' Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 192
BANDS = 32
SPACING = 1.02
LIMIT = 2**16 - 2
RATE = 20.0

_rng = np.random.default_rng(20)
FACTORS = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
OFFSETS = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)
BAND_FACTORS = _rng.integers(0, 2**63, REGISTERS // BANDS).astype(np.uint64) | np.uint64(1)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers (uint16) of a non-empty set of 64-bit hashes."""
    elements = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(elements), 512):
        np.minimum(least, (elements[start:start + 512, None] * FACTORS + OFFSETS).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SPACING)), 0, LIMIT).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per band of neighbouring registers; equal bands share a key."""
    rows = registers.reshape(BANDS, -1).astype(np.uint64)
    keys = (rows + np.uint64(1)) @ BAND_FACTORS + np.arange(BANDS, dtype=np.uint64) * BAND_FACTORS[0]
    keys = (keys ^ (keys >> np.uint64(29))) * BAND_FACTORS[1]
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def _rise(x: np.ndarray) -> np.ndarray:
    """Probability that a register is greater in one of two sets, from the share x of
    the union's elements that only this set holds."""
    return -np.log1p(-x * (SPACING - 1) / SPACING) / np.log(SPACING)


def may_reach(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray,
              similarity: float, tolerance: float = 14.0) -> np.ndarray:
    """Whether the registers leave room for a Jaccard similarity of at least ``similarity``.

    The joint log-likelihood of the counts of greater, smaller and equal registers, given
    both set sizes, is concave in the similarity.  A pair is ruled out if its likelihood at
    ``similarity`` is below exp(-tolerance) of that at its maximum further down.
    """
    more = (one > others).sum(axis=1)
    less = (one < others).sum(axis=1)
    share = size / (size + sizes)
    greatest = np.minimum(share / (1 - share), (1 - share) / share)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up = _rise(np.maximum(share - (1 - share) * j, 1e-12))
        down = _rise(np.maximum(1 - share - share * j, 1e-12))
        same = np.maximum(1 - up - down, 1e-12)
        return (more * np.log(np.maximum(up, 1e-12)) + less * np.log(np.maximum(down, 1e-12))
                + (REGISTERS - more - less) * np.log(same))

    at = likelihood(np.minimum(similarity, greatest))
    best = np.max([likelihood(j * np.minimum(similarity, greatest)) for j in np.linspace(0, 1, 21)], axis=0)
    return (greatest >= similarity - 1e-9) & (at >= best - tolerance)
