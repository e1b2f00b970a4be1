"""Canonical length-limited Huffman codes for arrays of token ids, in numpy."""

from __future__ import annotations

import numpy as np

LONGEST = 20
"""Most bits of a code; a decoding table has 2**LONGEST entries."""
STRIDE = 64
"""Tokens between two checkpoints, from which decoding can start."""


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol's code, 0 for a count of 0: optimal among codes of at most ``longest`` bits.

    Package-merge: each level offers the symbols and the pairs of the level before, by
    weight.  A symbol's length is the number of levels whose chosen part includes it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 2**longest:
        raise ValueError(f"{len(used)} symbols don't fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    offered, levels = weights, [np.ones(len(weights), bool)]
    for _ in range(longest - 1):
        pairs = offered[:len(offered) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        ranked = np.argsort(both, kind="stable")
        offered = both[ranked]
        levels.append(ranked < len(weights))
    chosen = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:chosen].sum())
        lengths[order[:symbols]] += 1
        chosen = 2 * (chosen - symbols)
    return lengths


class Code:
    """Encoder and table-driven decoder of the canonical code with the given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        spans = np.int64(1) << (self.longest - self.lengths[order])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (starts >> (self.longest - self.lengths[order])).astype(np.uint64)
        self.table = np.zeros(2**self.longest, np.uint32)
        filled = np.repeat((order << 5 | self.lengths[order]).astype(np.uint32), spans)
        self.table[:len(filled)] = filled

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The ids' codes as one bit string, and the bit offset of every STRIDE-th id (uint32)."""
        if not len(ids):
            return b"", b""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        words, shift = starts >> 5, 64 - (starts & 31) - lengths
        placed = self.codes[ids] << shift.astype(np.uint64)
        first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
        # Codes fill disjoint bits of a 64-bit window that begins at their 32-bit word.
        windows = np.add.reduceat(placed, first)
        out = np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
        out[words[first]] += windows >> np.uint64(32)
        out[words[first] + 1] += windows & np.uint64(0xFFFFFFFF)
        bits = out.astype(">u4").tobytes()[:int(ends[-1] + 7) // 8]
        return bits, starts[::STRIDE].astype("<u4").tobytes()

    def decode(self, bits: bytes, checkpoints: bytes, count: int) -> np.ndarray:
        """The ``count`` ids (uint32) of a bit string: all stretches between checkpoints advance together."""
        at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
        raw = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
        windows = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        out = np.empty((STRIDE, len(at)), np.uint32)
        rest = np.uint32(32 - self.longest)
        for k in range(STRIDE):
            found = self.table[(windows[at >> 3] << (at & 7).astype(np.uint32)) >> rest]
            out[k] = found >> np.uint32(5)
            at = np.minimum(at + (found & np.uint32(31)), 8 * len(bits))
        return out.T.reshape(-1)[:count]
