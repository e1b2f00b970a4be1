"""Sets of word shingles of a text as sorted 64-bit hashes, computed in numpy.

Words are maximal runs of bytes other than space and the controls 9-13, with
A-Z lower-cased.  A word's hash is the difference of two prefix sums of
``table[byte] * BASE**position`` modulo 2**64, so all words of a text are
hashed by a few array operations, whatever their lengths.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
SHINGLE_WORDS = 5


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_table() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    upper = (codes >= 65) & (codes <= 90)
    return _mix(codes + np.uint64(32) * upper + np.uint64(1))


BYTE_HASH = _byte_table()
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers: dict[str, np.ndarray] = {}


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for i < length, kept for the next text."""
    if not _powers or len(_powers["up"]) < length:
        size = 1 << max(16, int(length).bit_length())
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order."""
    raw = np.frombuffer(data, np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    inside = np.concatenate(([False], ~IS_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_table(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_HASH[raw] * up[:len(raw)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words.

    A text of fewer words is one shingle; a null or wordless text has none.
    """
    if text is None:
        return np.empty(0, np.uint64)
    found = word_hashes(text.encode() if isinstance(text, str) else text)
    if not len(found):
        return found
    span = min(words, len(found))
    total = np.full(len(found) - span + 1, span, np.uint64)
    for k in range(span):
        total = total * BASE + found[k:k + len(total)]
    return np.unique(_mix(total))
