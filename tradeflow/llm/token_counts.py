"""Token counts of whole texts, huge ones in overlapping chunks.

A text longer than a chunk is encoded chunk by chunk, each with an overlap into the
next one.  Two neighbours are spliced where both see a cut between tokens that no
surrounding text can move (``bpe``); what a chunk saw before its first such cut is not
used.  If an overlap shows no common cut, it is doubled and both are aligned again, so an
unbroken run of any length is counted right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.llm.bpe import PieceEncoder, encoder

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512


def count_tokens(text: str, encode: PieceEncoder, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text, with no more than a chunk and its overlap encoded at a time."""
    total, begin, taken = 0, 0, 0
    # ``taken``: tokens at the start of the present chunk that its predecessor has counted.
    while begin + chunk < len(text):
        seam, shared = begin + chunk, overlap
        while True:
            here_at, here = encode.piece_counts(text[begin:seam + shared])
            next_at, following = encode.piece_counts(text[seam:seam + shared])
            common = np.intersect1d(here_at + begin, next_at[1:] + seam)
            if len(common) or seam + shared >= len(text):
                break
            shared *= 2
        if not len(common):
            return total + int(here.sum()) - taken
        total += int(here[here_at + begin < common[0]].sum()) - taken
        taken = int(following[next_at + seam < common[0]].sum())
        begin = seam
    return total + encode.count(text[begin:]) - taken


def token_count(text: str | Column, tokenizer_path: str) -> Column:
    """Tokens of a text column; a null text has none."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            yield pd.Series([count_tokens(x, encode) for x in batch.fillna("")], dtype="int64")
    return count(text)
