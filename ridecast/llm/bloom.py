"""A blocked Bloom filter over 64-bit hashes, built with Spark and probed on executors.

It prunes most non-matching rows before a join. The false positive rate rises as the filter fills, but there are
no false negatives.
"""

import numpy as np
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

from ridecast.llm.frames import MaterializedTable

_BIT_SHIFTS = (16, 22, 28, 34)


def build_bloom_filter(
    table: MaterializedTable, hash_col: str, max_words_log2: int
) -> np.ndarray:
    """Build a Bloom filter from a hash column. A hash's top bits select a word; other bits select which bits to set."""
    size_log2 = min(max_words_log2, table.count.bit_length() + 2)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    word_index = shiftrightunsigned(hash_col, 64 - size_log2).alias("word")
    word_masks = (
        table.rows.groupBy(word_index)
        .agg(bit_or(expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(1 << size_log2, np.int64)
    bloom[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom


def probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    words = bloom[
        (hashes.view(np.uint64) >> np.uint64(65 - len(bloom).bit_length())).view(
            np.int64
        )
    ]
    candidates = np.flatnonzero(words)
    for shift in _BIT_SHIFTS:
        candidates = candidates[
            words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates
