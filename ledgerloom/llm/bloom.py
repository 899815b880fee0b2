"""A size-bounded blocked Bloom filter for 64-bit hashes, built with Spark and queried in tasks.

Each hash sets four bits in a single word. There are no false negatives, but false positives are
possible and become more frequent once the filter size is capped at ``MAX_WORDS``.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 2**23

_MEMBERS_PER_WORD = 4
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


def build_filter(hashes_df: DataFrame, max_words: int = MAX_WORDS) -> np.ndarray:
    """Build a Bloom filter from a one-column DataFrame, collecting at most ``max_words`` rows."""
    n_words = min(hashes_df.count() // _MEMBERS_PER_WORD + 1, max_words)
    hash_col = hashes_df[0]
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = (F.shiftrightunsigned(hash_col, _WORD_SHIFT) % n_words).cast("int")
    nonzero_words = (
        hashes_df.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``hashes`` that may be in the Bloom filter ``words``."""
    values, one = hashes.view(np.uint64), np.uint64(1)
    masks = reduce(
        np.bitwise_or, (one << ((values >> shift) & 63) for shift in _BIT_SHIFTS)
    )
    return words[((values >> _WORD_SHIFT) % len(words)).view(np.int64)] & masks == masks
