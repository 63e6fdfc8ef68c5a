"""A Bloom filter that keeps rows without a partner out of a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 32
MAX_WORDS = 1 << 21

# Where in a key the six-bit numbers of its bits begin. The lowest bits of the key choose the word.
_BIT_FIELD_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """Lets every key of a set of 64-bit hashes pass, and few others.

    It never exceeds ``MAX_WORDS`` words, or 16 MB. Beyond some ten million keys more and more strangers pass, so
    an exact join or grouping always follows it: the filter saves work and decides nothing.
    """

    def __init__(self, words: Broadcast):
        self._words = words

    def passes(self, keys: np.ndarray | pa.Array) -> np.ndarray:
        """Within a task, whether each key may be in the set."""
        keys = np.asarray(keys).view(np.int64)
        words = self._words.value
        word = words[keys & (len(words) - 1)]
        found = np.ones(keys.shape, np.int64)
        for field in _BIT_FIELD_SHIFTS:
            found &= word >> ((keys >> field) & 63)
        return found.astype(bool)


def build_bloom_filter(keys: DataFrame) -> BloomFilter:
    """The filter of the keys in the only column of a stored table."""
    keys, count, context = (
        keys.toDF("key"),
        keys.count(),
        keys.sparkSession.sparkContext,
    )
    if count > 64 * MAX_WORDS:
        # With more keys than bits, nearly all bits would be set.
        return BloomFilter(context.broadcast(np.full(1, -1, np.int64)))
    size = min(MAX_WORDS, 1 << (count * BITS_PER_KEY // 64).bit_length())
    word = F.col("key").bitwiseAND(size - 1)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {field}) & 63))"
            for field in _BIT_FIELD_SHIFTS
        )
    )
    filled = (
        keys.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits")).toArrow()
    )
    words = np.zeros(size, np.int64)
    words[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    return BloomFilter(context.broadcast(words))
