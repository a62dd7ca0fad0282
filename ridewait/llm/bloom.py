"""A size-bounded Bloom filter for prefiltering rows before an exact join."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.llm.expressions import temp_column_name

# 32 MB. Exceeding its capacity yields more false positives, which the downstream join drops.
MAX_WORDS = 2**22
_KEYS_PER_WORD = 4

# Offsets of six-bit hash fields. Each field selects one bit to set in the key's word.
_HASH_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic membership test for well-mixed 64-bit hashes, with no false negatives."""

    words: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash might be in the filter. False means definitely absent."""
        hashes = hashes.view(np.int64)
        words = self.words[hashes & (len(self.words) - 1)]
        bits = (words >> ((hashes >> shift) & 63) for shift in _HASH_SHIFTS)
        return (reduce(np.bitwise_and, bits) & 1).astype(bool)


def broadcast_filter(df: DataFrame, column: str) -> Broadcast[BloomFilter]:
    """Aggregate a hash column into a Bloom filter and broadcast it."""
    size = min(MAX_WORDS, 1 << df.count().bit_length())
    nonzero_words = _aggregate_filter_words(df, F.col(column), size).toArrow()
    words = np.zeros(size, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(BloomFilter(words))


def split_by_filter(
    df: DataFrame, row_hash: Column, known: DataFrame, known_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose hash might be in ``known`` and the rest.

    Each output scans ``df`` separately. If ``known`` is too large for filtering to be worthwhile,
    all rows go to the first output.
    """
    size = 1 << (known.count() // _KEYS_PER_WORD).bit_length()
    if size > MAX_WORDS:
        return df, df.limit(0)
    word = temp_column_name()
    bits = temp_column_name()
    words = F.broadcast(
        _aggregate_filter_words(known, known_hash, size).toDF(word, bits)
    )
    probed = df.join(words, row_hash.bitwiseAND(size - 1) == F.col(word), "left")
    might_match = (
        F.col(bits).bitwiseAND(_bit_mask(row_hash)).eqNullSafe(_bit_mask(row_hash))
    )
    return probed.where(might_match).drop(word, bits), probed.where(~might_match).drop(
        word, bits
    )


def _aggregate_filter_words(df: DataFrame, hashes: Column, size: int) -> DataFrame:
    by_word = df.groupBy(hashes.bitwiseAND(size - 1).alias("word"))
    return by_word.agg(F.bit_or(_bit_mask(hashes)).alias("bits"))


def _bit_mask(hashes: Column) -> Column:
    positions = (
        F.shiftright(hashes, shift).bitwiseAND(63).cast("int") for shift in _HASH_SHIFTS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
