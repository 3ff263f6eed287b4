"""Filter a large table by a set of keys without shuffling the whole table.

The keys are hashed into a broadcast Bloom filter of bounded size. It has no false negatives but does
produce false positives, increasingly so beyond ten million keys, so an exact join must follow.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 20


def split_by_hash(
    df: DataFrame, hash_col: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of the 64-bit hashes in single-column ``hashes_df``."""
    build_hash = F.col(hashes_df.columns[0])
    bloom_df = hashes_df.groupBy(_word_index(build_hash).alias("filter_word")).agg(
        F.bit_or(_bits(build_hash)).alias("filter_bits")
    )
    probed_df = df.join(
        F.broadcast(bloom_df), _word_index(hash_col) == F.col("filter_word"), "left"
    )
    might_match = (
        F.col("filter_bits").bitwiseAND(_bits(hash_col)).eqNullSafe(_bits(hash_col))
    )
    return probed_df.filter(might_match).select(df.columns), probed_df.filter(
        ~might_match
    ).select(df.columns)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``keys_df`` and those whose key definitely is not.

    The key columns must have the same types on both sides.
    """
    return split_by_hash(
        df, F.xxhash64(*key), keys_df.select(F.xxhash64(*key).alias("hash"))
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left semi join on ``key``, using a Bloom prefilter so that few non-matching rows are shuffled."""
    return split_by_keys(df, keys_df, key)[0].join(keys_df, list(key), "left_semi")


def _word_index(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - _WORD_BITS)


def _bits(hash_col: Column) -> Column:
    bit_positions = (
        F.shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    return reduce(
        lambda left, right: left.bitwiseOR(right),
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        ),
    )
