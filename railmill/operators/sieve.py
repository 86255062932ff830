"""Pre-filter with Bloom filters so that joins and aggregations shuffle only rows they can affect.

A Bloom filter has no false negatives, but may have false positives. Candidate rows still go through
the exact operation, so hash collisions never affect the result.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmill.sources.scratch import materialise

KEYS_PER_BLOCK = 32
MAX_BLOCKS = 2**19

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]


def key_hash(*columns: str) -> Column:
    """Return a 40-bit hash of the given columns' names and values."""
    hashed = F.xxhash64(F.lit(",".join(columns)), *columns)
    return F.shiftrightunsigned(hashed, 24).alias("_token")


def find_duplicate_hashes(df: DataFrame, *columns: str) -> DataFrame:
    """Return the hashes of ``columns`` that occur more than once. Only hashes are shuffled."""
    return df.groupBy(key_hash(*columns)).count().filter("count > 1").drop("count")


class BloomFilter:
    """A Bloom filter over a DataFrame of :func:`key_hash` values, which must be cheap to re-read.

    It is broadcast as at most ``MAX_BLOCKS`` rows of 64 bytes. Beyond about 16 million hashes it
    stops growing and its false positive rate rises instead.
    """

    def __init__(self, hashes: DataFrame):
        num_hashes = hashes.count()
        hash_col = F.col("_token")
        self.is_empty = num_hashes == 0
        self._block = hash_col % min(num_hashes // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        one = F.lit(1).cast("long")
        self._bits = {
            word: F.call_function(
                "shiftleft", one, F.pmod(F.hash(hash_col, F.lit(seed)), 64)
            )
            for seed, word in enumerate(_WORD_COLUMNS)
        }
        self._blocks = (
            hashes.select(hash_col)
            .repartition(self._block)
            .groupBy(self._block.alias("_block"))
            .agg(*(F.bit_or(bit).alias(word) for word, bit in self._bits.items()))
        )

    def flag(self, df: DataFrame, flag_col: str, *hash_cols: Column) -> DataFrame:
        """Add a boolean column that is false only if the filter contains none of a row's hashes."""
        df = df.withColumn(flag_col, F.lit(False))
        if self.is_empty:
            return df
        all_bits_set = reduce(
            and_, (F.col(word).bitwiseAND(bit) != 0 for word, bit in self._bits.items())
        )
        for hash_col in hash_cols:
            df = (
                df.withColumn("_token", hash_col)
                .join(F.broadcast(self._blocks), self._block == F.col("_block"), "left")
                .withColumn(
                    flag_col, F.col(flag_col) | F.coalesce(all_bits_set, F.lit(False))
                )
                .drop("_token", "_block", *_WORD_COLUMNS)
            )
        return df

    def take(self, df: DataFrame, value: Column) -> DataFrame:
        """Return the rows whose hash ``value`` might be in the filter."""
        return self.flag(df, "_taken", value).filter("_taken").drop("_taken")


def drop_duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop exact duplicates, eagerly shuffling only the rows that might share a ``key``."""
    bloom_filter = BloomFilter(materialise(find_duplicate_hashes(df, *key)))
    if bloom_filter.is_empty:
        return df
    flagged = bloom_filter.flag(df, "_shared", key_hash(*key))
    deduplicated = materialise(flagged.filter("_shared").distinct())
    return flagged.filter("NOT _shared").unionByName(deduplicated).drop("_shared")


def find_duplicate_candidates(df: DataFrame, *columns: str) -> DataFrame:
    """Return all rows with duplicate values in ``columns``, plus possible false positives."""
    return BloomFilter(materialise(find_duplicate_hashes(df, *columns))).take(
        df, key_hash(*columns)
    )


def left_join_sparse(df: DataFrame, lookup: DataFrame, *on: str) -> DataFrame:
    """Left join a materialised table that matches few rows, shuffling only candidate matches."""
    flagged = BloomFilter(lookup.select(key_hash(*on))).flag(
        df, "_listed", key_hash(*on)
    )
    joined = (
        flagged.filter("_listed")
        .drop("_listed")
        .join(lookup.hint("merge"), list(on), "left")
    )
    unmatched = flagged.filter("NOT _listed").drop("_listed")
    return joined.unionByName(unmatched, allowMissingColumns=True)
