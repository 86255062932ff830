"""Shingle sets and their min-max hash signatures (Ji et al., "Min-Max Hash", 2013).

Under a random permutation, the probability that two sets share the same minimum equals their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased samples
per permutation. They are sampled without replacement, so their mean also has lower variance than
that of two independent permutations.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from railmill.llm.arrays import (
    offsets_of,
    apply_text_udf,
    segment_sums,
    to_list_array,
    to_struct,
)
from railmill.llm.words import TextBatch, TokenizedBatch, mix64, salt_hashes

PERMUTATIONS_PER_BAND = 3


def required_band_count(threshold: Fraction, false_negative_rate: float) -> int:
    """Return the LSH band count that meets ``false_negative_rate`` for pairs at ``threshold``."""
    if threshold == 1:
        return 1
    # Min and max are least likely to both match at the smallest union of two distinct similar sets.
    union_size = max(1 / (1 - threshold), 2 / threshold)
    match_prob = threshold * (threshold * union_size - 1) / (union_size - 1)
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(match_prob**PERMUTATIONS_PER_BAND))
    )


def shingle_set(shingle_words: int) -> Column:
    """Return the sorted distinct shingle hashes of ``text``."""

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, shingle_words)
        return to_list_array(hashes.view(np.int64), offsets)

    return apply_text_udf(compute_shingle_sets, "array<bigint>")


def signature(shingle_words: int, num_bands: int) -> Column:
    """Return the size, 128-bit fingerprint and LSH band keys of the shingle set of ``text``."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, shingle_words)
        min_max = compute_min_max_hashes(
            hashes, offsets, num_bands * PERMUTATIONS_PER_BAND
        )
        pairs = min_max.view(np.uint64).reshape(len(texts), -1)
        band_keys = (
            salt_hashes(pairs, np.arange(pairs.shape[1]))
            .reshape(-1, PERMUTATIONS_PER_BAND)
            .sum(1)
        )
        fingerprints = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        return to_struct(
            n_shingles=np.diff(offsets),
            fingerprint=pa.array(fingerprints, pa.binary()),
            bands=to_list_array(
                band_keys.view(np.int64), np.arange(len(texts) + 1) * num_bands
            ),
        )

    return apply_text_udf(
        compute_signatures, "n_shingles bigint, fingerprint binary, bands array<bigint>"
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes as flat values and offsets."""
    words = TokenizedBatch(TextBatch(texts, lower=True))
    starts, hashes = words.shingles(shingle_words)
    hashes = mix64(hashes)
    offsets = starts.searchsorted(words.offsets)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_distinct = np.ones(len(hashes) + 1, bool)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[offsets] = True
    return hashes[is_distinct[:-1]], offsets_of(segment_sums(is_distinct[:-1], offsets))


def compute_min_max_hashes(
    hashes: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Return the minimum and maximum hash per set and permutation. Empty sets get zeros."""
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    values = hashes.astype(np.uint32)
    # Multiplying by an odd number permutes the 32-bit values.
    multipliers = (
        mix64(np.arange(1, permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_max = np.zeros((len(non_empty), permutations, 2), np.uint32)
    for i, multiplier in enumerate(multipliers):
        permuted = values * multiplier
        min_max[non_empty, i, 0] = np.minimum.reduceat(permuted, starts)
        min_max[non_empty, i, 1] = np.maximum.reduceat(permuted, starts)
    return min_max
