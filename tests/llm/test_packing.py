import math
from collections import Counter

import numpy as np
import pytest

from railmill.llm.packing import assemble_sequences, pack_documents, assign_sequences
from railmill.llm.packing_plan import (
    best_fit_decreasing,
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_patterns,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, make_invalid_id_df


def test_packs_each_token_once_into_contiguous_nearly_full_sequences(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, 1 + n % 90) for n in range(400)),
        prose(1, 20_000),
    ]
    texts += [" a" * 127, " a" * 128, " a" * 255]
    packed_df = pack_documents(documents(spark, texts), capacity=128)
    pieces = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = [*encode(text), 2]
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 128 + 1, len(token_ids) + 1, 128),
        ]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            piece_tokens = np.uint32(token_ids[start:end])
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert [piece[:5] for piece in pieces] == expected

    total_tokens = sum(piece.length for piece in pieces)
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    assert max(len(sequence.ids) for sequence in sequences.values()) == 4 * 128
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * math.ceil(total_tokens / 128)


@pytest.mark.parametrize("seed", range(12))
def test_plan_covers_length_histogram_exactly(seed):
    rng = np.random.default_rng(seed)
    size = 2 + 9 * seed
    histogram = rng.integers(0, 10 ** (1 + seed), size) * (rng.random(size) < 0.6)
    histogram[0], planned_counts = 0, Counter()
    for pattern, repeats in plan_patterns(histogram).items():
        assert sum(pattern) < len(histogram) and repeats > 0
        planned_counts.update(
            {length: pattern.count(length) * repeats for length in set(pattern)}
        )
    assert planned_counts == Counter(dict(enumerate(histogram.tolist())))


def test_pattern_fitting_finds_exact_packing_missed_by_best_fit_decreasing():
    histogram = np.bincount([5, 3, 2, 4, 3, 3] * 1000, minlength=11)
    patterns = enumerate_full_patterns(histogram)
    fitted_histogram = np.bincount(
        patterns.ravel(), np.repeat(fit_pattern_counts(patterns, histogram), 3), 11
    )
    assert fitted_histogram[1:] == pytest.approx(histogram[1:], abs=1)
    assert (
        plan_patterns(histogram).total()
        <= 2001
        < best_fit_decreasing(histogram).total()
    )


def test_deduplicates_rows_and_handles_empty_input(spark):
    pieces_df = pack_documents(make_invalid_id_df(spark, "a")).select(
        "doc_id", "length", "sequence_id"
    )
    assert sorted(pieces_df.collect()) == [(1, 2, 0), (2, 2, 0)]
    assert pack_documents(documents(spark, [])).collect() == []


def test_preserves_extra_columns(spark):
    pieces_df = spark.sql(
        "SELECT 3 AS length, 'x' AS part, 'x' AS row, 'old' AS offset"
    )
    assert assign_sequences(pieces_df, 4).collect() == [(3, "x", "x", 0, 0)]


@pytest.mark.parametrize("length", ["0", "5", "CAST(NULL AS int)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 4"):
        assign_sequences(spark.sql(f"SELECT {length} AS length"), 4)
