import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from railmill.llm.arrays import offsets_of
from railmill.llm.backoff import score_leave_one_out, score_documents
from railmill.llm.ngram_counts import (
    MIN_COMPRESSION_SIZE,
    count_ngrams,
    packed,
    packed_keys,
    unpacked,
    unpacked_keys,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    reference_tokenize,
    prose,
    make_invalid_id_df,
    ngrams,
)


def counted(texts, order):
    sizes = range(1, order + 1)
    return Counter(
        ngram
        for text in texts
        for n in sizes
        for ngram in ngrams(reference_tokenize(text), n)
    )


def reference_score(text, counts, order, held_out=()):
    held_out_counts = counted(held_out, order)
    total_words = max(
        counts[()] - sum(len(reference_tokenize(text)) for text in held_out), 1
    )

    def score(ngram):
        count = counts[ngram] - held_out_counts[ngram]
        if len(ngram) == 1:
            return (count or 0.4) / total_words
        return (
            count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
            if count
            else 0.4 * score(ngram[1:])
        )

    words = reference_tokenize(text)
    text_ngrams = (
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    )
    return sum(math.log10(score(ngram)) for ngram in text_ngrams)


def build_reference_model(texts, order):
    return counted(texts, order) + Counter(
        {(): sum(len(reference_tokenize(text)) for text in texts)}
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(spark, order):
    texts = [*EDGE_CASE_TEXTS, *(prose(n % 50, 30 + n) for n in range(70))]
    texts += [prose(99, 50_000), "a a " * 99]
    scores = index_by_id(
        score_leave_one_out(documents(spark, texts), order, block_bytes=60_000)
    )
    counts = build_reference_model(texts, order)
    for doc_id, text in enumerate(texts):
        assert scores[doc_id].n_words == len(reference_tokenize(text))
        assert scores[doc_id].log10_score == pytest.approx(
            reference_score(text, counts, order, [text])
        )
    assert tuple(scores[0]) == (0, 0, 0, 0.0, None)


def test_scores_with_model_trained_on_separate_corpus(spark):
    training_texts = [prose(n) for n in range(40)]
    texts = [prose(3), prose(77), "unheard of", None]
    model = count_ngrams(documents(spark, training_texts), block_bytes=4000)
    scores = index_by_id(
        score_documents(documents(spark, texts), model, block_bytes=300)
    )
    for doc_id, text in enumerate(texts):
        expected = reference_score(text, build_reference_model(training_texts, 3), 3)
        assert scores[doc_id].log10_score == pytest.approx(expected)
    assert scores[0].perplexity < scores[1].perplexity
    assert scores[2].n_unknown == 1


def test_score_matches_manual_calculation(spark):
    model = count_ngrams(documents(spark, ["a b c", "a b d"]))
    (row,) = score_documents(documents(spark, ["A b c, a"]), model).collect()
    assert 10**row.log10_score == pytest.approx(
        2 / 6 * 2 / 2 * 1 / 2 * (0.4 * 0.4 * 2 / 6)
    )


def test_duplicate_rows_are_counted_once(spark):
    scores = index_by_id(score_leave_one_out(make_invalid_id_df(spark, "a b")))
    assert {doc_id: 10**row.log10_score for doc_id, row in scores.items()} == {
        1: 0.5,
        2: 0.5,
    }


def test_handles_empty_corpus(spark):
    assert score_leave_one_out(documents(spark, [])).collect() == []
    (row,) = score_documents(
        documents(spark, ["a"]), count_ngrams(documents(spark, []))
    ).collect()
    assert row.perplexity == pytest.approx(2.5)


@pytest.mark.parametrize(
    ("pack", "unpack"), [(packed, unpacked), (packed_keys, unpacked_keys)]
)
@pytest.mark.parametrize(
    "segments",
    [
        [],
        [[], [0], [2**64 - 1, 1, 2**32]],
        [
            [2**63] * MIN_COMPRESSION_SIZE,
            [2**63],
            [],
            range(MIN_COMPRESSION_SIZE - 1),
            range(5000),
            [],
        ],
    ],
)
def test_packing_round_trips_with_reordered_rows(pack, unpack, segments):
    def flatten(segments):
        values = np.array(
            [value for segment in segments for value in segment], np.uint64
        )
        return values, offsets_of(list(map(len, segments)))

    rows = pack(*flatten(segments))
    actual = unpack(pa.chunked_array([rows[1:], rows[:1]]))
    expected = segments[1:] + segments[:1]
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in flatten(expected)
    ]


def test_single_key_row_packs_to_nine_bytes():
    rows = packed_keys(
        np.arange(1000, dtype=np.uint64) << np.uint64(50), np.arange(1001)
    )
    assert set(map(len, rows.to_pylist())) == {9}
