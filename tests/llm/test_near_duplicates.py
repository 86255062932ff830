import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from railmill.llm.minmax_hashing import (
    required_band_count,
    compute_min_max_hashes,
    shingle_sets,
)
from railmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    ascii_lower,
    prose,
    split_on_whitespace,
    make_invalid_id_df,
    ngrams,
)


def shingles(text, size):
    words = split_on_whitespace(ascii_lower(text))
    return set(ngrams(words, min(size, len(words)))) if words else set()


def all_pairs_components(doc_shingles, threshold):
    component_ids, min_jaccard = list(range(len(doc_shingles))), Fraction(
        str(threshold)
    )
    for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2):
        if not left.isdisjoint(right) and len(left & right) >= min_jaccard * len(
            left | right
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return component_ids


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{rng.randrange(40)}"], [words[pos], "too"]]
        )
    return " ".join(words)


@pytest.mark.parametrize("size, threshold", [(3, 0.85), (5, 0.8)])
def test_groups_match_all_pairs_reference(spark, size, threshold):
    rng, texts = random.Random(size), [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    # Edits accumulate across copies, so many similar pairs do not involve their bucket's leader.
    for seed, n_copies in enumerate([200, 40, 5, 1]):
        variants = [prose(seed, 100)]
        for _ in range(n_copies):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randrange(4))
            )
        texts += variants[1:]
    texts += [f"{prose(9, 80)} {prose(100 + n, 2 + n % 25)}" for n in range(100)]
    texts += [prose(10, 60_000), apply_random_edits(prose(10, 60_000), rng, 50)]
    rng.shuffle(texts)

    docs = documents(spark, texts)
    rows_by_id = index_by_id(
        near_duplicate_groups(docs, size, threshold, tile_shingles=6000)
    )
    doc_shingles = [shingles(text, size) for text in texts]
    expected = all_pairs_components(doc_shingles, threshold)
    assert 50 < len(set(expected)) < len(texts) - 50
    assert [tuple(rows_by_id[n]) for n in range(len(texts))] == [
        (n, len(doc_shingles[n]), component_id, n == component_id)
        for n, component_id in enumerate(expected)
    ]


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(60)]
    word_lists = [words[:16], words[:20], words[:25], words[30:45], words[30:49]]
    docs = documents(spark, list(map(" ".join, word_lists)), [7, -3, 2**40, 1, 2])
    rows_by_id = index_by_id(
        near_duplicate_groups(docs, shingle_words=1, threshold=0.8)
    )
    components = {doc_id: row.component_id for doc_id, row in rows_by_id.items()}
    assert components == {7: -3, -3: -3, 2**40: -3, 1: 1, 2: 2}


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs = make_invalid_id_df(spark, prose(1))
    assert drop_near_duplicates(docs).collect() == docs.filter("doc_id = 1").take(1)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_min_max_hash_jaccard_estimate_is_unbiased_with_reduced_variance():
    texts = [
        " ".join(f"{pair}-{letter}" for letter in letters)
        for pair in range(2000)
        for letters in ("ab", "abcd")
    ]
    signatures = compute_min_max_hashes(
        *shingle_sets(pa.array(texts), 1), permutations=32
    )
    agreement = signatures[::2] == signatures[1::2]
    assert agreement.mean(axis=(0, 1)) == pytest.approx([0.5, 0.5], abs=0.01)
    assert agreement.mean(axis=(1, 2)).var() < 0.8 * (0.25 / 64)


def test_lower_threshold_or_false_negative_rate_requires_more_bands():
    strict = Fraction(85, 100)
    loose = Fraction(80, 100)
    assert (
        required_band_count(strict, 1e-3)
        < required_band_count(strict, 1e-6)
        < required_band_count(loose, 1e-6)
    )
