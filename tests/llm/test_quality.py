import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railmill.llm.corpus import sample_training_data
from railmill.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from railmill.llm.quality_classifier import score_quality, train_quality_scorer
from railmill.llm.quality_rules import default_rules, drop_low_quality, judge_quality
from railmill.llm.text_measures import measure
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    junk,
    prose,
    split_on_whitespace,
    make_invalid_id_df,
    ngrams,
)
from tests.support import executed_plan

CLEAN = [prose(n, 40 + n) for n in range(300)]
JUNK = [junk(n) for n in range(300, 360)]
TEXT_FRAGMENTS = ["a ", "a a a ", "A", "\n", "\r", "é#", "🚂\n"]


def reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(ngrams(words, 8))
    repeat_starts = [
        start for start, ngram in enumerate(ngrams(words, 8)) if ngram_counts[ngram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(8)}
        ),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


def assert_metrics_match_reference(texts):
    for text, actual in zip(
        texts, measure(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert reference_metrics(text).items() <= actual.items()


def test_metrics_match_reference_on_edge_case_long_and_junk_texts():
    assert_metrics_match_reference(
        [*EDGE_CASE_TEXTS, *JUNK[:4], f"{CLEAN[9]}\n" * 3, prose(1, 60_000)]
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)), min_size=1))
def test_metrics_match_reference_on_generated_texts(fragment_lists):
    assert_metrics_match_reference(
        ["".join(fragments * 3) for fragments in fragment_lists]
    )


def test_label_model_estimates_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = [0.95, 0.9, 0.7, 0.6, 0.55]
    is_good = rng.random(20_000) < 0.7
    votes = {}
    for rule_index, accuracy in enumerate(accuracies):
        rule_votes = np.where(
            is_good == (rng.random(len(is_good)) < accuracy), GOOD, BAD
        )
        votes[f"rule{rule_index}"] = np.where(
            rng.random(len(is_good)) < 0.3, ABSTAIN, rule_votes
        )
    votes_df = spark.createDataFrame(pa.table({**votes, "good": is_good})).coalesce(2)
    model = fit_label_model(votes_df, {name: F.col(name) for name in votes})

    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    n_correct = votes_df.filter((model.posterior() >= 0.5) == F.col("good")).count()
    assert n_correct > ((sum(votes.values()) >= len(votes)) == is_good).sum() + 500


def test_rejects_junk_but_tolerates_single_failed_rule(spark):
    unpunctuated_texts = [
        text.replace(".\n", "\n").rstrip(".") for text in CLEAN[100:130]
    ]
    too_short_text = prose(1, 19)
    min_length_text = prose(1, 20)
    texts = [
        *CLEAN,
        *unpunctuated_texts,
        min_length_text,
        *JUNK,
        too_short_text,
        *EDGE_CASE_TEXTS,
    ]
    verdicts_df = judge_quality(documents(spark, texts))
    rows_by_id = index_by_id(
        verdicts_df.withColumn("open_lines", default_rules()["open_lines"])
    )
    assert [n for n in range(len(texts)) if rows_by_id[n].kept] == list(range(331))
    assert all(rows_by_id[n].open_lines == BAD for n in range(300, 330))
    assert all(rows_by_id[n].base_failed for n in range(391, len(texts)))


def test_filter_preserves_complete_rows_with_null_or_duplicate_ids(spark):
    docs = make_invalid_id_df(spark, CLEAN[50])
    filtered_df = drop_low_quality(docs)
    assert Counter(filtered_df.collect()) == Counter(
        docs.dropna(subset="text").collect()
    )
    assert executed_plan(filtered_df).count("in_slices(") == 1


def test_scorer_classifies_unseen_junk_and_prose(spark):
    scorer = train_quality_scorer(
        documents(spark, [*CLEAN, *JUNK, *EDGE_CASE_TEXTS]), max_documents=200
    )
    texts = [
        *map(prose, range(500, 540)),
        prose(1, 60_000),
        *map(junk, range(600, 640)),
        None,
        " ",
    ]
    rows_by_id = index_by_id(score_quality(documents(spark, texts), scorer))
    assert [rows_by_id[n].predicted for n in range(len(texts))] == [1] * 41 + [0] * 42
    assert rows_by_id[len(texts) - 1].score == 0
    assert scorer.labeller_accuracies["symbols"] > 0.9
    assert (
        score_quality(make_invalid_id_df(spark, CLEAN[9]), scorer)
        .filter("predicted = 1")
        .count()
        == 5
    )


def test_training_sample_respects_size_limits_and_sets_class_weights(spark):
    docs = documents(spark, ["x" * 100] * 90 + ["y"] * 30 + ["z" * 9000])
    targets_df = docs.select(
        "doc_id", (F.col("doc_id") >= 90).cast("double").alias("target")
    )
    sample_df = sample_training_data(
        docs, targets_df.union(targets_df), max_documents=40, max_bytes=2000
    )
    assert Counter((row.target, row.weight) for row in sample_df.collect()) == {
        (0, 90 / 10): 10,
        (1, 31 / 20): 20,
    }


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    scorer = train_quality_scorer(docs)
    assert judge_quality(docs).collect() == score_quality(docs, scorer).collect() == []
    assert not scorer.weights.any()
