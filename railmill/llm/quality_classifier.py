"""A weakly supervised quality classifier that needs no manual labels.

The label model combines overlapping heuristic labellers over the whole corpus. Its posteriors are
the soft targets for a logistic regression on hashed words, word shapes and word frequencies. The
classifier uses only the text, so it also scores documents where the labellers abstain or disagree.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmill.llm.arrays import (
    from_list_array,
    occurrence_counts,
    segment_ids,
    apply_text_udf,
    to_list_array,
    to_struct,
)
from railmill.llm.corpus import sample_training_data
from railmill.llm.fitting import minimise_rprop, sigmoid
from railmill.llm.quality_rules import Rules, fit_rule_model
from railmill.llm.words import TextBatch, TokenizedBatch, build_byte_class, salt_hashes
from railmill.sources.scratch import workspace

NUM_HASH_SLOTS = 2**18
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_BYTES = 16 * 2**20
L2_PENALTY = 1e-5
FIT_STEPS = 80

# Word shapes map every letter to "a" or "A" and every digit to "0".
_WORD_SHAPE_TABLE = np.select(
    [
        np.frombuffer(build_byte_class(pattern), bool)
        for pattern in (rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]")
    ],
    list(b"aA0"),
    np.arange(256),
).astype(np.uint64)


class QualityScorer(NamedTuple):
    """Model weights per hash slot, the bias, and the accuracies of the training labellers."""

    weights: np.ndarray
    bias: float
    labeller_accuracies: dict[str, float]


def train_quality_scorer(
    docs: DataFrame,
    labellers: Rules = None,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityScorer:
    """Weakly label all documents and fit on a sample capped by ``max_documents`` and ``max_bytes``.

    The positive and negative classes are weighted equally, regardless of class imbalance. Texts
    without words are excluded from training. If there is no training data, all weights are 0.
    """
    with workspace(docs.sparkSession):
        measures, label_model = fit_rule_model(docs, labellers)
        non_empty = measures.filter(F.col("n_words") > 0)
        targets = non_empty.select("doc_id", label_model.posterior().alias("target"))
        sample = sample_training_data(docs, targets, max_documents, max_bytes)
        sample = sample.select("doc_id", "target", _features_column().alias("features"))
        sample = (
            sample.select("doc_id", "target", "features.*").toArrow().sort_by("doc_id")
        )

    (slots, offsets), (values, _) = from_list_array(sample["slots"]), from_list_array(
        sample["values"]
    )
    doc_index, target, slots = (
        segment_ids(offsets),
        sample["target"].to_numpy(),
        slots.astype(np.int64),
    )
    hard_labels = (target >= 0.5).astype(int)
    sample_weights = 0.5 / np.bincount(hard_labels, minlength=2)[hard_labels]

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        logits = (
            np.bincount(doc_index, weights[slots] * values, len(target)) + weights[-1]
        )
        errors = sample_weights * (sigmoid(logits) - target)
        weight_gradient = (
            np.bincount(slots, errors[doc_index] * values, NUM_HASH_SLOTS)
            + L2_PENALTY * weights[:-1]
        )
        return np.append(weight_gradient, errors.sum())

    weights = minimise_rprop(compute_gradient, np.zeros(NUM_HASH_SLOTS + 1), FIT_STEPS)
    return QualityScorer(
        weights[:-1].astype(np.float32), float(weights[-1]), label_model.accuracies()
    )


def score_quality(docs: DataFrame, scorer: QualityScorer) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` label.

    ``predicted`` is 1 if the score is at least 0.5. A null, empty or blank text scores 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (scorer.weights, scorer.bias)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        (weights, bias), (slots, values, offsets) = (
            broadcast_model.value,
            extract_hashed_features(texts),
        )
        logits = bias + np.bincount(
            segment_ids(offsets), weights[slots] * values, len(texts)
        )
        return pa.array(sigmoid(logits) * (np.diff(offsets) > 0))

    scored = docs.select("doc_id", apply_text_udf(score_batch, "double").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def extract_hashed_features(
    batch: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as hash slots, values and per-text offsets.

    Each word contributes three features: the word itself, its shape and its frequency in the text.
    A slot's value is ``sqrt(slot count / word count)``.
    """
    texts = TextBatch(batch)
    words = TokenizedBatch(texts)
    data = np.frombuffer(texts.raw, np.uint8)
    length_bucket = np.log2(words.ends - words.starts).astype(np.uint64)
    shapes = (
        (length_bucket << 16)
        + (_WORD_SHAPE_TABLE[data[words.starts]] << 8)
        + _WORD_SHAPE_TABLE[data[words.ends - 1]]
    )
    term_counts = occurrence_counts(salt_hashes(words.hashes, words.text))
    frequency_bucket = np.where(
        term_counts > 2, 1 + np.log2(words.counts[words.text] / term_counts), 0
    ).astype(np.uint64)

    hashes = np.concatenate(
        [words.hashes, salt_hashes(shapes, [1]), salt_hashes(frequency_bucket, [2])]
    )
    flat_indices = np.tile(words.text, 3) * NUM_HASH_SLOTS + (
        hashes % np.uint64(NUM_HASH_SLOTS)
    ).view(np.int64)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    doc_index, slots = np.divmod(flat_indices, NUM_HASH_SLOTS)
    return (
        slots,
        np.sqrt(counts / words.counts[doc_index]),
        doc_index.searchsorted(np.arange(len(batch) + 1)),
    )


def _features_column() -> Column:
    def build_sparse_features(texts: pa.Array) -> pa.Array:
        slots, values, offsets = extract_hashed_features(texts)
        return to_struct(
            slots=to_list_array(slots.astype(np.int32), offsets),
            values=to_list_array(values.astype(np.float32), offsets),
        )

    return apply_text_udf(
        build_sparse_features, "slots array<int>, values array<float>"
    )
