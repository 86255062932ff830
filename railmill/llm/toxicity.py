"""Train a sentence-level toxicity classifier from document labels (multiple-instance learning).

A document is a bag of sentences, and is toxic if any of them is. Each sentence gets a logistic
score, and the scores are combined with noisy-OR::

    P(toxic) = 1 - (1 - leak) * product over sentences of (1 - score)

The sentence scorer is trained by maximising the likelihood of the document labels, and can then
locate toxic sentences. Its features are words, their 3- to 8-byte prefixes, and their stems (the
word without a 1- to 4-byte suffix). Stems distinguish an inflected insult from a long word that
only shares its prefix. Weights are sparse and non-negative, so harmless words cannot outweigh an
insult.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmill.llm.arrays import (
    from_list_array,
    offsets_of,
    segment_ids,
    apply_text_udf,
    run_offsets,
    to_list_array,
    to_struct,
)
from railmill.llm.corpus import sample_training_data
from railmill.llm.fitting import minimise_rprop, sigmoid
from railmill.llm.words import (
    ALPHANUMERIC,
    HashSet,
    TextBatch,
    TokenizedBatch,
    build_byte_class,
    prefix_hashes,
    stem_hashes,
)
from railmill.sources.scratch import materialise, workspace

PREFIX_BYTES = range(3, 9)
SUFFIX_BYTES = range(1, 5)
MIN_STEM_BYTES = 4
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_BYTES = 24 * 2**20
MAX_FEATURES = 20_000
# Minimum ratio of a candidate feature's frequency in toxic documents to that in non-toxic ones.
MIN_LIFT = 3
L1_PENALTY = 0.3
# Spreads weight across features that are correlated in a small sample, instead of selecting one.
L2_PENALTY = 0.05
FIT_STEPS = 150

_SENTENCE_END = build_byte_class(rb"[.!?\n]")
_MIN_LOG_ODDS = -16.0
# Weak non-toxic prior on the bias and leak log odds; only matters when the data is uninformative.
_PRESUMED_HARMLESS = 1e-3


class ToxicityModel(NamedTuple):
    """Sorted feature hashes and their weights, plus the sentence bias and the leak as log odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit the model on a labelled sample, capped by ``max_documents`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and conflicting
    labels are averaged. With no toxic examples, the model always predicts non-toxic.
    """
    spark = docs.sparkSession
    targets = labels.select("doc_id", F.col("toxic").cast("double").alias("target"))
    with workspace(spark):
        sample = sample_training_data(docs, targets, max_documents, max_bytes)
        sample = materialise(sample.repartition(spark.sparkContext.defaultParallelism))
        candidates = HashSet(_select_candidate_features(sample))

        def encode_bags(texts: pa.Array) -> pa.Array:
            sentences = _Sentences(texts)
            sentence_idx, feature_idx = sentences.having(candidates)
            offsets = sentence_idx.searchsorted(sentences.offsets)
            local_idx = sentence_idx - sentences.offsets[segment_ids(offsets)]
            return to_struct(
                n_sentences=np.diff(sentences.offsets),
                sentences=to_list_array(local_idx.astype(np.int32), offsets),
                features=to_list_array(feature_idx.astype(np.int32), offsets),
            )

        bag = apply_text_udf(
            encode_bags, "n_sentences bigint, sentences array<int>, features array<int>"
        )
        bags = (
            sample.withColumn("bag", bag)
            .select("doc_id", "target", "weight", "bag.*")
            .toArrow()
        )
    return _fit_model(bags.sort_by("doc_id"), candidates.hashes)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``offending`` sentences.

    ``predicted`` is 1 when the score is at least 0.5. Sentences end at ``.``, ``!``, ``?`` and line
    breaks. Those scoring at least ``min_sentence_score`` are listed with their ``score``, ``start``
    and exclusive ``end`` in code points. Null or empty text has no sentences, so its score is the
    leak probability.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.having(model_features)
        text_idx = segment_ids(sentences.offsets)
        margins = model.bias + np.bincount(
            sentence_idx, model.weights[feature_idx], len(text_idx)
        )
        offending_idx = np.flatnonzero(sigmoid(margins) >= min_sentence_score)
        start, end = sentences.spans(offending_idx)
        offending = to_struct(
            start=start, end=end, score=sigmoid(margins[offending_idx])
        )
        return to_struct(
            score=-np.expm1(
                -_compute_hazards(margins, text_idx, len(texts), model.leak)
            ),
            offending=to_list_array(
                offending, offending_idx.searchsorted(sentences.offsets)
            ),
        )

    model_features = HashSet(model.features)
    schema = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    scored = docs.select("doc_id", apply_text_udf(score_batch, schema).alias("scored"))
    predicted = (F.col("scored.score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", "scored.score", predicted, "scored.offending")


class _Sentences:
    """A batch's sentences with at least one word; those of text ``n`` start at ``offsets[n]``."""

    def __init__(self, batch: pa.Array):
        self.texts = TextBatch(batch, lower=True)
        self.words = TokenizedBatch(self.texts, ALPHANUMERIC)
        sentence_ends = np.flatnonzero(self.texts.mask(_SENTENCE_END))
        self.first_word = run_offsets(sentence_ends.searchsorted(self.words.starts))
        self.offsets = self.first_word.searchsorted(self.words.offsets)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each feature."""
        words, raw = self.words, self.texts.raw
        feature_groups = [(np.arange(len(words.hashes)), words.hashes)]
        feature_groups += prefix_hashes(raw, words.starts, words.ends, PREFIX_BYTES)
        feature_groups += stem_hashes(
            raw, words.starts, words.ends, SUFFIX_BYTES, MIN_STEM_BYTES
        )
        word_idx, hashes = zip(*feature_groups, strict=True)
        return np.concatenate(word_idx), np.concatenate(hashes)

    def having(self, feature_set: HashSet) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (sentence index, feature index) pairs for ``feature_set``."""
        word_idx, hashes = self.features()
        match_idx, feature_idx = feature_set.find(hashes)
        pairs = np.sort(
            segment_ids(self.first_word)[word_idx[match_idx]] << 32 | feature_idx
        )
        return np.divmod(pairs[run_offsets(pairs)[:-1]], 2**32)

    def spans(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = self.first_word[sentence_idx]
        last = self.first_word[sentence_idx + 1] - 1
        text_idx = self.words.text[first]
        to_code_points = self.texts.code_points
        return to_code_points(self.words.starts[first], text_idx), to_code_points(
            self.words.ends[last], text_idx
        )


def _select_candidate_features(sample: DataFrame) -> np.ndarray:
    """Return the sorted hashes of the features most strongly associated with toxic documents."""

    def extract_distinct_features(texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        word_idx, hashes = sentences.features()
        pairs = pa.table(
            {"text": sentences.words.text[word_idx], "hash": hashes.view(np.int64)}
        )
        pairs = (
            pairs.group_by(pairs.column_names, use_threads=False)
            .aggregate([])
            .sort_by("text")
        )
        offsets = pairs["text"].to_numpy().searchsorted(np.arange(len(texts) + 1))
        return to_list_array(pairs["hash"].to_numpy(), offsets)

    class_counts = [
        F.sum("target").alias("toxic"),
        F.sum(1 - F.col("target")).alias("clean"),
    ]
    total_toxic, total_clean = (
        count or 0 for count in sample.agg(*class_counts).first()
    )
    features = sample.select(
        "target",
        apply_text_udf(extract_distinct_features, "array<bigint>").alias("all"),
    )
    observed = F.col("toxic")
    expected = (F.col("clean") + 0.5) * (total_toxic + 1) / (total_clean + 1)
    top_features = (
        features.select("target", F.explode("all").alias("feature"))
        .groupBy("feature")
        .agg(*class_counts)
        .filter((observed >= 2) & (observed >= MIN_LIFT * expected))
        .orderBy((observed * F.log(observed / expected)).desc(), "feature")
        .limit(MAX_FEATURES)
    )
    return np.sort(
        top_features.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )


def _compute_hazards(
    margins: np.ndarray, bag_idx: np.ndarray, n_bags: int, leak: float
) -> np.ndarray:
    """Return the negative log probability that each document is non-toxic."""
    return np.bincount(bag_idx, np.logaddexp(0, margins), n_bags) + np.logaddexp(
        0, leak
    )


def _fit_model(bags: pa.Table, features: np.ndarray) -> ToxicityModel:
    target, sample_weight = bags["target"].to_numpy(), bags["weight"].to_numpy()
    sample_weight = sample_weight / sample_weight.min(initial=np.inf)
    bag_offsets = offsets_of(bags["n_sentences"].to_numpy())
    (local_idx, offsets), (feature_idx, _) = from_list_array(
        bags["sentences"]
    ), from_list_array(bags["features"])
    sentence_idx = bag_offsets[segment_ids(offsets)] + local_idx
    bag_idx = segment_ids(bag_offsets)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        (bias, leak), weights = parameters[:2], parameters[2:]
        margins = bias + np.bincount(sentence_idx, weights[feature_idx], len(bag_idx))
        hazards = np.minimum(_compute_hazards(margins, bag_idx, len(target), leak), 50)
        hazard_grad = sample_weight * (1 - target - target / np.expm1(hazards))
        margin_grad = hazard_grad[bag_idx] * sigmoid(margins)
        penalty_grad = L1_PENALTY + L2_PENALTY * weights
        weight_grad = (
            np.bincount(feature_idx, margin_grad[sentence_idx], len(features))
            + penalty_grad
        )
        log_odds_grad = np.array([margin_grad.sum(), hazard_grad.sum() * sigmoid(leak)])
        return np.concatenate([log_odds_grad + _PRESUMED_HARMLESS, weight_grad])

    lower_bounds = np.concatenate([[_MIN_LOG_ODDS] * 2, np.zeros(len(features))])
    parameters = minimise_rprop(
        compute_gradient, lower_bounds / 3, FIT_STEPS, lower_bounds
    )
    is_active = parameters[2:] > 0
    return ToxicityModel(
        features[is_active], parameters[2:][is_active], *parameters[:2].tolist()
    )
