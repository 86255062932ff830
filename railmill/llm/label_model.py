"""Weak supervision: estimate the accuracy of heuristic labellers without ground-truth labels.

A labeller votes good or bad, or abstains. The model assumes votes are conditionally independent
given the latent class, and uses expectation-maximisation to estimate each labeller's confusion
matrix (Dawid and Skene, 1979). Only the vote pattern matters, so Spark counts documents per pattern
and only those counts, at most 3 ** len(labellers) rows, are collected to the driver.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD, ABSTAIN, GOOD = 0, 1, 2
MAX_LABELLERS = 13

# Pseudo-counts by class (bad, good) and vote, encoding a prior that labellers tend to be correct.
# They prevent label switching and dominate when the corpus is too small or uniform to fit on.
_PRIOR_VOTES = np.array([[8.0, 6.0, 6.0], [0.1, 9.9, 10.0]])


def vote(bad: Column, good: Column | None = None) -> Column:
    """Build a labeller from its conditions. It abstains when both are false or null."""
    vote_expr = F.when(bad, BAD)
    return (vote_expr if good is None else vote_expr.when(good, GOOD)).otherwise(
        ABSTAIN
    )


class LabelModel(NamedTuple):
    """The prior probability of a good document and each labeller's confusion matrix.

    ``behaviour`` holds probabilities indexed by labeller, class and vote. ``votes_seen`` holds
    counts indexed by labeller and vote.
    """

    labellers: Mapping[str, Column]
    good_share: float
    behaviour: np.ndarray
    votes_seen: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeller that voted, excluding abstentions."""
        joint = (
            self.behaviour * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        expected = self.votes_seen[:, None] * joint / joint.sum(1, keepdims=True)
        correct = expected[:, 0, BAD] + expected[:, 1, GOOD]
        vote_counts = self.votes_seen[:, [BAD, GOOD]]
        stats = zip(
            self.labellers, correct.tolist(), vote_counts.sum(1).tolist(), strict=True
        )
        return {
            name: num_correct / num_votes
            for name, num_correct, num_votes in stats
            if num_votes
        }

    def evidence(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of being good and log-likelihood ratios by labeller and vote."""
        prior = np.log(self.good_share / (1 - self.good_share))
        return float(prior), np.log(self.behaviour[:, 1] / self.behaviour[:, 0])

    def posterior(self) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        prior, log_ratios = self.evidence()
        pairs = zip(self.labellers.values(), log_ratios.tolist(), strict=True)
        log_odds = sum((F.lit(ratios)[votes] for votes, ratios in pairs), F.lit(prior))
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    df: DataFrame, labellers: Mapping[str, Column], max_steps: int = 200
) -> LabelModel:
    """Fit the model to the votes on all rows. Empty input returns the prior."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
    votes_df = df.select(
        *(votes.cast("byte").alias(name) for name, votes in labellers.items())
    )
    pattern_counts = votes_df.groupBy(votes_df.columns).count().toArrow()
    *vote_arrays, counts = (column.to_numpy() for column in pattern_counts.columns)

    prior = _PRIOR_VOTES / _PRIOR_VOTES.sum(1, keepdims=True)
    vote_counts = np.array([np.bincount(votes, counts, 3) for votes in vote_arrays])
    model = LabelModel(
        labellers, 0.5, np.tile(prior, (len(labellers), 1, 1)), vote_counts
    )
    for _ in range(max_steps):
        log_odds, log_ratios = model.evidence()
        log_odds += sum(
            ratios[votes] for ratios, votes in zip(log_ratios, vote_arrays, strict=True)
        )
        good_counts = counts / (1 + np.exp(-log_odds))
        smoothed_counts = _PRIOR_VOTES + [
            [
                np.bincount(votes, weights, 3)
                for weights in (counts - good_counts, good_counts)
            ]
            for votes in vote_arrays
        ]
        vote_probs = smoothed_counts / smoothed_counts.sum(2, keepdims=True)
        prev_probs = model.behaviour
        good_share = float(smoothed_counts[0, 1].sum() / smoothed_counts[0].sum())
        model = LabelModel(labellers, good_share, vote_probs, vote_counts)
        if np.allclose(vote_probs, prev_probs, rtol=1e-9, atol=0):
            break
    return model
