"""Build a sequence packing plan from a histogram of chunk lengths.

Uses non-negative least squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). The cost depends on the capacity, not on the number of chunks.
"""

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

# Total budget of pattern updates for the fit, so fewer patterns allow more iterations.
FIT_UPDATES = 35_000_000
MAX_FIT_STEPS = 5000


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per length pattern, giving every chunk exactly one slot.

    ``histogram[n]`` is the number of chunks of length ``n``, and its last index is the capacity.
    """
    patterns = enumerate_full_patterns(histogram)
    plan, residual = _round_pattern_counts(
        patterns, fit_pattern_counts(patterns, histogram), histogram
    )
    return plan + best_fit_decreasing(residual)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all zero-padded patterns of up to three observed lengths that sum to the capacity."""
    capacity = len(histogram) - 1
    is_usable = np.append(True, histogram[1:] > 0)
    shortest, middle = np.triu_indices(capacity // 3 + 1, m=capacity // 2 + 1)
    patterns = np.stack([capacity - middle - shortest, middle, shortest], axis=1)
    patterns = patterns[patterns[:, 0] >= patterns[:, 1]]
    return patterns[is_usable[patterns].all(axis=1)]


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern counts to the histogram by weighted non-negative least squares.

    Each length's error is weighted by its inverse count, so frequent lengths do not dominate.
    Multiplicative updates keep the pattern counts non-negative and never increase the error.
    """
    slot_lengths = np.ascontiguousarray(patterns.T)
    weights = np.append(0, 1 / np.maximum(histogram[1:], 1))
    target = (weights * histogram)[slot_lengths].sum(axis=0)
    # Larger initial counts for patterns with fewer chunks lead to a sparser solution.
    pattern_counts = float(len(histogram)) ** (2 * (slot_lengths == 0).sum(axis=0))
    for _ in range(min(FIT_UPDATES // (len(patterns) + 1) + 20, MAX_FIT_STEPS)):
        fitted_histogram = sum(
            np.bincount(lengths, pattern_counts, len(histogram))
            for lengths in slot_lengths
        )
        pattern_counts = np.maximum(
            pattern_counts
            * target
            / (weights * fitted_histogram)[slot_lengths].sum(axis=0),
            1e-30,
        )
    return pattern_counts


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Run best-fit-decreasing bin packing, updating sequences with the same pattern in bulk."""
    capacity = len(histogram) - 1
    by_free_space = [Counter() for _ in range(capacity + 1)]
    by_free_space[capacity][()] = int(histogram.sum())
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            pattern, num_sequences = by_free_space[free_space].popitem()
            chunks_per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // chunks_per_sequence)
            by_free_space[free_space - chunks_per_sequence * length][
                pattern + (length,) * chunks_per_sequence
            ] += num_filled
            if num_filled < num_sequences:
                by_free_space[free_space][pattern] = num_sequences - num_filled
            remaining -= num_filled * chunks_per_sequence
    return Counter(
        {
            pattern: n
            for group in by_free_space
            for pattern, n in group.items()
            if pattern
        }
    )


def _round_pattern_counts(
    patterns: np.ndarray, pattern_counts: np.ndarray, histogram: np.ndarray
) -> tuple[Counter[Pattern], np.ndarray]:
    """Round counts, largest first, capped by the available chunks; return the plan and residual."""
    plan, residual = Counter(), histogram.copy()
    for index in np.argsort(-pattern_counts, kind="stable")[
        : np.count_nonzero(pattern_counts > 0.5)
    ]:
        pattern = tuple(length for length in patterns[index].tolist() if length)
        available = min(
            int(residual[length]) // pattern.count(length) for length in pattern
        )
        plan[pattern] = min(round(pattern_counts[index]), available)
        np.subtract.at(residual, list(pattern), plan[pattern])
    return plan, residual
