"""Plan how to pack pieces into sequences using only the histogram of piece lengths.

Uses non-negative least squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). The cost depends only on the sequence length.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

FIT_STEPS = 60
MAX_FITS = 6

# Maps each pattern (a tuple of piece lengths) to the number of sequences that use it.
Plan = Counter[tuple[int, ...]]


def plan_packing(histogram: np.ndarray) -> Plan:
    """Return a plan that uses each piece once. ``histogram`` counts lengths 0 to the capacity.

    Fits and rounds the repeat counts of the patterns that fill a sequence exactly. Pieces left
    over after rounding are refitted as long as that reduces the number of sequences, and the
    remainder is packed with best-fit decreasing.
    """
    remaining = histogram.copy()
    fitted_plan = Plan()
    best_plan = None
    for _ in range(MAX_FITS):
        patterns = enumerate_full_patterns(remaining)
        fitted_plan += _allocate_patterns(
            patterns, _round_with_carry(fit_repeats(patterns, remaining)), remaining
        )
        plan = fitted_plan + best_fit_decreasing(remaining)
        if best_plan is not None and plan.total() >= best_plan.total():
            break
        best_plan = plan
    return best_plan


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all exact-fit patterns of up to three observed lengths, as zero-padded columns."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    patterns = [np.zeros((3, 0), np.intp)]
    for longest in np.flatnonzero(is_present)[::-1]:
        free_space = capacity - longest
        middle = np.arange((free_space + 1) // 2, min(longest, free_space) + 1)
        middle = middle[is_present[middle] & is_present[free_space - middle]]
        patterns.append(
            np.stack([np.full_like(middle, longest), middle, free_space - middle])
        )
    return np.concatenate(patterns, axis=1)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Residuals are weighted by token count, since short leftover pieces are easy to place. The Lee
    and Seung multiplicative update keeps the counts positive and never increases the error.
    """
    weights = np.arange(len(histogram), dtype=float) ** 2
    target = (weights * histogram)[patterns].sum(axis=0)
    repeats = np.where(patterns > 0, histogram[patterns], histogram.sum()).prod(
        axis=0, dtype=float
    )
    for _ in range(steps):
        fitted_counts = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )
        repeats *= target / (weights * fitted_counts)[patterns].sum(axis=0)
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> Plan:
    """Pack pieces, longest first, into the tightest fit. Identical sequences are updated in bulk."""
    capacity, bins = len(histogram) - 1, []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, pattern, count = (
                bins.pop(index) if index < len(bins) else (capacity, (), remaining)
            )
            per_bin = min(free_space // length, remaining)
            bins_used = min(count, remaining // per_bin)
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    pattern + (length,) * per_bin,
                    bins_used,
                ),
            )
            if pattern and bins_used < count:
                insort(bins, (free_space, pattern, count - bins_used))
            remaining -= bins_used * per_bin
    plan = Plan()
    for _, pattern, count in bins:
        plan[pattern] += count
    return plan


def _round_with_carry(repeats: np.ndarray) -> np.ndarray:
    """Round to integers, carrying each error to the next pattern so errors don't accumulate."""
    return np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)


def _allocate_patterns(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> Plan:
    """Allocate patterns, capping repeats by the available pieces. Updates ``remaining`` in place."""
    plan, selected = Plan(), np.flatnonzero(repeats)
    for lengths, count in zip(
        patterns[:, selected].T.tolist(), repeats[selected].tolist()
    ):
        pattern = tuple(length for length in lengths if length)
        if count := min(
            count, *(int(remaining[n]) // pattern.count(n) for n in pattern)
        ):
            plan[pattern] = count
            for length in pattern:
                remaining[length] -= count
    return plan
