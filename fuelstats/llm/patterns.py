"""Plan sequence packing from a length histogram by non-negative least squares (Krell et al. 2021).

A pattern is a tuple of lengths that fit into one sequence, and a plan maps each pattern to its
repeat count. The cost depends only on the sequence length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import product

import numpy as np

Pattern = tuple[int, ...]

# Limits for the fit: the number of bins that lengths are rounded to, and the pieces per pattern.
_LENGTH_CLASSES = 256
_PATTERN_PIECES = 3


def plan_packing(histogram: np.ndarray) -> Counter[Pattern]:
    """Return pattern counts that pack exactly ``histogram[n]`` pieces of each length ``n``.

    The last index of the histogram is the sequence capacity.
    """
    remaining = histogram.astype(np.int64)
    capacity = len(remaining) - 1
    num_bins = min(capacity, _LENGTH_CLASSES)
    length_bins = np.rint(np.arange(capacity + 1) * num_bins / capacity).astype(int)
    patterns = np.array(list(_integer_partitions(num_bins, _PATTERN_PIECES, num_bins)))
    repeats = np.rint(
        fit_repeats(patterns, np.bincount(length_bins, remaining))
    ).astype(np.int64)

    plan = Counter()
    for index in np.flatnonzero(repeats):
        candidate_lengths = [
            np.flatnonzero(length_bins == bin_id).tolist()
            for bin_id in patterns[index]
            if bin_id
        ]
        plan += _choose_lengths(candidate_lengths, int(repeats[index]), remaining)
    return plan + pack_best_fit(remaining)


def fit_repeats(patterns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern repeat counts that best approximate the ``target`` histogram.

    Each row of ``patterns`` lists length bins, padded with bin 0, which is excluded from the fit.
    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are bins,
    which keeps the rounding error small.
    """
    target = np.concatenate([[0.0], target[1:]])
    tolerance = 1e-9 * max(target.max(), 1)
    active = np.zeros(0, int)
    repeats = np.zeros(0)
    design = np.zeros((0, len(target)))
    while (gain := (target - repeats @ design)[patterns].sum(axis=1)).max() > tolerance:
        bin_counts = np.bincount(patterns[gain.argmax()], minlength=len(target))
        bin_counts[0] = 0
        active = np.append(active, gain.argmax())
        repeats = np.append(repeats, 0)
        design = np.vstack([design, bin_counts])
        while (
            unconstrained := np.linalg.solve(design @ design.T, design @ target)
        ).min() <= 0:
            ratios = repeats / np.where(repeats > 0, repeats + np.abs(unconstrained), 1)
            steps = np.where(unconstrained <= 0, ratios, np.inf)
            repeats += steps.min() * (unconstrained - repeats)
            keep_mask = steps > steps.min()
            active = active[keep_mask]
            repeats = repeats[keep_mask]
            design = design[keep_mask]
        repeats = unconstrained
        if gain.argmax() not in active:
            break
    fitted = np.zeros(len(patterns))
    fitted[active] = repeats
    return fitted


def pack_best_fit(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack using best-fit decreasing, filling all sequences with the same pattern in one step."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    by_free_space[capacity].append(((), int(histogram.sum())))
    free_spaces = [capacity]

    def add_pattern(pattern: Pattern, count: int, free_space: int) -> None:
        if count:
            by_free_space[free_space].append((pattern, count))
            insort(free_spaces, free_space)

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            pattern, count = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            add_pattern(pattern, count - num_filled, free_space)
            add_pattern(
                pattern + (length,) * per_sequence,
                num_filled,
                free_space - length * per_sequence,
            )
            remaining -= num_filled * per_sequence
    plan = Counter()
    for pattern, count in (
        entry for entries in by_free_space.values() for entry in entries if entry[0]
    ):
        plan[pattern] += count
    return plan


def _integer_partitions(total: int, num_parts: int, max_part: int) -> Iterator[Pattern]:
    """Yield partitions of ``total`` into ``num_parts`` non-increasing values in [0, max_part]."""
    if num_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_part), -(-total // num_parts) - 1, -1):
        for rest in _integer_partitions(total - first, num_parts - 1, first):
            yield first, *rest


def _choose_lengths(
    candidate_lengths: list[list[int]], repeats: int, remaining: np.ndarray
) -> Counter[Pattern]:
    """Select up to ``repeats`` combinations of lengths that fill a sequence exactly.

    Each combination takes one length from each list in ``candidate_lengths``, preferring the most
    frequent lengths. Selected pieces are subtracted from ``remaining`` in place.
    """
    capacity = len(remaining) - 1
    exact_fits = np.array(
        [lengths for lengths in product(*candidate_lengths) if sum(lengths) == capacity]
    )
    plan = Counter()
    if not len(exact_fits):
        return plan
    multiplicities = (exact_fits[:, :, None] == exact_fits[:, None, :]).sum(axis=2)
    while (
        repeats
        and (max_repeats := (remaining[exact_fits] // multiplicities).min(axis=1)).any()
    ):
        lengths = exact_fits[max_repeats.argmax()]
        count = min(repeats, -(-int(max_repeats.max()) // 2))
        np.subtract.at(remaining, lengths, count)
        plan[tuple(lengths.tolist())] += count
        repeats -= count
    return plan
