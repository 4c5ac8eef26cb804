"""Plan sequence packing from a length histogram: which lengths to combine, and how often.

Uses non-negative least-squares histogram packing (Krell et al., 2021). Its cost depends on the
number of distinct lengths, not on the number of sequences.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# The sequence lengths packed into one context window, in descending order.
Pattern = tuple[int, ...]

_TOLERANCE = 1e-10


def plan_patterns(histogram: np.ndarray, depth: int) -> Counter[Pattern]:
    """Return a repeat count for each pattern so that every sequence is packed exactly once.

    ``histogram[n]`` is the number of sequences of length ``n``; the last index is the window size.
    Exact-fit patterns of up to ``depth`` sequences get their counts from the least-squares fit.
    Sequences remaining after rounding are packed greedily, with no depth limit.
    """
    capacity = len(histogram) - 1
    patterns = list(generate_exact_fit_patterns(capacity, depth, capacity))
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=len(histogram)) for pattern in patterns]
    )
    repeats = non_negative_least_squares(
        packing_matrix.T.astype(float), histogram.astype(float)
    )
    remaining, plan = histogram.copy(), Counter()

    def add_pattern(pattern: Pattern, max_repeats: int) -> None:
        lengths, counts = np.unique(pattern, return_counts=True)
        n_repeats = int(min(max_repeats, (remaining[lengths] // counts).min()))
        remaining[lengths] -= n_repeats * counts
        plan[pattern] += n_repeats

    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        add_pattern(patterns[index], round(repeats[index]))
    while remaining.any():
        add_pattern(_greedy_pattern(remaining), remaining.max())
    return +plan


def generate_exact_fit_patterns(
    capacity: int, depth: int, max_length: int
) -> Iterator[Pattern]:
    """Yield all patterns of up to ``depth`` lengths <= ``max_length`` that sum to ``capacity``."""
    if capacity == 0:
        yield ()
    elif depth:
        for first in range(min(capacity, max_length), (capacity - 1) // depth, -1):
            yield from (
                (first, *rest)
                for rest in generate_exact_fit_patterns(
                    capacity - first, depth - 1, first
                )
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``||matrix @ x - target||`` (Lawson and Hanson, 1974).

    An active-set solution uses no more columns than there are rows, so rounding error stays small.
    """
    solution = np.zeros(matrix.shape[1])
    support = np.zeros(0, int)
    tolerance = _TOLERANCE * np.abs(target).max(initial=1)
    for _ in range(3 * len(solution)):
        neg_gradient = (target - matrix[:, support] @ solution[support]) @ matrix
        neg_gradient[support] = 0
        best_index = neg_gradient.argmax()
        if neg_gradient[best_index] <= 100 * tolerance:
            break
        support = np.append(support, best_index)
        while True:
            columns = matrix[:, support]
            current = solution[support]
            fitted = np.linalg.solve(columns.T @ columns, target @ columns)
            is_negative = fitted < 0
            step_size = (current[is_negative] / (current - fitted)[is_negative]).min(
                initial=1
            )
            updated = current + step_size * (fitted - current)
            solution[support] = np.where(updated > tolerance, updated, 0)
            support = support[updated > tolerance]
            if not is_negative.any():
                break
        if best_index not in support:
            break
    return solution


def _greedy_pattern(histogram: np.ndarray) -> Pattern:
    """Fill one window by repeatedly taking the longest sequence that still fits."""
    capacity, pattern = len(histogram) - 1, []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        count = min(int(histogram[length]), capacity // length)
        pattern += [length] * count
        capacity -= length * count
    return tuple(pattern)
