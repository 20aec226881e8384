"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import math
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable


def group_by(items: Iterable, key: Callable) -> dict[object, list]:
    """Group items by key, preserving input order within each group."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def low_median(values: Iterable[float]) -> float:
    """Return the lower median: the value at 1-based rank ceil(n/2)."""
    return statistics.median_low(values)


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def merge_overlapping_sets(sets: Iterable[Iterable]) -> set[frozenset]:
    """Merge sets that overlap, directly or transitively."""
    merged = set()
    for members in map(frozenset, sets):
        overlapping = {other for other in merged if other & members}
        merged = merged - overlapping | {members.union(*overlapping)}
    return merged


def trimmed_range(amounts: list[float]) -> tuple:
    """Apply iterative 3-sigma clipping to the log amounts.

    Return the inlier count, the number of passes that removed outliers, the geometric mean,
    and the lower and upper amount bounds.
    """
    values, passes = list(map(math.log, amounts)), 0
    while True:
        mean, margin = statistics.mean(values), 3 * statistics.pstdev(values)
        inliers = [value for value in values if abs(value - mean) <= margin]
        if len(inliers) == len(values):
            return (
                len(inliers),
                passes,
                *map(math.exp, (mean, mean - margin, mean + margin)),
            )
        values, passes = inliers, passes + 1
