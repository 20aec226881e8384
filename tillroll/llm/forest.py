"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from dataclasses import dataclass

import numpy as np

_ROWS_PER_BATCH = 256


def _average_depth(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / count for count in range(2, n_rows + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per row of each array; node n has children 2n and 2n + 1."""

    feature: np.ndarray
    split: np.ndarray
    # Path length at each leaf, normalized by the average path length.
    path: np.ndarray

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: about 0.5 or less for inliers, and up to 1 for outliers."""
        trees, mean_paths = np.arange(len(self.path)), []
        for batch in np.split(
            points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH)
        ):
            rows = np.arange(len(batch))[:, None]
            node = np.ones((len(batch), len(trees)), np.intp)
            for _ in range(self.split.shape[1].bit_length() - 1):
                node = 2 * node + (
                    batch[rows, self.feature[trees, node]] > self.split[trees, node]
                )
            mean_paths.append(self.path[trees, node].mean(axis=1))
        return 2 ** -np.concatenate(mean_paths)


def grow_forest(
    points: np.ndarray, trees: int, tree_rows: int, seed: int
) -> IsolationForest:
    """Fit each tree on its own subsample of ``tree_rows`` points.

    Split features are chosen with probability proportional to their range (Guha et al., 2016), so
    a near-constant feature rarely isolates a row. Features must therefore be on the same scale.
    With fewer than two points, every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    tree_rows = min(tree_rows, len(points))
    height = max(tree_rows - 1, 0).bit_length()
    feature = np.zeros((trees, 2**height), np.intp)
    split = np.full((trees, 2**height), np.inf)
    path = np.ones((trees, 2 ** (height + 1)))
    avg_path = _average_depth(tree_rows)

    def grow_subtree(tree: int, node: int, depth: int, samples: np.ndarray) -> None:
        min_values = samples.min(axis=0)
        cum_ranges = np.cumsum(samples.max(axis=0) - min_values)
        offset = rng.random() * cum_ranges[-1]
        split_feature = min(
            np.searchsorted(cum_ranges, offset, "right"), len(cum_ranges) - 1
        )
        threshold = min_values[split_feature] + cum_ranges[split_feature] - offset
        right_mask = samples[:, split_feature] > threshold
        if depth == height or not right_mask.any():
            # Rows go left at every node that is not split.
            path[tree, node << (height - depth)] = (
                depth + _average_depth(len(samples))
            ) / avg_path
            return
        feature[tree, node], split[tree, node] = split_feature, threshold
        grow_subtree(tree, 2 * node, depth + 1, samples[~right_mask])
        grow_subtree(tree, 2 * node + 1, depth + 1, samples[right_mask])

    if tree_rows > 1:
        for tree in range(trees):
            grow_subtree(
                tree, 1, 0, points[rng.choice(len(points), tree_rows, replace=False)]
            )
    return IsolationForest(feature, split, path)
