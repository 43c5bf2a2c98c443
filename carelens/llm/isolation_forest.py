"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from typing import NamedTuple

import numpy as np


def average_path_length(n_samples: int) -> float:
    """Return the expected depth at which random splits isolate one of ``n_samples`` rows."""
    return 2 * sum(1 / n for n in range(2, n_samples + 1))


class IsolationForest(NamedTuple):
    """Complete binary trees, one per array row; node ``n`` has children ``2n`` and ``2n + 1``.

    An internal node splits on ``feature`` at the threshold ``cut``, drawn between the minimum
    (``low``) and maximum (``high``) of its samples. For a leaf, ``feature`` is -1 and ``rest`` is
    the expected remaining path length.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rest: np.ndarray
    rows_per_tree: int

    @classmethod
    def grow(
        cls, samples: np.ndarray, trees: int, rows_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample of up to ``rows_per_tree`` rows (at least two)."""
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(samples))
        last_level_start = 1 << (sample_size - 1).bit_length()
        feature = np.full((trees, 2 * last_level_start), -1)
        threshold, low, high, remaining_depth = np.zeros((4, *feature.shape))
        for tree in range(trees):
            stack = [(1, samples[rng.choice(len(samples), sample_size, replace=False)])]
            while stack:
                node, node_samples = stack.pop()
                index = tree, node
                if len(node_samples) <= 1 or node >= last_level_start:
                    remaining_depth[index] = average_path_length(len(node_samples))
                    continue
                feature[index] = rng.integers(samples.shape[1])
                values = node_samples[:, feature[index]]
                low[index], high[index] = values.min(), values.max()
                threshold[index] = rng.uniform(low[index], high[index])
                right_mask = values > threshold[index]
                stack += [
                    (2 * node, node_samples[~right_mask]),
                    (2 * node + 1, node_samples[right_mask]),
                ]
        return cls(feature, threshold, low, high, remaining_depth, sample_size)

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where a shorter mean path gives a higher score.

        Had a sample outside a node's range been in the training data, the split might have fallen
        in the gap and isolated it there. Path lengths are expected values over that probability,
        so trees trained only on normal data still distinguish extreme outliers from mild ones.
        """
        total_depth = np.zeros(len(samples))
        row_indices = np.arange(len(samples))
        for feature, threshold, low, high, remaining_depth in zip(*self[:5]):
            node = np.ones(len(samples), np.int64)
            survival_prob = np.ones(len(samples))
            for _ in range(len(feature).bit_length() - 1):
                is_leaf = feature[node] < 0
                total_depth += survival_prob * np.where(
                    is_leaf, remaining_depth[node], 1
                )
                values = samples[row_indices, feature[node]]
                span = np.maximum(high[node], values) - np.minimum(low[node], values)
                in_range_prob = np.divide(
                    high[node] - low[node], span, np.ones(len(samples)), where=span > 0
                )
                survival_prob *= np.where(is_leaf, 0, in_range_prob)
                node = 2 * node + (values > threshold[node])
        return 2 ** (
            -total_depth / len(self.feature) / average_path_length(self.rows_per_tree)
        )
