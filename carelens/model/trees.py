"""Flat array representation of a fitted random forest for vectorized batch scoring.

MLlib's own scoring serializes the forest as an object graph with every task and traverses it row
by row. These arrays are broadcast once per worker and produce the same probabilities.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Trees:
    """Per-node arrays, with root indices in ``roots``. A leaf's ``children`` point to itself."""

    roots: np.ndarray
    children: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    class_weights: np.ndarray
    depth: int

    @classmethod
    def read(cls, spark: SparkSession, model_path: str, depth: int) -> "Trees":
        """Load the trees of a saved binary classification forest.

        The collected size is bounded by the hyperparameters, not by the training data.
        """
        nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
        nodes = nodes.selectExpr(
            *("treeID", "id", "leftChild", "rightChild"),
            "greatest(split.featureIndex, 0) AS input",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "impurityStats[0] AS negative",
            "impurityStats[1] AS positive",
        )
        nodes = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
        _, node_ids, left, right, feature_indices, thresholds, *weights = map(
            np.asarray, nodes.columns
        )
        indices = np.arange(len(node_ids))
        children = np.where(
            left < 0, indices, indices - node_ids + [left, right]
        ).T.copy()
        return cls(
            indices[node_ids == 0],
            children,
            feature_indices,
            thresholds,
            np.column_stack(weights),
            depth,
        )

    def cut(self, depth: int) -> "Trees":
        """Return the trees pruned to ``depth``, as if the same fit had stopped at that depth.

        A forest grows level by level, so the upper levels are identical. As at the end of any fit,
        sibling leaves that predict the same class are then merged bottom-up.
        """
        indices = np.arange(len(self.children))
        predictions = self.class_weights.argmax(axis=1)
        is_leaf = self.children[:, 0] == indices
        nodes = self.roots
        levels = []
        for _ in range(depth):
            levels.append(nodes[~is_leaf[nodes]])
            nodes = self.children[levels[-1]].ravel()
        is_leaf[nodes] = True
        for parents in reversed(levels):
            left, right = self.children[parents].T
            is_leaf[parents] = (
                is_leaf[left]
                & is_leaf[right]
                & (predictions[left] == predictions[right])
            )
        children = np.where(is_leaf[:, None], indices[:, None], self.children)
        return replace(self, children=children, depth=depth)

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over the leaves it reaches."""
        flat_features = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        votes = np.zeros((len(matrix), 2))
        for root in self.roots:
            nodes = np.full(len(matrix), root)
            for _ in range(self.depth):
                feature_values = flat_features.take(
                    row_offsets + self.inputs.take(nodes)
                )
                nodes = self.children.take(
                    2 * nodes + ~(feature_values <= self.thresholds.take(nodes))
                )
            weights = self.class_weights.take(nodes, axis=0)
            total_weight = weights[:, :1] + weights[:, 1:]
            votes += weights / np.where(total_weight == 0, 1, total_weight)
        return votes[:, 1] / votes.sum(axis=1)
