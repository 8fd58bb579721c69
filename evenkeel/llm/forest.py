"""Random forest for binary classification (Breiman, 2001), fitted with NumPy on a sample that fits in memory."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from evenkeel.llm.trees import ROOT, Tree


@dataclass(frozen=True)
class Forest:
    trees: tuple[Tree, ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive class probability: the fraction of positives in its leaf, averaged over trees."""
        return np.mean([tree.predict(features) for tree in self.trees], axis=0)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    seed: int = 0,
) -> Forest:
    """Fit a random forest, using a bootstrap sample for each tree and a random feature subset for each split."""
    rng = np.random.default_rng(seed)
    samples = (rng.integers(len(labels), size=len(labels)) for _ in range(num_trees))
    return Forest(
        tuple(
            _grow_tree(features[indices], labels[indices], max_depth, rng)
            for indices in samples
        )
    )


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, rng: np.random.Generator
) -> Tree:
    tree, stack = Tree(), [(ROOT, features, labels)]
    max_features = math.ceil(math.sqrt(features.shape[1]))
    while stack:
        node, values, node_labels = stack.pop()
        tree.values[node] = float(node_labels.mean())
        if node >= 2 ** max_depth or tree.values[node] in (0, 1):
            continue
        candidates = rng.permutation(np.flatnonzero(np.ptp(values, axis=0)))[
            :max_features
        ]
        if splits := [
            (*_find_best_split(values[:, feature], node_labels), int(feature))
            for feature in candidates
        ]:
            _, threshold, feature = min(splits)
            tree.splits[node] = (feature, threshold)
            left = values[:, feature] <= threshold
            stack += [
                (2 * node, values[left], node_labels[left]),
                (2 * node + 1, values[~left], node_labels[~left]),
            ]
    return tree


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the minimum Gini impurity over all splits of one feature, and the threshold that achieves it."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    left_count = np.bincount(inverse).cumsum()[:-1]
    left_positives = np.bincount(inverse, labels).cumsum()[:-1]
    right_count = len(values) - left_count
    right_positives = labels.sum() - left_positives
    impurity = left_positives * (1 - left_positives / left_count) + right_positives * (
        1 - right_positives / right_count
    )
    best_idx = impurity.argmin()
    return (
        float(impurity[best_idx]),
        float(unique_values[best_idx] + unique_values[best_idx + 1]) / 2,
    )
