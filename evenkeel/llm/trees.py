"""Binary decision trees over indexed features, evaluated either in NumPy or as a Spark expression."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

ROOT = 1


@dataclass
class Tree:
    """Binary decision tree. Node n routes feature values <= its threshold to node 2n, and all others to 2n + 1."""

    splits: dict[int, tuple[int, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        predictions = np.empty(len(features))
        stack = [(ROOT, np.arange(len(features)))]
        while stack:
            node, rows = stack.pop()
            if node in self.splits and len(rows):
                feature, threshold = self.splits[node]
                left_mask = features[rows, feature] <= threshold
                stack += [(2 * node, rows[left_mask]), (2 * node + 1, rows[~left_mask])]
            else:
                predictions[rows] = self.values[node]
        return predictions

    def leaf(self, feature_cols: Sequence[str]) -> Column:
        """Build a Spark expression that returns each row's leaf node id."""
        return expr(self._sql(feature_cols, str))

    def value(self, feature_cols: Sequence[str]) -> Column:
        return expr(self._sql(feature_cols, lambda node: f"{self.values[node]!r}D"))

    def _sql(
        self,
        feature_cols: Sequence[str],
        leaf_to_sql: Callable[[int], str],
        node: int = ROOT,
    ) -> str:
        if node not in self.splits:
            return leaf_to_sql(node)
        feature, threshold = self.splits[node]
        left, right = (
            self._sql(feature_cols, leaf_to_sql, child)
            for child in (2 * node, 2 * node + 1)
        )
        return f"if(`{feature_cols[feature]}` <= {threshold!r}D, {left}, {right})"
