"""Gradient-boosted trees for binary classification, trained with aggregations and scored as a single expression.

Features are binned by quantile and identical rows are merged. Each level of each tree then requires one
DataFrame aggregation, which produces a gradient histogram whose size is determined by the config.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from evenkeel.llm.sampling import balanced_sample
from evenkeel.llm.steps import Checkpointer
from evenkeel.llm.trees import ROOT, Tree

_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. `max_rows` caps the sample size; training stops early if no split's gain exceeds `min_gain`."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32
    l2: float = 1.0
    min_gain: float = 0.1
    max_rows: int = 200_000


@dataclass(frozen=True)
class BoostedTrees:
    prior_log_odds: float
    trees: tuple[Tree, ...] = ()

    def probability(self, feature_cols: Sequence[str]) -> Column:
        """Return the positive class probability. `feature_cols` must be in the order used for training."""
        log_odds = sum(
            (tree.value(feature_cols) for tree in self.trees), lit(self.prior_log_odds)
        )
        return 1 / (1 + exp(-log_odds))


def train_boosted_trees(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, config: BoostingConfig
) -> BoostedTrees:
    """Fit the boolean `label_col` with Newton steps on log loss. Extra columns only distinguish rows for sampling.

    Rows with a null label are ignored. With fewer than two classes, the model predicts the smoothed base rate.
    """
    sample = balanced_sample(df, label_col, config.max_rows)
    class_sizes = [sample.class_sizes.get(label, 0) for label in (False, True)]
    model = BoostedTrees(math.log((class_sizes[True] + 1) / (class_sizes[False] + 1)))
    if not all(class_sizes):
        return model
    with Checkpointer(df.sparkSession) as checkpointer:
        sampled = checkpointer.store(
            sample.rows.select(
                *(col(name).cast("double") for name in feature_cols), label_col
            )
        )
        binned = checkpointer.store(
            _bin_features(sampled, feature_cols, label_col, class_sizes, config.bins)
        )
        binned = binned.coalesce(math.ceil(config.max_rows / _ROWS_PER_TASK)).cache()
        try:
            while (
                len(model.trees) < config.trees
                and (tree := _grow_tree(binned, feature_cols, model, config)).splits
            ):
                model = BoostedTrees(model.prior_log_odds, (*model.trees, tree))
        finally:
            binned.unpersist()
    return model


def _bin_features(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    class_sizes: list[int],
    bins: int,
) -> DataFrame:
    """Return distinct binned rows with a `_target` and a `_weight` that restores the original class distribution."""
    percentiles = [i / bins for i in range(bins + 1)]
    class_stats = (
        df.groupBy(label_col)
        .agg(
            F.count("*"),
            *(percentile_approx(name, percentiles) for name in feature_cols),
        )
        .collect()
    )
    weights = {label: class_sizes[label] / count for label, count, *_ in class_stats}

    def round_up_to_edge(feature_idx: int, name: str) -> Column:
        edges = sorted(
            {
                edge
                for _, _, *quantiles in class_stats
                for edge in quantiles[feature_idx]
            }
        )
        return expr(
            f"CASE {' '.join(f'WHEN `{name}` <= {edge!r}D THEN {edge!r}D' for edge in edges)} END"
        )

    grouped = df.groupBy(
        *(
            round_up_to_edge(feature_idx, name).alias(name)
            for feature_idx, name in enumerate(feature_cols)
        ),
        col(label_col).cast("int").alias("_target"),
    )
    weight = col("count") * when(col("_target") == 1, weights[True]).otherwise(
        weights[False]
    )
    return grouped.count().withColumn("_weight", weight).drop("count")


def _grow_tree(
    binned: DataFrame,
    feature_cols: Sequence[str],
    model: BoostedTrees,
    config: BoostingConfig,
) -> Tree:
    scored = binned.withColumn("_chance", model.probability(feature_cols)).selectExpr(
        "*",
        "_weight * (_target - _chance) AS _pull",
        "_weight * _chance * (1 - _chance) AS _curvature",
    )
    tree, frontier = Tree(values={ROOT: 0.0}), [ROOT]
    while frontier and frontier[0] < 2**config.depth:
        assigned = scored.withColumn("_node", tree.leaf(feature_cols)).filter(
            col("_node").isin(frontier)
        )
        exploded = assigned.select(
            "_node", "_pull", "_curvature", posexplode(array(*feature_cols))
        )
        histogram = (
            exploded.groupBy("_node", "pos", "col").sum("_pull", "_curvature").collect()
        )
        frontier = _split_nodes(tree, histogram, config)
    return tree


def _split_nodes(tree: Tree, histogram: list[Row], config: BoostingConfig) -> list[int]:
    """Apply the best split to each node in the histogram if its gain exceeds `min_gain`. Return the new leaves."""
    bins = defaultdict(list)
    for node, feature, *bin_stats in sorted(histogram):
        bins[node, feature].append(bin_stats)

    def score(neg_gradient: float, hessian: float) -> float:
        return neg_gradient**2 / (hessian + config.l2)

    best_gains = {}
    for (node, feature), feature_bins in bins.items():
        edges, neg_gradients, hessians = zip(*feature_bins)
        *left_sums, total = zip(accumulate(neg_gradients), accumulate(hessians))
        for edge, left in zip(edges, left_sums):
            right = (total[0] - left[0], total[1] - left[1])
            # Round so that Spark's floating-point summation order does not break ties between splits.
            gain = round(score(*left) + score(*right) - score(*total), 4)
            if gain > best_gains.get(node, config.min_gain):
                best_gains[node], tree.splits[node] = gain, (feature, edge)
                for child, (neg_gradient, hessian) in enumerate(
                    (left, right), start=2 * node
                ):
                    tree.values[child] = config.learning_rate * _clip_step(
                        neg_gradient / (hessian + config.l2)
                    )
    return [child for node in best_gains for child in (2 * node, 2 * node + 1)]


def _clip_step(step: float) -> float:
    """Clip a Newton step, which overshoots when the model is confidently wrong, as it initially is on a rare class."""
    return max(-4.0, min(4.0, step))
