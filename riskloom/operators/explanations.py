"""Reasons for a boosted-tree score: the Shapley value of every feature.

The expected log-odds with some features known follow the tree's branches for
those, and weigh both branches by their shares of the train rows for the
others.  A leaf then counts with the product of one factor per feature on its
path, and the mean over all orders in which features become known is an
integral of a polynomial, which Gauss-Legendre points give exactly.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Leaf(NamedTuple):
    """A leaf's log-odds and, for each feature on its path, the values leading there and their share of the rows."""

    value: float
    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    share: np.ndarray


def model_leaves(spark: SparkSession, path: str) -> list[Leaf]:
    """All leaves of a saved model.  The node table is read from the saved files, which hold the nodes' train rows."""
    weights = GBTClassificationModel.load(path).treeWeights
    trees: dict[int, dict] = {}
    for tree, node in spark.read.parquet(os.path.join(path, "data")).select("treeID", "nodeData").collect():
        trees.setdefault(tree, {})[node["id"]] = node
    leaves = []
    for tree, nodes in trees.items():
        open_nodes = [(nodes[0], {})]
        while open_nodes:
            node, taken = open_nodes.pop()
            if node["leftChild"] < 0:
                above, up_to, share = np.array(list(taken.values()), dtype=float).reshape(-1, 3).T
                # The model's margin is half the log-odds.
                leaves.append(Leaf(2 * weights[tree] * node["prediction"], np.array(list(taken), dtype=int), above, up_to, share))
                continue
            feature, cut = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
            above, up_to, share = taken.get(feature, (-np.inf, np.inf, 1.0))
            left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
            part = left["impurityStats"][0] / (left["impurityStats"][0] + right["impurityStats"][0])
            open_nodes.append((left, taken | {feature: (above, min(up_to, cut), share * part)}))
            open_nodes.append((right, taken | {feature: (max(above, cut), up_to, share * (1 - part))}))
    return leaves


def expected_log_odds(leaves: list[Leaf]) -> float:
    """Log-odds expected when no feature is known."""
    return float(sum(leaf.value * leaf.share.prod() for leaf in leaves))


def shapley_values(leaves: list[Leaf], x: np.ndarray) -> np.ndarray:
    """Contribution of every feature to the log-odds of every row of ``x``; missing values take the upper branch."""
    x = np.where(np.isnan(x), np.inf, x)
    found = np.zeros(x.shape)
    most = max((len(leaf.features) for leaf in leaves), default=0)
    rules = [np.polynomial.legendre.leggauss(n // 2 + 1) for n in range(most + 1)]
    for leaf in leaves:
        if len(leaf.features):
            points, weights = rules[len(leaf.features)]
            values = x[:, leaf.features]
            gain = ((values > leaf.above) & (values <= leaf.up_to)) - leaf.share
            factors = leaf.share[:, None] + gain[:, :, None] * (points + 1) / 2
            others = factors.prod(axis=1, keepdims=True) / factors
            found[:, leaf.features] += leaf.value * gain * (others * weights / 2).sum(axis=2)
    return found


def explain_scores(scored: DataFrame, key: str, features: list[str], leaves: list[Leaf]) -> DataFrame:
    """One row per scored row and feature: ``key, feature, score, base, contribution, rank``.

    ``scored`` holds ``key``, ``score`` and the features as an array ``x``.
    """
    sent = scored.sparkSession.sparkContext.broadcast(leaves)

    @F.pandas_udf("array<double>")
    def contributions(x: pd.Series) -> pd.Series:
        return pd.Series(list(shapley_values(sent.value, np.array(x.tolist(), dtype=float).reshape(len(x), -1))))

    names = F.array(*map(F.lit, features))
    named = F.transform("found", lambda c, i: F.struct((0 - c).alias("lowered"), F.get(names, i).alias("feature")))
    ranked = scored.withColumn("found", contributions("x")).select(key, "score", F.posexplode(F.array_sort(named)).alias("position", "reason"))
    return ranked.select(
        key,
        F.col("reason")["feature"].alias("feature"),
        "score",
        F.lit(expected_log_odds(leaves)).alias("base"),
        (0 - F.col("reason")["lowered"]).alias("contribution"),
        (F.col("position") + 1).alias("rank"),
    )
