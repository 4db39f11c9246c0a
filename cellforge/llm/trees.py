"""Small decision trees and forests: trained by Spark ML, then applied to arrays inside tasks."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

#: A leaf is its class, an inner node ``(feature, threshold, at most, above)``.
Tree = float | tuple[int, float, "Tree", "Tree"]


def _read(lines: list[str]) -> Tree:
    """The next tree of a model's printed form; consumes its lines."""
    line = lines.pop(0)
    if leaf := re.search(r"Predict: (\S+)", line):
        return float(leaf[1])
    feature, threshold = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _read(lines)
    lines.pop(0)  # Else
    return int(feature), float(threshold), left, _read(lines)


def train(rows: DataFrame, features: Sequence[str], label: str, n_trees: int = 1, max_depth: int = 6, seed: int = 7) -> list[Tree]:
    """Fit a decision tree, or a random forest if ``n_trees`` is over 1, to labels 0 and 1."""
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    setting = {"labelCol": label, "featuresCol": "features", "maxDepth": max_depth, "seed": seed}
    model = (DecisionTreeClassifier(**setting) if n_trees == 1 else RandomForestClassifier(numTrees=n_trees, **setting)).fit(vectors)
    return [_read(t.toDebugString.strip().splitlines()[1:]) for t in (model.trees if n_trees > 1 else [model])]


def _apply(tree: Tree, x: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
    if isinstance(tree, float):
        out[rows] += tree
    elif len(rows):
        feature, threshold, left, right = tree
        low = x[rows, feature] <= threshold
        _apply(left, x, rows[low], out)
        _apply(right, x, rows[~low], out)


def score(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """Share of the trees that vote for class 1, for each row of ``x``."""
    out = np.zeros(len(x))
    for tree in trees:
        _apply(tree, x, np.arange(len(x)), out)
    return out / len(trees)
