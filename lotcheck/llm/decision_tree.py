"""A binary decision tree classifier, fitted on a small table and applied to arrays inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal tree node. Each child is another split or a boolean leaf prediction."""

    feature: int
    threshold: float
    at_most: Split | bool
    above: Split | bool


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int
) -> Tree:
    """Split greedily on Gini impurity, pruning subtrees that fix fewer than ``min_leaf`` errors.

    Ties between splits go to the earlier feature, and a leaf with tied labels predicts true.
    """
    majority = bool(2 * labels.sum() >= len(labels))
    if not depth or len(labels) < 2 * min_leaf or labels.all() or not labels.any():
        return majority
    order = np.argsort(features.T, axis=1)
    sorted_values = np.take_along_axis(features.T, order, axis=1)
    n_left = np.arange(1, len(labels))
    left_true = labels[order].cumsum(axis=1)[:, :-1]
    n_right = len(labels) - n_left
    right_true = labels.sum() - left_true
    impurity = (
        left_true * (n_left - left_true) / n_left
        + right_true * (n_right - right_true) / n_right
    )
    impurity[
        (sorted_values[:, 1:] == sorted_values[:, :-1])
        | (np.minimum(n_left, n_right) < min_leaf)
    ] = np.inf
    feature, split_index = np.unravel_index(impurity.argmin(), impurity.shape)
    if impurity[feature, split_index] == np.inf:
        return majority
    child_rows = np.split(order[feature], [split_index + 1])
    children = (
        fit_tree(features[rows], labels[rows], depth - 1, min_leaf)
        for rows in child_rows
    )
    split = Split(
        int(feature),
        float(sorted_values[feature, split_index : split_index + 2].mean()),
        *children,
    )
    error_reduction = (labels != majority).sum() - (
        labels != predict(split, features)
    ).sum()
    return split if error_reduction >= min_leaf else majority


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool) or not len(features):
        return np.full(len(features), tree is True)
    is_above = features[:, tree.feature] > tree.threshold
    predictions = np.empty(len(features), bool)
    predictions[is_above] = predict(tree.above, features[is_above])
    predictions[~is_above] = predict(tree.at_most, features[~is_above])
    return predictions
