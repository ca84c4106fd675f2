"""Exact SHAP values: each feature's contribution to a boosted model's log odds (Lundberg et al., 2020).

A leaf's contribution depends only on which of the few split conditions on its path a row satisfies, so each leaf gets
a precomputed lookup table that tasks index into.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import sql_array, literal, quote
from riskframe.models.trees import TreeEnsemble
from riskframe.operators.matrices import as_array, map_rows, unpack_array

# A leaf's lookup table has up to 2^depth rows.
MAX_DEPTH = 8


class _Leaf(NamedTuple):
    """A leaf and its SHAP lookup table. A row reaches the leaf if each feature is in (`low`, `high`]."""

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    expected: float
    contributions: np.ndarray


def tree_attributions(
    prepared_df: DataFrame,
    trees: TreeEnsemble,
    features: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return `keep_cols`, plus `base_value` and one contribution per feature, which sum to the row's log odds."""
    if trees.depth > MAX_DEPTH:
        raise ValueError(f"Trees deeper than {MAX_DEPTH} cannot be tabulated")
    leaves = [leaf for root in trees.roots for leaf in _iter_leaves(trees, root, {})]
    contributions = map_rows(
        partial(_compute_contributions, leaves=leaves),
        as_array(features),
        "array<double>",
    )
    base_value = F.lit(float(sum(leaf.expected for leaf in leaves))).alias("base_value")
    return unpack_array(
        prepared_df.select(*keep_cols, base_value, contributions.alias("_shares")),
        "_shares",
        features,
    )


def largest_contributions(
    attributions: DataFrame, features: Sequence[str], keep_cols: Sequence[str], n: int
) -> DataFrame:
    """Return `keep_cols`, `feature_<i>` and `contribution_<i>` for the top `n` by magnitude, and `rest_contribution`.

    Ties are broken by feature name. If the model has fewer than `n` features, the extra columns are null.
    """
    entries = sql_array(
        f"struct(-abs({quote(name)}) AS size, {literal(name)} AS feature, {quote(name)} AS contribution)"
        for name in features
    )
    ranked_df = attributions.select(
        *keep_cols, F.expr(f"sort_array({entries}) AS _ranked")
    )
    top_exprs = (
        f"get(_ranked, {i}).{field} AS {field}_{i + 1}"
        for i in range(n)
        for field in ("feature", "contribution")
    )
    rest_expr = f"aggregate(slice(_ranked.contribution, {n + 1}, {len(features)}), 0D, (sum, part) -> sum + part)"
    return ranked_df.selectExpr(
        *keep_cols, *top_exprs, f"{rest_expr} AS rest_contribution"
    )


def _iter_leaves(
    trees: TreeEnsemble, node: int, path: dict[int, tuple[float, float, float]]
) -> Iterator[_Leaf]:
    """Yield the leaves under `node`. `path` maps each feature split on so far to its bounds and cover fraction."""
    if trees.left[node] == node:
        low, high, cover_fractions = np.array(list(path.values())).reshape(-1, 3).T
        value = trees.value[node]
        yield _Leaf(
            np.array(list(path), dtype=int),
            low,
            high,
            value * cover_fractions.prod(),
            value * _shapley_table(cover_fractions),
        )
        return
    feature = trees.feature[node]
    threshold = trees.threshold[node]
    low, high, cover_fraction = path.get(feature, (-np.inf, np.inf, 1.0))
    child_bounds = {
        trees.left[node]: (low, min(high, threshold)),
        trees.right[node]: (max(low, threshold), high),
    }
    for child, bounds in child_bounds.items():
        yield from _iter_leaves(
            trees,
            child,
            {
                **path,
                feature: (
                    *bounds,
                    cover_fraction * trees.cover[child] / trees.cover[node],
                ),
            },
        )


def _shapley_table(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute the Shapley values of reaching a leaf for every combination of satisfied conditions.

    A feature in the coalition counts as 1 or 0, and an absent one as its cover fraction (its share of training weight).
    For a product of these factors, the weighted sum over coalitions is the integral of a polynomial over [0, 1], which
    Gauss-Legendre quadrature evaluates exactly.
    """
    n_features = len(cover_fractions)
    satisfied = (np.arange(2**n_features)[:, None] >> np.arange(n_features)) & 1
    points, weights = np.polynomial.legendre.leggauss(n_features // 2 + 1)
    factors = cover_fractions + (points[:, None, None] + 1) / 2 * (
        satisfied - cover_fractions
    )
    leave_one_out = factors.prod(axis=2, keepdims=True) / factors
    return (satisfied - cover_fractions) * np.tensordot(
        weights / 2, leave_one_out, axes=1
    )


def _compute_contributions(rows: np.ndarray, leaves: Sequence[_Leaf]) -> np.ndarray:
    by_feature = np.ascontiguousarray(rows.T)
    totals = np.zeros_like(by_feature)
    for leaf in leaves:
        # Pack up to MAX_DEPTH conditions into a one-byte bitmask, without copying any column.
        bitmask = np.zeros(len(rows), np.uint8)
        for bit, (feature, low, high) in enumerate(
            zip(leaf.features, leaf.low, leaf.high)
        ):
            values = by_feature[feature]
            bitmask += ((values > low) & (values <= high)).view(np.uint8) * 2**bit
        table_indices = bitmask.astype(np.intp)
        for feature, contributions in zip(leaf.features, leaf.contributions.T):
            totals[feature] += contributions.take(table_indices)
    return totals.T
