"""Tree ensembles stored as flat arrays for vectorized traversal over batches of rows."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from riskframe.models.groves import get_subforests
from riskframe.sources.storage import new_scratch_path


class TreeEnsemble(NamedTuple):
    """Node arrays for all trees. A row goes left when its `feature` is at most `threshold`; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    depth: int

    def first(self, n_trees: int) -> "TreeEnsemble":
        """Return the first `n_trees` trees. For a boosted model, this is identical to fitting fewer iterations."""
        return self._replace(roots=self.roots[:n_trees])

    def tree_values(self, rows: np.ndarray) -> np.ndarray:
        """Return each tree's leaf value for each row, with shape (n_rows, n_trees)."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.value[nodes]

    def summed_on(self, grid: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that sums all tree outputs for rows drawn from `grid` (ascending values per feature).

        The function takes grid indices with shape (n_features, n_rows). Comparing the indices of all rows at every
        node is much faster than traversing each row's decision path.
        """
        split_indices = (
            (grid[self.feature] <= self.threshold[:, None]).sum(axis=1).tolist()
        )
        feature = self.feature.tolist()
        left = self.left.tolist()
        right = self.right.tolist()
        offset_type = np.min_scalar_type(2 ** (self.depth + 1) - 1).type

        def find_leaves(grid_indices: np.ndarray, root: int, node: int) -> np.ndarray:
            if left[node] == node:
                return offset_type(node - root)
            left_leaf = find_leaves(grid_indices, root, left[node])
            right_leaf = find_leaves(grid_indices, root, right[node])
            return left_leaf + (
                grid_indices[feature[node]] >= split_indices[node]
            ).view(np.uint8) * (right_leaf - left_leaf)

        def sum_leaf_values(grid_indices: np.ndarray) -> np.ndarray:
            sums = np.zeros(grid_indices.shape[1])
            for root in self.roots.tolist():
                sums += self.value[root:].take(find_leaves(grid_indices, root, root))
            return sums

        return sum_leaf_values


def export_trees(
    model: GBTClassificationModel | RandomForestClassificationModel | PipelineModel,
) -> TreeEnsemble:
    """Save an MLlib ensemble and read its nodes back, which is the only way to access them from Python.

    Boosted trees sum to the log odds of class 1; random forest trees average to its probability. The number
    of nodes is bounded by the model's tree count and depth.
    """
    if isinstance(model, PipelineModel):
        return _concat_ensembles(
            [export_trees(subforest) for subforest in get_subforests(model)]
        )
    spark = SparkSession.active()
    model_path = new_scratch_path(spark, "trees")
    model.save(model_path)
    is_boosted = isinstance(model, GBTClassificationModel)
    cover = (
        "impurityStats[0]" if is_boosted else "(impurityStats[0] + impurityStats[1])"
    )
    table = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID AS tree",
            "id",
            "leftChild AS left",
            "rightChild AS right",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            (
                "prediction AS value"
                if is_boosted
                else f"coalesce(try_divide(impurityStats[1], {cover}), 0.5) AS value"
            ),
            f"{cover} AS cover",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    roots = np.flatnonzero(nodes["id"] == 0)
    left, right = (
        roots[nodes["tree"]] + np.where(nodes[side] < 0, nodes["id"], nodes[side])
        for side in ("left", "right")
    )
    # MLlib's boosting margin is half the log odds.
    value = (
        2 * np.array(model.treeWeights)[nodes["tree"]] * nodes["value"]
        if is_boosted
        else nodes["value"]
    )
    return TreeEnsemble(
        roots,
        nodes["feature"],
        nodes["threshold"],
        left,
        right,
        value,
        nodes["cover"],
        model.getMaxDepth(),
    )


def _concat_ensembles(ensembles: Sequence[TreeEnsemble]) -> TreeEnsemble:
    offsets = np.cumsum([0, *(len(ensemble.value) for ensemble in ensembles)])
    reindexed = (
        ensemble._replace(
            roots=ensemble.roots + offset,
            left=ensemble.left + offset,
            right=ensemble.right + offset,
        )
        for ensemble, offset in zip(ensembles, offsets)
    )
    *arrays, depths = zip(*reindexed)
    return TreeEnsemble(*map(np.concatenate, arrays), max(depths))
