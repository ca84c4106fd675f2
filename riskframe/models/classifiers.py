"""Classifier hyperparameters in the terms credit modellers use, and their mapping to MLlib estimators."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from random import Random
from typing import ClassVar

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.models.groves import staged_predictions
from riskframe.models.trees import TreeEnsemble, export_trees
from riskframe.operators.matrices import map_rows
from riskframe.operators.profiling import ClassCounts

# Fitting makes hundreds of passes, and smaller tasks cost more to schedule than to run.
MIN_ROWS_PER_TASK = 20_000

# Per-row overhead: tree learners cache several small objects in addition to a row's bin indices.
_TREE_ROW_BYTES = 200


@dataclass(frozen=True, kw_only=True)
class Classifier(ABC):
    """Base config for all model families. `oversample` adds synthetic minority-class rows to the training data."""

    # Whether each pass over the data is so cheap that small tasks only add overhead when many fits run concurrently.
    has_light_passes: ClassVar[bool] = False

    oversample: bool = False
    seed: int = 0

    @abstractmethod
    def estimator(self, class_counts: ClassCounts) -> Estimator:
        """Build an estimator for training data with `label`, `features` and `weight` columns."""

    def class_weights(self, class_counts: ClassCounts) -> tuple[float, float]:
        """Return the sample weights for class 0 and class 1."""
        return 1.0, 1.0

    def label(self) -> Column:
        """Return the label column in the form the estimator expects."""
        return F.col("label")

    def fewest_rows_per_task(self) -> int:
        return MIN_ROWS_PER_TASK

    def cached_row_bytes(self, n_features: int) -> int:
        """Estimate the bytes that MLlib caches per row during fitting."""
        return 8 * (n_features + 2)

    def groves(self, n_rows: int) -> list["Classifier"]:
        """Return the sub-forest configs for `n_rows` rows, or an empty list if the model is trained in a single fit."""
        return []

    def host(self, grid: Sequence["Classifier"], n_rows: int = 0) -> "Classifier":
        """Return the grid config whose model contains this one as a submodel, so only that config needs fitting."""
        return self

    def part_of(self, trees: TreeEnsemble) -> Transformer:
        """Extract this config's submodel from the trees fitted for its `host`."""
        raise NotImplementedError

    def predictions(
        self, model: Model, configs: Sequence["Classifier"], df: DataFrame
    ) -> list[DataFrame]:
        """Return predictions on `df` for each config, using the fitted `model` or one of its submodels."""
        return [
            (
                model if config == self else config.part_of(export_trees(model))
            ).transform(df)
            for config in configs
        ]


@dataclass(frozen=True, kw_only=True)
class Logistic(Classifier):
    """Minimises `c` times the summed log loss, plus the sum of absolute ('l1') or half the squared ('l2') weights."""

    penalty: str = "l2"
    c: float = 1
    max_iter: int = 100

    def estimator(self, class_counts: ClassCounts) -> LogisticRegression:
        return LogisticRegression(
            family="binomial",
            regParam=1 / (self.c * class_counts.total),
            elasticNetParam={"l1": 1.0, "l2": 0.0}[self.penalty],
            standardization=False,
            maxIter=self.max_iter,
        )


@dataclass(frozen=True, kw_only=True)
class Boosted(Classifier):
    """Gradient-boosted trees. If `positive_weight` is None, class 1 is weighted by the majority-to-minority ratio."""

    has_light_passes: ClassVar[bool] = True

    n_trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    row_share: float = 0.8
    column_share: float = 0.5
    min_gain: float = 0
    positive_weight: float | None = 1

    def class_weights(self, class_counts: ClassCounts) -> tuple[float, float]:
        return 1.0, float(self.positive_weight or class_counts.majority_ratio)

    def estimator(self, class_counts: ClassCounts) -> GBTClassifier:
        # `min_gain` is the total log loss reduction. MLlib measures gain per unit of weight, as the variance reduction
        # of residuals that are four times the gradient; near p = 0.5 that is eight times the loss reduction. The
        # threshold therefore matches `min_gain` at the root and shrinks with a node's fraction of the total weight.
        sampled_weight = self.row_share * (
            class_counts.nonevents
            + class_counts.events * self.class_weights(class_counts)[1]
        )
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            minInfoGain=8 * self.min_gain / sampled_weight,
            weightCol="weight",
            seed=self.seed,
        )

    def cached_row_bytes(self, n_features: int) -> int:
        return 4 * n_features + _TREE_ROW_BYTES

    def host(self, grid: Sequence["Boosted"], n_rows: int = 0) -> "Boosted":
        return replace(self, n_trees=max(config.n_trees for config in grid))

    def part_of(self, trees: TreeEnsemble) -> Transformer:
        return _BoostedTreePredictor(trees.first(self.n_trees))


@dataclass(frozen=True, kw_only=True)
class Forest(Classifier):
    """A random forest with balanced class weights.

    If `grove_size` is set and the data exceeds one task's worth of rows, trees are fitted in sub-forests of that size.
    A sub-forest's seed is fixed by its index, so a smaller forest is exactly the first sub-forests of a larger one.
    """

    n_trees: int = 100
    max_depth: int = 5
    grove_size: int | None = None

    def class_weights(self, class_counts: ClassCounts) -> tuple[float, float]:
        return class_counts.total / (
            2 * max(class_counts.nonevents, 1)
        ), class_counts.total / (2 * max(class_counts.events, 1))

    def estimator(self, class_counts: ClassCounts) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            weightCol="weight",
            cacheNodeIds=True,
            seed=self.seed,
        )

    def label(self) -> Column:
        # Without this metadata, a forest trained only on class 0 would output no probability for class 1.
        return F.col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        )

    def fewest_rows_per_task(self) -> int:
        # Each pass trains all trees, so small tasks help until their per-node statistics cost more than their rows.
        return max(2000, 5 * 2**self.max_depth)

    def cached_row_bytes(self, n_features: int) -> int:
        # Per tree, a row stores its bootstrap count and its node id from each of the last three passes.
        return 4 * n_features + 16 * self.n_trees + _TREE_ROW_BYTES

    def groves(self, n_rows: int) -> list["Forest"]:
        if not self.grove_size or n_rows <= MIN_ROWS_PER_TASK:
            return []
        rng = Random(self.seed)
        return [
            replace(
                self,
                n_trees=min(self.grove_size, remaining),
                grove_size=None,
                seed=int(rng.random() * 2**31),
            )
            for remaining in range(self.n_trees, 0, -self.grove_size)
        ]

    def host(self, grid: Sequence["Forest"], n_rows: int = 0) -> "Forest":
        subforests = self.groves(n_rows)
        candidates = (
            config
            for config in grid
            if subforests and config.groves(n_rows)[: len(subforests)] == subforests
        )
        return max(candidates, key=lambda config: config.n_trees, default=self)

    def predictions(
        self, model: Model, configs: Sequence["Forest"], df: DataFrame
    ) -> list[DataFrame]:
        if set(configs) == {self}:
            return super().predictions(model, configs, df)
        return staged_predictions(
            model,
            [math.ceil(config.n_trees / config.grove_size) for config in configs],
            df,
        )


class _BoostedTreePredictor(Model):
    """Predicts class 1 when the log odds summed over the boosted trees are positive."""

    def __init__(self, trees: TreeEnsemble):
        super().__init__()
        self.trees = trees

    def _transform(self, df: DataFrame) -> DataFrame:
        trees = self.trees
        log_odds = map_rows(
            lambda rows: trees.tree_values(rows).sum(axis=1),
            vector_to_array("features"),
            "double",
        )
        return df.withColumn("prediction", (log_odds > 0).cast("int"))
