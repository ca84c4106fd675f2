"""Train a `PipelineModel` on labelled data to preprocess and score raw rows.

Oversampling applies only during training: the returned model has no oversampling stage and preserves its input rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.models.classifiers import MIN_ROWS_PER_TASK, Classifier
from riskframe.models.groves import merge_subforests
from riskframe.operators.fitted import FittedTransformer
from riskframe.operators.information import binned_information, select_top_k_features
from riskframe.operators.matrices import as_array, unpack_array
from riskframe.operators.oversampling import (
    balanced_counts,
    synthesize_minority,
    append_synthetic_rows,
)
from riskframe.operators.profiling import ClassCounts, class_counts
from riskframe.operators.sampling import downsample
from riskframe.operators.scaling import fit_fill_and_scale
from riskframe.session import cache_room, map_concurrently
from riskframe.sources.storage import materialize

DECISION_THRESHOLD = 0.5

# Keeps the partitions that MLlib caches at about 128 MB.
_MAX_CELLS_PER_TASK = 16_000_000
# Maximum number of tasks for small training sets.
_MAX_SMALL_TASKS = 16
# Each subforest uses few tasks, so several are trained concurrently.
_CONCURRENT_SUBFORESTS = 5


class FeatureAssembler(FittedTransformer):
    """Assembles the listed columns into the MLlib vector column `features`."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(as_array(self.state)))


class ThresholdPredictor(FittedTransformer):
    """Replaces MLlib's vector columns with the class 1 `probability` and a `prediction` (1 above the threshold)."""

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = df.withColumn(
            "probability", vector_to_array("probability")[1]
        ).drop("features", "rawPrediction")
        return scored_df.withColumn(
            "prediction", (F.col("probability") > self.state).cast("int")
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for converting labelled rows to training vectors. `key` is a unique integer and `label` is 0 or 1.

    `prepare` fits a preprocessing pipeline whose output has no nulls in `features`. If `keep_best` is set, that many
    top features are selected by mutual `information` with the label, after any oversampling.
    If `max_rows` is set, training uses a reproducible random sample of at most that many labelled rows.
    """

    key: str
    label: str
    features: Sequence[str]
    prepare: Callable[[DataFrame, Sequence[str]], PipelineModel] = fit_fill_and_scale
    keep_best: int | None = None
    information: Callable[[DataFrame, Sequence[str], str], DataFrame] = (
        binned_information
    )
    max_rows: int | None = None
    seed: int = 0

    def training_set(
        self, df: DataFrame, oversample: bool, preprocessor: PipelineModel | None = None
    ) -> "TrainingSet":
        """Fit a preprocessor on `df` only, unless one is given, and materialize the vectors for repeated passes."""
        df = downsample(df, self.key, self.max_rows, self.seed) if self.max_rows else df
        preprocessor = preprocessor or self.prepare(df, self.features)
        return self.from_points(
            materialize(self.points(preprocessor.transform(df))),
            oversample,
            preprocessor,
        )

    def from_points(
        self, df: DataFrame, oversample: bool, preprocessor: PipelineModel
    ) -> "TrainingSet":
        """Build a training set from materialized, preprocessed points. Several training sets can share `df`."""
        counts = original_counts = class_counts(df, "label")
        if not counts.total:
            raise ValueError("There are no labelled rows to learn from")
        if oversample:
            df = append_synthetic_rows(df, synthesize_minority(df, counts, self.seed))
            df = df.withColumn("id", F.struct("id", "synthetic_no"))
            counts = balanced_counts(counts)
        features, scores_df = list(self.features), None
        if self.keep_best:
            wide_df = unpack_array(materialize(df), "vector", features)
            scores_df = materialize(self.information(wide_df, features, "label"))
            features = [
                row.column_name
                for row in select_top_k_features(scores_df, self.keep_best)
                .orderBy("place")
                .collect()
            ]
            df = wide_df.withColumn("vector", as_array(features))
        n_tasks = _task_count(counts.total, len(features), MIN_ROWS_PER_TASK)
        train_df = materialize(
            _repartition_deterministically(
                df.select("id", "label", array_to_vector("vector").alias("features")),
                n_tasks,
            )
        )
        return TrainingSet(
            train_df,
            n_tasks,
            counts,
            original_counts,
            features,
            preprocessor,
            scores_df,
        )

    def points(self, preprocessed_df: DataFrame) -> DataFrame:
        """Convert preprocessed rows to labelled points with `id`, `label` and `vector` columns."""
        id_and_label = F.col(self.key).cast("long").alias("id"), F.col(self.label).cast(
            "int"
        ).alias("label")
        return preprocessed_df.select(
            *id_and_label, as_array(self.features).alias("vector")
        )

    def fit(self, df: DataFrame, classifier: Classifier) -> PipelineModel:
        """Preprocess `df` and fit one classifier on it."""
        return self.training_set(df, classifier.oversample).fit(classifier)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training data that can be reused across classifiers.

    `real_classes` excludes synthetic rows, and `n_removed` counts the rows dropped as outliers.
    If feature selection ran, `information` holds the score of every candidate. If `spread` is set, even small
    datasets are partitioned across several tasks for fitting.
    """

    rows: DataFrame
    tasks: int
    classes: ClassCounts
    real_classes: ClassCounts
    features: list[str]
    preparation: PipelineModel
    information: DataFrame | None = None
    n_removed: int = 0
    spread: bool = True

    @property
    def stages(self) -> list[Transformer]:
        """The pipeline stages that convert raw rows to feature vectors."""
        return [*self.preparation.stages, FeatureAssembler(self.features)]

    def in_full_tasks(self) -> "TrainingSet":
        """Return a copy with as few partitions as memory allows, for when concurrent fits saturate the cores."""
        n_tasks = _task_count(
            self.classes.total, len(self.features), self.classes.total
        )
        train_df = (
            self.rows
            if n_tasks == self.tasks
            else materialize(_repartition_deterministically(self.rows, n_tasks))
        )
        return replace(self, rows=train_df, tasks=n_tasks, spread=False)

    def fit_classifier(self, classifier: Classifier) -> Model:
        """Fit only the classifier. Each fit caches its own copy of the data, so it blocks until cache space is free."""
        if subforests := classifier.groves(self.classes.total):
            return merge_subforests(
                map_concurrently(
                    self.in_full_tasks().fit_classifier,
                    subforests,
                    _CONCURRENT_SUBFORESTS,
                )
            )
        nonevent_weight, event_weight = classifier.class_weights(self.classes)
        weight = F.when(F.col("label") == 1, event_weight).otherwise(nonevent_weight)
        min_rows_per_task = (
            classifier.fewest_rows_per_task() if self.spread else self.classes.total
        )
        n_tasks = _task_count(self.classes.total, len(self.features), min_rows_per_task)
        train_df = (
            self.rows
            if n_tasks == self.tasks
            else _repartition_deterministically(self.rows, n_tasks)
        )
        weighted_df = train_df.select(
            "features", classifier.label(), weight.alias("weight")
        )
        with cache_room(
            train_df.sparkSession,
            self.classes.total * classifier.cached_row_bytes(len(self.features)),
        ):
            return classifier.estimator(self.classes).fit(weighted_df)

    def fit(self, classifier: Classifier) -> PipelineModel:
        """Fit the classifier and combine it with preprocessing in one pipeline that can be saved and loaded."""
        return PipelineModel(
            [
                *self.stages,
                self.fit_classifier(classifier),
                ThresholdPredictor(DECISION_THRESHOLD),
            ]
        )


@dataclass(frozen=True)
class ModelParts:
    """The components of a fitted pipeline, so features can be preprocessed once and scored or explained later."""

    preparation: PipelineModel
    features: list[str]
    classifier: Model
    scorer: PipelineModel

    @classmethod
    def of(cls, model: PipelineModel) -> "ModelParts":
        *preprocessing, assembler, classifier, predictor = model.stages
        return cls(
            PipelineModel(preprocessing),
            assembler.state,
            classifier,
            PipelineModel([assembler, classifier, predictor]),
        )


def _task_count(n_rows: int, n_features: int, min_rows_per_task: int) -> int:
    """Derive the task count from the data size, never the cluster size, since partitioning affects the fitted model."""
    tasks_by_rows = min(math.ceil(n_rows / min_rows_per_task), _MAX_SMALL_TASKS)
    return max(tasks_by_rows, math.ceil(n_rows * n_features / _MAX_CELLS_PER_TASK))


def _repartition_deterministically(df: DataFrame, n_partitions: int) -> DataFrame:
    """Partition and sort by `id` to make fits reproducible, since MLlib samples rows by position."""
    return df.repartition(n_partitions, "id").sortWithinPartitions("id")
