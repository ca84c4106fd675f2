"""Train, compare and tune credit default models on the numeric application columns.

Unless a job says otherwise, a reproducible random 20% of the applicants is held out. Imputation, scaling,
oversampling and model fitting use only the training split.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.classifiers import Boosted, Classifier, Forest, Logistic
from riskframe.models.converged_logistic import fit_to_convergence
from riskframe.models.training import ModelParts, TrainingConfig, TrainingSet
from riskframe.models.tuning import (
    CONCURRENT_FITS,
    cross_predict,
    grid_search,
    settings_grid,
)
from riskframe.operators import metrics
from riskframe.operators.columns import numeric_columns, project
from riskframe.operators.profiling import class_counts
from riskframe.operators.reshape import create_metadata_df
from riskframe.operators.sampling import with_holdout
from riskframe.operators.scaling import fit_fill_and_scale
from riskframe.session import map_concurrently
from riskframe.sources.catalog import APPLICANT_ID, NON_FEATURE_COLUMNS, TARGET, Catalog
from riskframe.sources.outputs import Outputs
from riskframe.sources.storage import materialize

BUSINESS_PAYOFF = metrics.PAYOFFS["training"]

PLAIN_BOOSTING = Boosted()

# A high positive class weight makes deep trees overfit, so the weighted family uses shallow trees.
FAMILIES = {
    "boosted": Boosted(oversample=True),
    "boosted_weighted": Boosted(positive_weight=None, max_depth=2),
    "forest": Forest(),
    "logistic": Logistic(oversample=True),
}

SCORE_COLUMNS = (APPLICANT_ID, TARGET, "holdout", "probability", "prediction")

LOGISTIC_CHOICES = {"penalty": ["l1", "l2"], "c": [1, 2], "max_iter": [100, 200]}
BOOSTED_CHOICES = {
    "min_gain": [0, 1],
    "learning_rate": [0.1, 0.01],
    "max_depth": [3, 4],
    "positive_weight": [1, 3],
}


@dataclass(frozen=True)
class SearchBudget:
    """Resource limits for a grid search. All candidates, folds and trees are still fitted, and all rows scored.

    A search makes thousands of passes over the data, so each fit uses a random sample of at most `rows_per_fit`
    labelled rows; None disables the limit. Up to `concurrent_fits` fits run at once, if each can cache its sample.
    """

    rows_per_fit: int | None = 2_000_000
    concurrent_fits: int = CONCURRENT_FITS


@dataclass(frozen=True)
class Experiment:
    """The labelled applicants with their `holdout` flag, and the training config for their numeric features."""

    applicants: DataFrame
    recipe: TrainingConfig

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Experiment":
        train = Catalog(spark, data_dir).train()
        config = build_numeric_recipe(train)
        return cls(
            with_holdout(
                project(train, [APPLICANT_ID, TARGET, *config.features]), APPLICANT_ID
            ),
            config,
        )

    @property
    def fitted(self) -> DataFrame:
        return self.applicants.filter("NOT holdout")

    @property
    def holdout(self) -> DataFrame:
        return self.applicants.filter("holdout")

    def scores(self, classifier: Classifier) -> DataFrame:
        """Fit a classifier on the training split and score all applicants, excluding synthetic rows."""
        return (
            self.recipe.fit(self.fitted, classifier)
            .transform(self.applicants)
            .select(*SCORE_COLUMNS)
        )


def build_numeric_recipe(train: DataFrame) -> TrainingConfig:
    """Build a training config that median-imputes and standardises all numeric features."""
    return TrainingConfig(
        APPLICANT_ID, TARGET, numeric_columns(train, NON_FEATURE_COLUMNS)
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float]:
    """Return the confusion matrix counts, rates, `business_score` and `auc` for labelled predictions."""
    scores = materialize(predictions.select(TARGET, "probability", "prediction"))
    counts = metrics.confusion_counts(scores, TARGET)
    rates = metrics.with_rates(counts).withColumn(
        "business_score", BUSINESS_PAYOFF.mean()
    )
    return {**rates.first().asDict(), "auc": compute_auc(scores)}


def compute_auc(scores: DataFrame) -> float | None:
    """Return the exact ROC AUC for labelled predictions, or None if a class is absent."""
    return metrics.exact_auc(scores, "probability", TARGET).first().auc


def fold_accuracies(predictions: DataFrame) -> DataFrame:
    """Return row counts and accuracy per cross-validation fold, with the mean accuracy on every row."""
    folds = materialize(
        metrics.with_rates(metrics.confusion_counts(predictions, TARGET, ["fold"]))
    )
    fold_stats = folds.selectExpr(
        "fold", "n_rows", "tp + fn AS n_defaults", "tp + tn AS n_correct", "accuracy"
    )
    return fold_stats.withColumn(
        "mean_accuracy", folds.select(F.avg("accuracy")).scalar()
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L1 and L2 logistic models to convergence on all applicants, and return their standardised coefficients.

    `objective` is the summed log loss plus the penalty. The result is empty if only one class is present.
    """
    train = Catalog(spark, data_dir).train(spread=True)
    features = numeric_columns(train, NON_FEATURE_COLUMNS)
    penalties = ("l1", "l2")
    fits = []
    if min(class_counts(train, TARGET)):
        scaled = materialize(
            project(
                fit_fill_and_scale(train, features).transform(train),
                [*features, TARGET],
            )
        )
        fits = map_concurrently(
            lambda penalty: fit_to_convergence(scaled, features, TARGET, penalty),
            penalties,
        )
    rows = [
        (penalty, feature, coefficient, fit.objective)
        for penalty, fit in zip(penalties, fits)
        for feature, coefficient in {
            "intercept": fit.intercept,
            **fit.coefficients,
        }.items()
    ]
    return create_metadata_df(
        spark,
        rows,
        "penalty string, feature string, coefficient double, objective double",
    )


def balanced_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a logistic model with oversampling, score all applicants and write the `holdout_quality` report."""
    scores = materialize(
        Experiment.load(spark, data_dir).scores(
            replace(FAMILIES["logistic"], max_iter=50)
        )
    )
    Outputs(spark, out_dir).report(
        "holdout_quality", evaluate_predictions(scores.filter("holdout"))
    )
    return scores


def train_boosted(
    spark: SparkSession, data_dir: str, classifier: Boosted = PLAIN_BOOSTING
) -> DataFrame:
    """Fit boosted trees with the production hyperparameters and no class balancing, and score all applicants."""
    return Experiment.load(spark, data_dir).scores(classifier)


def train_boosted_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with the positive class weighted by the class ratio, and score all applicants."""
    experiment = Experiment.load(spark, data_dir)
    weight = class_counts(experiment.fitted, TARGET).majority_ratio
    return experiment.scores(FAMILIES["boosted_weighted"]).withColumn(
        "positive_weight", F.lit(weight)
    )


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest with balanced class weights, and score all applicants."""
    return Experiment.load(spark, data_dir).scores(FAMILIES["forest"])


def compare_model_families(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the four model families on one split, and save the one with the best holdout payoff as `best_model`."""
    experiment = Experiment.load(spark, data_dir)
    config = experiment.recipe
    train = experiment.fitted
    preprocessor = config.prepare(train, config.features)
    train_points, holdout = map_concurrently(
        materialize,
        [
            config.points(preprocessor.transform(train)),
            preprocessor.transform(experiment.holdout),
        ],
    )

    def fit_and_evaluate(
        training_set: TrainingSet, family: str
    ) -> tuple[PipelineModel, dict]:
        model = training_set.fit(FAMILIES[family])
        return model, evaluate_predictions(
            ModelParts.of(model).scorer.transform(holdout)
        )

    def fit_and_evaluate_families(
        oversample: bool,
    ) -> dict[str, tuple[PipelineModel, dict]]:
        training_set = config.from_points(train_points, oversample, preprocessor)
        families = [
            family
            for family, classifier in FAMILIES.items()
            if classifier.oversample == oversample
        ]
        return dict(
            zip(
                families,
                map_concurrently(partial(fit_and_evaluate, training_set), families),
            )
        )

    # Run both groups concurrently so families without oversampling do not wait for the nearest-neighbour search.
    base_results, oversampled_results = map_concurrently(
        fit_and_evaluate_families, [False, True]
    )
    results = {
        family: (base_results | oversampled_results)[family] for family in FAMILIES
    }
    best_family = max(
        sorted(results), key=lambda family: results[family][1]["business_score"]
    )
    Outputs(spark, out_dir).save_model("best_model", results[best_family][0])
    metric_names = ("n_rows", *metrics.OUTCOMES, "business_score", "auc")
    return create_metadata_df(
        spark,
        [
            (family, *map(stats.get, metric_names), family == best_family)
            for family, (_, stats) in results.items()
        ],
        "family string, n_holdout long, tn long, fp long, fn long, tp long, "
        "business_score double, auc double, is_best boolean",
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the oversampled logistic model's accuracy over three stratified folds of all applicants."""
    train = Catalog(spark, data_dir).train()
    return fold_accuracies(
        cross_predict(train, build_numeric_recipe(train), FAMILIES["logistic"])
    )


def grid_search_logistic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: SearchBudget = SearchBudget(),
) -> DataFrame:
    """Tune the logistic model's penalty, regularisation strength and iteration limit for accuracy, over two folds."""
    return tune(
        spark,
        data_dir,
        out_dir,
        FAMILIES["logistic"],
        LOGISTIC_CHOICES,
        budget,
        metrics.ACCURACY,
        folds=2,
    )


def grid_search_logistic_payoff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: SearchBudget = SearchBudget(),
) -> DataFrame:
    """Tune the oversampled logistic model's iteration limit for the business payoff."""
    return tune(
        spark,
        data_dir,
        out_dir,
        FAMILIES["logistic"],
        {"max_iter": [50, 100, 200]},
        budget,
    )


def grid_search_boosted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: SearchBudget = SearchBudget(),
) -> DataFrame:
    """Tune oversampled boosted trees for the business payoff."""
    return tune(spark, data_dir, out_dir, FAMILIES["boosted"], BOOSTED_CHOICES, budget)


def grid_search_boosted_weighted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: SearchBudget = SearchBudget(),
) -> DataFrame:
    """Tune class-weighted boosted trees for the business payoff."""
    choices = {
        "column_share": [0.5, 1.0],
        "learning_rate": [0.1, 0.01],
        "n_trees": [100, 200],
        "row_share": [0.8, 0.9],
    }
    return tune(spark, data_dir, out_dir, FAMILIES["boosted_weighted"], choices, budget)


def grid_search_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: SearchBudget = SearchBudget(concurrent_fits=3),
) -> DataFrame:
    """Tune the class-weighted random forest for the business payoff.

    Tasks hold statistics for every tree in a fit, so trees are trained in batches and concurrency is kept low.
    """
    choices = {"n_trees": [50, 100, 200, 500], "max_depth": [5, 10]}
    return tune(
        spark,
        data_dir,
        out_dir,
        replace(FAMILIES["forest"], grove_size=50),
        choices,
        budget,
    )


def tune(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    base: Classifier,
    choices: dict[str, Sequence],
    budget: SearchBudget = SearchBudget(),
    payoff: metrics.Payoff = BUSINESS_PAYOFF,
    folds: int = 3,
) -> DataFrame:
    """Run a grid search and return one row per hyperparameter combination with its `cv_score`.

    The best candidate is refitted, evaluated on the holdout set and saved as `best_model`.
    """
    experiment = Experiment.load(spark, data_dir)
    evaluator = metrics.PayoffEvaluator(payoff, TARGET)
    config = replace(experiment.recipe, max_rows=budget.rows_per_fit)
    grid = settings_grid(base, **choices)
    search = grid_search(
        experiment.fitted, config, grid, evaluator, folds, budget.concurrent_fits
    )
    Outputs(spark, out_dir).save_model("best_model", search.model)
    holdout = materialize(
        search.model.transform(experiment.holdout).select(*SCORE_COLUMNS)
    )
    holdout_results = {
        search.best: (True, evaluator.evaluate(holdout), compute_auc(holdout))
    }
    rows = [
        (
            *(getattr(candidate, name) for name in choices),
            score,
            *holdout_results.get(candidate, (False, None, None)),
        )
        for candidate, score in search.scores.items()
    ]
    spark_types = {str: "string", int: "int", float: "double"}
    param_schema = ", ".join(
        f"{name} {spark_types[type(values[0])]}" for name, values in choices.items()
    )
    result_schema = (
        "cv_score double, is_best boolean, holdout_score double, holdout_auc double"
    )
    return create_metadata_df(spark, rows, f"{param_schema}, {result_schema}")


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classifier: Classifier = PLAIN_BOOSTING,
) -> DataFrame:
    """Fit a classifier on all labelled applicants, save and reload it as `model`, and compare the test set scores."""
    splits = Catalog(spark, data_dir).sides()
    outputs = Outputs(spark, out_dir)
    fitted_model = build_numeric_recipe(splits["train"]).fit(
        splits["train"], classifier
    )
    outputs.save_model("model", fitted_model)
    before, after = (
        model.transform(splits["test"]).select(
            APPLICANT_ID, F.col("probability").alias(f"probability_{suffix}")
        )
        for suffix, model in (
            ("before", fitted_model),
            ("after", outputs.load_model("model")),
        )
    )
    comparison = before.join(after, APPLICANT_ID)
    return comparison.withColumn(
        "unchanged", F.expr("abs(probability_before - probability_after) <= 1e-12")
    )
