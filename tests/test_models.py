"""Tests for metrics, training, tuning and feature attribution on synthetic data with a known signal."""

import math
from dataclasses import replace
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from riskframe.models.attributions import tree_attributions
from riskframe.models.classifiers import Boosted, Forest, Logistic
from riskframe.models.converged_logistic import fit_to_convergence
from riskframe.models.scorecard import Scorecard
from riskframe.models.training import ModelParts, TrainingConfig
from riskframe.models.trees import TreeEnsemble, export_trees
from riskframe.operators import metrics
from riskframe.operators.sampling import with_folds
from tests.support import compute_auc, collect_sorted_rows, impute_and_standardise

FEATURES = ["up", "down", "noise"]
RECIPE = TrainingConfig("id", "y", FEATURES)


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(900, 3)), columns=FEATURES).assign(
        id=range(900)
    )
    pdf["y"] = (2 * pdf.up - 1.5 * pdf.down + rng.logistic(size=900) > 3).astype(
        "int32"
    )
    return pdf.assign(noise=pdf.noise.where(rng.random(900) > 0.2))


@pytest.fixture(scope="module")
def rows(from_pandas, planted):
    return from_pandas(planted)


@pytest.fixture(scope="module")
def training(rows):
    return RECIPE.training_set(rows, oversample=False)


def test_classification_metrics_and_payoffs(table):
    scored_df = table(
        "y int, prediction int", [(0, 0)] * 4 + [(0, 1)] * 3 + [(1, 0)] + [(1, 1)] * 2
    )
    counts_df = metrics.confusion_counts(scored_df, "y")
    assert tuple(metrics.with_rates(counts_df).first()) == pytest.approx(
        (10, 4, 3, 1, 2, 0.6, 0.4, 2 / 3, 0.5)
    )
    scores = {
        name: metrics.PayoffEvaluator(payoff, "y").evaluate(scored_df)
        for name, payoff in metrics.PAYOFFS.items()
    }
    assert scores == {"training": 0.75, "serving": 0.425}


def test_metrics_handle_empty_input(table):
    scored_df = table("y int, prediction int, probability double", [])
    counts_df = metrics.confusion_counts(scored_df, "y")
    assert set(metrics.with_rates(counts_df).first()) == {0}
    assert collect_sorted_rows(metrics.confusion_cells(counts_df, "y")) == [
        (0, 0, 0),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 0),
    ]
    assert metrics.threshold_sweep(scored_df, "y", metrics.PAYOFFS).count() == 198
    assert metrics.exact_auc(scored_df, "probability", "y").first() == (0, 0, None)


def test_probability_equal_to_threshold_is_predicted_negative(table):
    scored_df = table(
        "y int, probability double", [(1, percent / 100) for percent in range(101)]
    )
    sweep_df = metrics.threshold_sweep(scored_df, "y", {"accuracy": metrics.ACCURACY})
    assert collect_sorted_rows(
        sweep_df.select("threshold_percent", "tp", "is_best")
    ) == [(t, 100 - t, t == 1) for t in range(1, 100)]


def test_auc_counts_tied_scores_as_half(table, many_tasks):
    scored_df = table("y int, score int", [(0, 1), (0, 2), (1, 2), (1, 3), (0, 4)])
    assert metrics.exact_auc(scored_df, "score", "y").first() == (2, 3, 3.5 / 6)


def test_scorecard_handles_nulls_and_extreme_values(table):
    terms = [("intercept", 0, 1, -1), ("a", 1, 0.001, 2), ("b", 0, 0.001, -2)]
    scorecard = Scorecard.from_table(
        table("feature string, center double, spread double, weight double", terms)
    )
    scored_pdf = scorecard.transform(
        table("a double, b double", [(None, None), (1e308, 1e308), (1e308, None)])
    ).toPandas()
    assert scored_pdf.probability.tolist() == pytest.approx([1 / (1 + math.e), 0.5, 1])
    assert scored_pdf.prediction.tolist() == [0, 0, 1]
    with pytest.raises(ValueError, match=r"lack model features: \['b'\]"):
        scorecard.transform(table("a double", []))
    with pytest.raises(ValueError, match="intercept"):
        Scorecard.from_table(
            table(
                "feature string, center double, spread double, weight double", terms[1:]
            )
        )


def test_scorecard_supports_large_number_of_terms(spark):
    terms = {f"x{i}": [0.0, 1.0, 0.001] for i in range(1500)}
    ones_df = spark.range(1, 2).selectExpr(*(f"id AS {name}" for name in terms))
    assert Scorecard({"intercept": 0.0, "terms": terms}).transform(ones_df).select(
        "z"
    ).first().z == pytest.approx(1.5)


def test_max_rows_limits_training_set_to_exact_size(rows):
    assert (
        replace(RECIPE, max_rows=250).training_set(rows, oversample=False).rows.count()
        == 250
    )


def test_fit_is_independent_of_parallelism(spark, monkeypatch):
    df = spark.range(5000).selectExpr(
        "id", "sin(id) AS x", "int(sin(id) + cos(7 * id) > 1) AS y"
    )
    probabilities = []
    for parallelism in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        model = TrainingConfig("id", "y", ["x"]).fit(
            df.repartition(parallelism), Forest(n_trees=3)
        )
        probabilities.append(model.transform(df).toPandas().probability)
    np.testing.assert_allclose(*probabilities, atol=1e-12)


def test_min_gain_prunes_splits(training):
    unpruned, pruned = (
        training.fit_classifier(Boosted(n_trees=6, min_gain=gain)) for gain in (0, 1)
    )
    assert pruned.totalNumNodes < unpruned.totalNumNodes


def test_oversampling_applies_only_during_training(rows, planted):
    balanced_set = RECIPE.training_set(rows, oversample=True)
    majority_count = (planted.y == 0).sum()
    assert collect_sorted_rows(balanced_set.rows.groupBy("label").count()) == [
        (0, majority_count),
        (1, majority_count),
    ]
    scored_pdf = balanced_set.fit(Logistic()).transform(rows).toPandas()
    assert sorted(scored_pdf.id) == planted.id.tolist()
    assert (
        compute_auc(scored_pdf.y, scored_pdf.probability) > 0.85
        and scored_pdf.prediction[scored_pdf.y == 1].mean() > 0.75
    )


def test_model_is_unaffected_by_row_order_and_save_load(rows, training, outputs):
    classifier = Boosted(n_trees=3)
    outputs.save_model(
        "model", RECIPE.fit(rows.orderBy("down").repartition(5), classifier)
    )
    models = training.fit(classifier), outputs.load_model("model")
    expected, actual = (model.transform(rows).toPandas() for model in models)
    np.testing.assert_allclose(expected.probability, actual.probability, atol=1e-12)


def test_fit_handles_single_class(rows):
    single_class_set = RECIPE.training_set(rows.where("y = 0"), oversample=True)
    for classifier in (
        Logistic(),
        Boosted(n_trees=2, positive_weight=None),
        Forest(n_trees=2),
    ):
        assert collect_sorted_rows(
            single_class_set.fit(classifier)
            .transform(rows)
            .select("prediction")
            .distinct()
        ) == [(0,)]


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_converged_coefficients_are_optimal(from_pandas, planted, training, penalty):
    x = impute_and_standardise(planted[FEATURES]).assign(flat=0.0)
    fit = fit_to_convergence(
        from_pandas(x.assign(y=planted.y)),
        list(x),
        "y",
        penalty,
        c=0.05,
        tolerance=1e-12,
    )
    weights = np.array(list(fit.coefficients.values()))
    errors = 1 / (1 + np.exp(-(x @ weights + fit.intercept))) - planted.y
    neg_loss_grad = -0.05 * (errors @ x).to_numpy()
    penalty_grad = (
        weights
        if penalty == "l2"
        else np.where(weights == 0, np.clip(neg_loss_grad, -1, 1), np.sign(weights))
    )
    np.testing.assert_allclose(
        [*neg_loss_grad, errors.sum()], [*penalty_grad, 0], atol=1e-3
    )
    assert fit.coefficients["flat"] == 0
    mllib_weights = training.fit_classifier(
        Logistic(penalty=penalty, c=0.05)
    ).coefficients
    np.testing.assert_allclose(mllib_weights, weights[:3], atol=1e-3)


def test_exported_trees_match_mllib_predictions(rows, training):
    for classifier, to_probability in (
        (Boosted(n_trees=4), lambda values: 1 / (1 + np.exp(-values.sum(axis=1)))),
        (Forest(n_trees=6), lambda values: values.mean(axis=1)),
    ):
        model = training.fit(classifier)
        scored_pdf = model.transform(rows).toPandas()
        tree_outputs = export_trees(ModelParts.of(model).classifier).tree_values(
            scored_pdf[FEATURES].to_numpy()
        )
        np.testing.assert_allclose(
            to_probability(tree_outputs), scored_pdf.probability, atol=1e-12
        )


def test_truncated_ensemble_matches_smaller_fit(training):
    smaller = Boosted(n_trees=3, learning_rate=0.9)
    larger = Boosted(n_trees=6, learning_rate=0.9)
    assert smaller.host([smaller, larger]) == larger
    truncated_model = smaller.part_of(export_trees(training.fit_classifier(larger)))
    models = truncated_model, training.fit_classifier(smaller)
    actual_df, expected_df = (
        model.transform(training.rows).select("id", "prediction") for model in models
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def compute_expected_value(
    trees: TreeEnsemble, node: int, row: np.ndarray, known_features: set[int]
) -> float:
    """Return a tree's expected output given the known features, weighting other splits by node cover."""
    left = trees.left[node]
    right = trees.right[node]
    feature = trees.feature[node]
    if left == node:
        return trees.value[node]
    if feature in known_features:
        return compute_expected_value(
            trees,
            left if row[feature] <= trees.threshold[node] else right,
            row,
            known_features,
        )
    child_values = [
        compute_expected_value(trees, child, row, known_features)
        for child in (left, right)
    ]
    return np.average(child_values, weights=trees.cover[[left, right]])


def test_tree_attributions_match_exact_shapley_values(rows, training):
    model = training.fit(Boosted(n_trees=3))
    trees = export_trees(ModelParts.of(model).classifier)
    scored_df = model.transform(rows.where("id < 10"))
    actual = (
        tree_attributions(scored_df, trees, FEATURES, ["id", "probability"])
        .orderBy("id")
        .toPandas()
    )
    expected = np.zeros((10, 3))
    for row_idx, row in enumerate(
        scored_df.orderBy("id").toPandas()[FEATURES].to_numpy()
    ):
        for order in map(list, permutations(range(3))):
            coalition_values = [
                sum(
                    compute_expected_value(trees, root, row, set(order[:n]))
                    for root in trees.roots
                )
                for n in range(4)
            ]
            expected[row_idx, order] += np.diff(coalition_values) / 6
    np.testing.assert_allclose(actual[FEATURES], expected, atol=1e-12)
    np.testing.assert_allclose(
        1 / (1 + np.exp(-actual.base_value - expected.sum(axis=1))), actual.probability
    )
