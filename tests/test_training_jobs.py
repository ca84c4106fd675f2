"""End-to-end tests for the training jobs, evaluated on held-out applicants."""

import math
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskframe.models.classifiers import Boosted
from riskframe.plans import dashboard_sql, experiments
from riskframe.plans.shared_sql import NUMERIC_COLUMNS
from tests.support import (
    compute_auc,
    read_pandas,
    run_sql,
    impute_and_standardise,
    tables_dir,
)

# Enough trees to learn the signal. The model family comparison covers the jobs' default of 100 trees.
SMALL_BOOSTED_MODEL = Boosted(oversample=True, n_trees=20)


def assert_valid_scores(scores: pd.DataFrame) -> None:
    labelled = scores[scores.target.notna()]
    holdout = scores[scores.holdout]
    assert scores.sk_id_curr.is_unique and scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert len(holdout) == math.ceil(len(labelled) / 5) and holdout.target.notna().all()
    assert compute_auc(holdout.target, holdout.probability) > 0.6


@pytest.mark.parametrize(
    "job",
    [
        experiments.balanced_logistic,
        experiments.train_forest,
        experiments.train_boosted_weighted,
    ],
)
def test_balanced_models_meet_minimum_recall(spark, small_dir, job):
    scores = job(spark, small_dir).toPandas()
    assert_valid_scores(scores)
    assert set(scores.sk_id_curr) == set(read_pandas(small_dir).sk_id_curr)
    assert scores.prediction[(scores.target == 1) & ~scores.holdout].mean() > 0.6
    if job is experiments.train_boosted_weighted:
        n_repaid, n_defaulted = scores.target[~scores.holdout].value_counts()
        assert set(scores.positive_weight) == {n_repaid / n_defaulted}


def test_balanced_logistic_meets_minimum_auc_on_30k_applicants(spark):
    holdout = (
        experiments.balanced_logistic(spark, tables_dir("sf0.1"))
        .where("holdout")
        .toPandas()
    )
    assert compute_auc(holdout.target, holdout.probability) > 0.75


def test_model_with_best_business_score_is_saved(spark, small_dir, outputs):
    metrics = (
        experiments.compare_model_families(spark, small_dir, outputs.root)
        .toPandas()
        .set_index("family")
    )
    assert (
        metrics[["tn", "fp", "fn", "tp"]].sum(axis=1) == metrics.n_holdout
    ).all() and (metrics.auc > 0.6).all()
    assert (
        metrics.business_score
        == (metrics.tn + metrics.tp + metrics.fp / 2) / metrics.n_holdout
    ).all()
    assert list(metrics.index[metrics.is_best]) == [metrics.business_score.idxmax()]
    rescored_df = outputs.load_model("best_model").transform(
        experiments.Experiment.load(spark, small_dir).holdout
    )
    assert (
        experiments.evaluate_predictions(rescored_df)["business_score"]
        == metrics.business_score.max()
    )


def test_boosted_model_trains_and_round_trips_through_storage(spark, small_dir):
    classifier = Boosted(n_trees=10)
    assert_valid_scores(
        experiments.train_boosted(spark, small_dir, classifier).toPandas()
    )
    scores = experiments.model_roundtrip(
        spark, small_dir, classifier=classifier
    ).toPandas()
    scored_applicants = read_pandas(small_dir, "application_test").merge(
        scores, how="outer", validate="1:1"
    )
    assert (
        scored_applicants.unchanged.all()
        and (
            scored_applicants.probability_before == scored_applicants.probability_after
        ).all()
    )
    assert scored_applicants.probability_after.corr(scored_applicants.ext_source_2) < 0


def test_logistic_coefficients_minimise_regularised_objective(spark, small_dir):
    train = read_pandas(small_dir)
    x = impute_and_standardise(train[NUMERIC_COLUMNS]).assign(intercept=1.0)
    for penalty, rows in (
        experiments.logistic_coefficients(spark, small_dir)
        .toPandas()
        .groupby("penalty")
    ):
        weights = rows.set_index("feature").coefficient[x.columns]
        slopes = weights[NUMERIC_COLUMNS]
        log_odds = x @ weights
        loss = (np.logaddexp(0, log_odds) - train.target * log_odds).sum()
        objective = loss + (
            slopes.abs().sum() if penalty == "l1" else slopes @ slopes / 2
        )
        assert rows.objective.tolist() == pytest.approx([objective] * len(rows))
        # By convex duality, any dual-feasible point gives a lower bound on the minimum. Its residuals must sum to zero.
        residuals = train.target - 1 / (1 + np.exp(-log_odds))
        residuals[residuals > 0] *= (
            -residuals[residuals < 0].sum() / residuals[residuals > 0].sum()
        )
        neg_gradient = residuals @ x[NUMERIC_COLUMNS]
        dual_probs = residuals.abs() / (
            max(1, neg_gradient.abs().max()) if penalty == "l1" else 1
        )
        entropy = -(
            dual_probs * np.log(dual_probs) + (1 - dual_probs) * np.log1p(-dual_probs)
        ).sum()
        assert objective <= 1.001 * (
            entropy - (0 if penalty == "l1" else neg_gradient @ neg_gradient / 2)
        )


def test_cross_validation_scores_every_real_applicant_once(spark, small_dir):
    folds = experiments.cross_validate(spark, small_dir).toPandas()
    train = read_pandas(small_dir)
    assert (folds.n_rows.sum(), folds.n_defaults.sum()) == (
        len(train),
        train.target.sum(),
    )
    assert (
        folds.accuracy == folds.n_correct / folds.n_rows
    ).all() and folds.accuracy.between(0.68, 0.88).all()
    assert folds.mean_accuracy.tolist() == pytest.approx([folds.accuracy.mean()] * 3)


def assert_forms_match_model(
    forms: pd.DataFrame, responses: pd.DataFrame, data_dir: str
) -> None:
    report = (
        run_sql(dashboard_sql.DASHBOARD_DECISION_REPORT, data_dir)
        .to_pandas()
        .set_index("request_id")
        .sort_index()
    )
    cohort_cols = ["id_client", "cohort_size", "cohort_mean"]
    decision_cols = ["probability", "decision"]
    pd.testing.assert_frame_equal(forms[cohort_cols], report[cohort_cols])
    pd.testing.assert_frame_equal(
        forms[decision_cols],
        responses.set_index("request_id").loc[forms.index, decision_cols],
    )

    contributions = forms.filter(like="contribution")
    np.testing.assert_allclose(
        1 / (1 + np.exp(-forms.base_value - contributions.sum(axis=1))),
        forms.probability,
    )
    assert (np.diff(contributions.iloc[:, :3].abs()) <= 0).all()
    too_high = forms[forms.amount_case == "too_high"]
    assert forms.amount_case.nunique() == 3 and too_high.index.equals(
        forms.excess_amount.dropna().index
    )
    assert all(
        f"{form.excess_amount:.2f}"[:-1] in form.message
        for form in too_high.itertuples()
    )
