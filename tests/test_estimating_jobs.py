"""Tests for approximate and randomised jobs, checked against brute-force results on the credit tables."""

import numpy as np
import pandas as pd
import pytest

from riskframe.plans import explanations, exploration, profiles, resampling
from riskframe.plans.shared_sql import NUMERIC_COLUMNS
from riskframe.sources.catalog import CREDIT_TABLES
from tests.support import pairwise_distances, read_pandas, impute_and_standardise


@pytest.fixture(scope="module")
def train(small_dir) -> pd.DataFrame:
    return read_pandas(small_dir).set_index("sk_id_curr").sort_index()


@pytest.fixture(scope="module")
def tables(small_dir) -> dict[str, pd.DataFrame]:
    return {name: read_pandas(small_dir, name) for name in CREDIT_TABLES}


def assert_approx_quantile(
    values: pd.Series, estimate: float, probability: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (probability + 0.001) * values.count() + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * values.count() - 1


def test_approximate_quartiles(spark, small_dir, tables):
    estimates = profiles.approx_quartiles(spark, small_dir).collect()
    numeric_columns = [
        name for table in tables.values() for name in table.select_dtypes("number")
    ]
    assert len(estimates) == sum(
        not name.startswith("sk_id") for name in numeric_columns
    )
    for row in estimates:
        values = tables[row.table_name][row.column_name]
        assert (row.n_values, row.min_value, row.max_value) == (
            values.count(),
            values.min(),
            values.max(),
        )
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_approx_quantile(values, estimate, probability)


def test_approximate_cardinality(spark, small_dir, tables):
    estimates = profiles.approx_cardinality(spark, small_dir).collect()
    assert len(estimates) == sum(table.shape[1] for table in tables.values())
    for row in estimates:
        values = tables[row.table_name][row.column_name]
        assert (row.n_values, row.n_distinct) == (
            values.count(),
            pytest.approx(values.nunique(), rel=0.05, abs=2),
        )


def test_sampled_applicants_match_source_rows(spark, small_dir, train):
    sample = (
        exploration.sample_applicants(spark, small_dir)
        .toPandas()
        .set_index("sk_id_curr")
        .drop(columns="draw")
    )
    assert len(sample) == 1000
    pd.testing.assert_frame_equal(sample, train.loc[sample.index, sample.columns])


def test_holdout_split_is_independent_of_label_and_id(spark, small_dir, outputs):
    split = resampling.train_holdout_split(spark, small_dir, outputs.root).toPandas()
    for group_key in (split.target, split.sk_id_curr > split.sk_id_curr.median()):
        holdout_stats = split.holdout.groupby(group_key).agg(["mean", "size"])
        assert (
            (holdout_stats["mean"] - 0.2).abs() < 2 / np.sqrt(holdout_stats["size"])
        ).all()
    for split_name, mask in {"fit": ~split.holdout, "holdout": split.holdout}.items():
        features, labels = (
            outputs.read(f"{split_name}_{kind}").toPandas()
            for kind in ("features", "labels")
        )
        assert (
            set(features.sk_id_curr)
            == set(labels.sk_id_curr)
            == set(split.sk_id_curr[mask])
        )
        assert "target" not in features


def test_stratified_folds_preserve_default_rate(spark, small_dir):
    folds = resampling.stratified_folds(spark, small_dir).toPandas()
    sizes = pd.crosstab(folds.target, folds.fold)
    assert (
        list(sizes.columns) == [1, 2, 3] and np.ptp(sizes.to_numpy(), axis=1).max() <= 1
    )


def test_minority_neighbours_approximate_exact_knn(spark, small_dir, train):
    neighbours = (
        resampling.minority_neighbours(spark, small_dir)
        .toPandas()
        .sort_values(["sk_id_curr", "place"])
    )
    distances = pairwise_distances(
        impute_and_standardise(train[NUMERIC_COLUMNS])[train.target == 1]
    )
    query_idx, neighbour_idx = map(
        distances.index.get_indexer, (neighbours.sk_id_curr, neighbours.neighbour_id)
    )
    assert neighbours.place.tolist() == [1, 2, 3, 4, 5] * len(distances)
    np.testing.assert_allclose(
        neighbours.distance, distances.to_numpy()[query_idx, neighbour_idx], rtol=1e-9
    )
    assert (
        neighbours.distance <= 1.15 * np.sort(distances)[query_idx, 4]
    ).mean() >= 0.9


def test_local_explanation_weight_signs_match_scorecard(spark, small_dir, train):
    result = explanations.local_explanations(spark, small_dir).toPandas()
    test = read_pandas(small_dir, "application_test").set_index("sk_id_curr")
    terms = (
        read_pandas(small_dir, "served_model").set_index("feature").drop("intercept")
    )
    assert (
        len(result)
        == len(terms)
        * test.index.isin(read_pandas(small_dir, "score_requests").id_client).sum()
    )
    sign_matches = []
    for feature, rows in result.groupby("feature"):
        center, scale, weight = terms.loc[feature]
        values = train[feature].fillna(center)
        edges = np.unique(values.quantile([0.25, 0.5, 0.75]))
        assert (
            rows.bin.tolist()
            == np.searchsorted(
                edges, test[feature].fillna(center)[rows.sk_id_curr]
            ).tolist()
        )
        contributions = weight * (values - center) / scale
        bins = np.searchsorted(edges, values)
        for bin_idx, weights in rows.weight.groupby(rows.bin):
            bin_effect = (
                contributions[bins == bin_idx].mean()
                - contributions[bins != bin_idx].mean()
            )
            if abs(bin_effect) > 0.2:
                sign_matches += list(np.sign(weights) == np.sign(bin_effect))
    assert np.mean(sign_matches) >= 0.95
