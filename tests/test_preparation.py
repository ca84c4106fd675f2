"""Tests for encoding, imputation, scaling, nearest-neighbour search and oversampling."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskframe.operators import encoding, imputation, scaling
from riskframe.operators.matrices import to_arrays
from riskframe.operators.neighbours import find_nearest_neighbours
from riskframe.operators.oversampling import synthesize_minority
from riskframe.operators.profiling import ClassCounts, class_counts
from riskframe.plans.shared_sql import NUMERIC_COLUMNS
from riskframe.sources.storage import materialize
from tests.rough_tables import EDGE_CASE_LEVELS
from tests.support import (
    pairwise_distances,
    read_pandas,
    collect_sorted_rows,
    impute_and_standardise,
)


def test_one_hot_encodes_null_reference_and_unseen_levels_as_zeros(table):
    encoder = encoding.fit_one_hot(
        table("x string", [("b",), ("a",), (None,), ("C",)]), ["x"]
    )
    encoded_df = encoder.transform(
        table("x string", [("a",), ("b",), ("C",), (None,), ("new",)])
    )
    assert encoder.feature_names(encoded_df.columns) == ["x_a", "x_b"]
    assert encoded_df.collect() == [(1, 0), (0, 1), (0, 0), (0, 0), (0, 0)]


def test_one_hot_column_names_do_not_collide_for_similar_levels(table, outputs):
    levels = [*EDGE_CASE_LEVELS, "Closed", "", "x" * 500, "x" * 501]
    df = table("x string", [(level,) for level in levels])
    stored_pdf = outputs.write(
        "wide", encoding.fit_one_hot(df, ["x"], drop_first=False).transform(df)
    ).toPandas()
    assert stored_pdf.shape == (len(levels), len(levels))
    assert (stored_pdf.sum(axis=0) == 1).all() and (stored_pdf.sum(axis=1) == 1).all()


def test_collect_levels_rejects_high_cardinality_columns(spark):
    with pytest.raises(ValueError, match="group rare levels"):
        encoding.collect_levels(
            spark.range(encoding.MAX_LEVELS + 1).selectExpr("string(id) AS x"), ["x"]
        )


def test_invalid_ordinal_levels_are_flagged_and_reported(table):
    df = table("id int, size string", [(1, "L"), (2, "l"), (3, None)])
    level_orders = {"size": ["S", "L"]}
    assert collect_sorted_rows(encoding.encode_ordinals(df, level_orders)) == [
        (1, 1, False),
        (2, None, True),
        (3, None, True),
    ]
    assert collect_sorted_rows(
        encoding.find_invalid_levels(df, level_orders, ["id"])
    ) == [(2, "size", "l"), (3, "size", None)]


def test_mode_imputer_preserves_types_and_skips_high_cardinality_columns(table):
    df = table(
        "n int, word string, varied long",
        [(3, "b", 1), (1, "a", 2), (None, None, 3), (None, None, None)],
    )
    imputed_df = imputation.fit_mode_imputer(df, df.columns, max_values=2).transform(df)
    assert imputed_df.dtypes == df.dtypes and imputed_df.collect()[-1] == (1, "a", None)


def test_scaler_uses_population_standard_deviation(table):
    df = table(
        "x int, flat double, gap double",
        [(1, 0.1, None), (2, 0.1, None), (3, 0.1, None), (None, None, None)],
    )
    scaled_rows = scaling.fit_scaler(df, df.columns).transform(df).collect()
    assert scaled_rows == [
        (pytest.approx(x), 0, None) for x in (-(1.5**0.5), 0, 1.5**0.5)
    ] + [(None, None, None)]
    assert scaling.fit_fill_and_scale(df, df.columns).transform(df).collect()[-1] == (
        0,
        0,
        0,
    )


def test_knn_is_exact_for_small_input(table):
    points_df = table(
        "id long, vector array<double>", [(1, [0, 0]), (2, [3, 4]), (3, [-3, -4])]
    )
    assert collect_sorted_rows(find_nearest_neighbours(points_df, 5)) == [
        *[(1, 1, 2, 5), (1, 2, 3, 5)],
        *[(2, 1, 1, 5), (2, 2, 3, 10)],
        *[(3, 1, 1, 5), (3, 2, 2, 10)],
    ]
    assert find_nearest_neighbours(points_df.where("id = 1"), 5).count() == 0


def test_blocked_knn_has_high_recall_with_many_duplicate_vectors(table):
    vectors = np.r_[
        np.random.default_rng(4).normal(size=(2000, 7)), np.zeros((1000, 7))
    ]
    points_df = table("id long, vector array<double>", enumerate(vectors.tolist()))
    neighbours = find_nearest_neighbours(points_df, 5, block_rows=256).toPandas()
    distances = pairwise_distances(pd.DataFrame(vectors)).to_numpy()
    assert (
        len(neighbours) == 15_000
        and not neighbours.duplicated(["id", "neighbour_id"]).any()
    )
    np.testing.assert_allclose(
        neighbours.distance, distances[neighbours.id, neighbours.neighbour_id]
    )
    assert (
        neighbours.distance <= np.sort(distances)[neighbours.id, 4] + 1e-12
    ).mean() > 0.95


def test_knn_has_high_recall_on_large_high_dimensional_input(spark, small_dir):
    # Generate synthetic defaulters by sampling each column independently from the real defaulters.
    defaulters = impute_and_standardise(read_pandas(small_dir)[NUMERIC_COLUMNS])[
        read_pandas(small_dir).target == 1
    ]
    rng = np.random.default_rng(7)
    vectors = np.column_stack(
        [rng.choice(defaulters[name], 25_000) for name in NUMERIC_COLUMNS]
    )
    points_df = spark.createDataFrame(
        pa.table({"id": np.arange(25_000), "vector": to_arrays(vectors)})
    )
    neighbours = (
        find_nearest_neighbours(materialize(points_df), 5).where("id < 300").toPandas()
    )
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
            for vector in vectors[:300]
        ]
    )
    assert (
        vectors.shape[1] == 104
        and len(neighbours) == 1500
        and (neighbours.distance <= kth_distances[neighbours.id] + 1e-9).mean() >= 0.9
    )


def test_oversampling_draws_evenly_from_small_minority_class(table):
    rows = [(n, 1, [9.0]) for n in range(3, 503)] + [(1, 0, [0.0]), (2, 0, [1.0])]
    points_df = table("id long, label int, vector array<double>", rows)
    synthetic = synthesize_minority(
        points_df, class_counts(points_df, "label")
    ).toPandas()
    assert sorted(synthetic.synthetic_no) == list(range(1, 499)) and set(
        synthetic.label
    ) == {0}
    assert synthetic.base_id.value_counts().to_dict() == {1: 249, 2: 249}
    expected = np.where(synthetic.base_id == 1, synthetic.u, 1 - synthetic.u)
    np.testing.assert_allclose(np.concatenate(synthetic.vector), expected)


@pytest.mark.parametrize(
    "classes", [ClassCounts(9, 1), ClassCounts(5, 5), ClassCounts(0, 0)]
)
def test_oversampling_requires_two_minority_rows_and_class_imbalance(table, classes):
    assert (
        synthesize_minority(
            table("id long, label int, vector array<double>", []), classes
        ).count()
        == 0
    )
