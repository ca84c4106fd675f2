"""Tests for running totals, quantiles and random splits, checked against pandas and NumPy."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.operators import quantiles, ranking, sampling
from tests.support import get_physical_plan, collect_sorted_rows


def test_running_totals_accumulate_across_partitions(from_pandas, many_tasks):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "team": rng.choice(
                np.array(["hot", "a", "z", None]), 900, p=[0.6, 0.01, 0.09, 0.3]
            ),
            "at": rng.permutation(900),
            "x": np.where(rng.random(900) < 0.2, np.nan, rng.integers(-5, 9, 900)),
        }
    ).sort_values("at", ignore_index=True)
    result = (
        ranking.with_running_totals(from_pandas(pdf), ["team"], ["at"], ["x"])
        .toPandas()
        .sort_values("at")
    )
    x_by_team = pdf.x.fillna(0).groupby(pdf.team, dropna=False)
    assert result.x_through.tolist() == x_by_team.cumsum().tolist()
    assert result.x_total.tolist() == x_by_team.transform("sum").tolist()


def test_row_numbers_are_consecutive_and_use_partitioned_window(spark, many_tasks):
    numbered_df = ranking.with_row_numbers(
        spark.range(0, 3000, 3).repartition(5), [], ["id"]
    )
    assert collect_sorted_rows(numbered_df) == [
        (3 * n, n + 1, 1000) for n in range(1000)
    ]
    assert "windowspecdefinition(_slice" in get_physical_plan(numbered_df)
    assert ranking.with_row_numbers(spark.range(0), [], ["id"]).count() == 0


def test_top_k_limits_rows_before_shuffle(spark):
    top_df = ranking.top_k(
        spark.range(100).selectExpr("id % 2 AS team", "id"), ["team"], ["id"], 2
    )
    assert collect_sorted_rows(top_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "WindowGroupLimit" in get_physical_plan(top_df)


def test_leading_rows_sorts_nulls_last(table):
    assert ranking.leading_rows(
        table("x int", [(None,), (2,), (1,)]), ["x"], 2
    ).collect() == [(1,), (2,)]


VALUE_STRATEGY = st.one_of(
    st.none(), st.sampled_from([0.0, -0.0, 1.0, 365243.0]), st.floats(-1e12, 1e12)
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(VALUE_STRATEGY, VALUE_STRATEGY, VALUE_STRATEGY), max_size=40
    ),
    parts=st.integers(1, 10),
)
def test_quantiles_match_numpy(table, rows, parts):
    actual = quantiles.column_quantiles(
        table("a double, b double, c double", rows), ["a", "b", "c"], parts
    )
    for column_idx, name in enumerate("abc"):
        values = [row[column_idx] for row in rows if row[column_idx] is not None]
        if values:
            expected = np.quantile(values, np.arange(parts + 1) / parts)
            assert actual[name] == pytest.approx(
                expected, abs=1e-12 * max(map(abs, values))
            )
        else:
            assert name not in actual


def test_quantiles_are_exact_for_tightly_clustered_values(spark):
    """Force extra passes: too many values share their leading bits for one pass to resolve, and a third are tied."""
    df = spark.range(300_001).selectExpr(
        "1e15D + id AS narrow", "IF(id % 3 = 0, -1D, -1 - id * 1e-13D) AS tied"
    )
    pdf = df.toPandas()
    actual = quantiles.column_quantiles(df, df.columns, 4)
    assert actual == {name: np.sort(pdf[name])[::75_000].tolist() for name in pdf}


def test_quantile_boundaries_are_compact_with_exact_cumulative_counts(spark):
    df = spark.range(200_000).selectExpr("sqrt(id) AS x", "int(id % 10 = 0) AS y")
    boundaries = quantiles.compute_quantile_boundaries(df, ["x"], [10], "y").toPandas()
    assert len(boundaries) < 50
    assert (boundaries.rows_before == np.rint(boundaries.value**2)).all()
    assert (boundaries.events_before == np.ceil(boundaries.rows_before / 10)).all()


@pytest.mark.parametrize(
    ("size", "share"),
    [(0, Fraction(1, 5)), (1, Fraction(1, 5)), (1001, Fraction(3, 10))],
)
def test_holdout_has_exact_size(spark, size, share):
    assert sampling.with_holdout(spark.range(size), "id", share).where(
        "holdout"
    ).count() == math.ceil(size * share)


def test_splits_are_independent_of_row_order_and_partitioning(spark, many_tasks):
    df = spark.range(1000).selectExpr("id", "int(id % 11 = 0) AS y")
    shuffled_df = df.orderBy(df.id.desc()).repartition(7)
    for split_fn in (
        lambda input_df: sampling.with_holdout(input_df, "id"),
        lambda input_df: sampling.with_folds(input_df, "id", "y", 3),
        lambda input_df: sampling.sample_rows(input_df, "id", 50, seed=1),
    ):
        assert collect_sorted_rows(split_fn(df)) == collect_sorted_rows(
            split_fn(shuffled_df)
        )


def test_folds_are_balanced_within_each_class(spark):
    folds = sampling.with_folds(
        spark.range(103).selectExpr("id", "int(id < 5) AS y"), "id", "y", 3
    ).toPandas()
    assert pd.crosstab(folds.y, folds.fold).to_numpy().tolist() == [
        [33, 33, 32],
        [2, 2, 1],
    ]


def test_sample_has_exact_size_and_is_uniform(spark):
    sample = sampling.sample_rows(spark.range(20_000), "id", 1000, seed=1).toPandas()
    assert sorted(sample.draw) == list(range(1, 1001)) and sample.id.is_unique
    assert (sample.id // 2000).value_counts().between(55, 145).all()
    assert sampling.sample_rows(spark.range(7), "id", 1000, seed=1).count() == 7
