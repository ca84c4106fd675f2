"""Tests for column operations, reshaping, joins, aggregations and duplicate detection."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators import columns, duplicates, joins, profiling, reshape, rollups
from riskframe.operators.encoding import Indicator
from riskframe.operators.range_totals import cumulative_sums_at_bounds
from tests.support import get_physical_plan, collect_sorted_rows


def test_select_rename_and_cast_columns(table):
    df = table(
        "id long, `a.b` double, flag boolean, word string", [(1, math.nan, True, "x")]
    )
    assert columns.numeric_columns(df, ["id"]) == [
        "a.b",
        "flag",
    ] and columns.text_columns(df) == ["word"]
    assert columns.project(df, [3, "a.b"]).columns == ["word", "a.b"]
    assert columns.prefix_columns(df, "p_", keep=["id"]).columns == [
        "id",
        "p_a.b",
        "p_flag",
        "p_word",
    ]
    assert columns.cast_columns(df, {"a.b": "float"}).dtypes[1] == ("a.b", "float")
    assert columns.nan_to_null(df).first() == (1, None, True, "x")


def test_align_schemas_produces_same_column_order(table):
    labelled_df = table("y int, a int, b int, c int", [])
    unlabelled_df = table("c int, d int, a int", [])
    train_df, test_df = columns.align_schemas(
        labelled_df, unlabelled_df, keep_left=["y"]
    )
    assert (train_df.columns, test_df.columns) == (["a", "c", "y"], ["a", "c"])


def test_unpivot_preserves_nulls_and_types(table):
    df = table("id int, n long, word string", [(1, None, " x"), (2, 5, None)])
    assert collect_sorted_rows(reshape.unpivot_mixed(df, ["n", "word"], ["id"])) == [
        (1, "n", None, None),
        (1, "word", None, " x"),
        (2, "n", 5, None),
        (2, "word", None, None),
    ]


def test_join_features_fills_nulls_only_in_aggregated_columns(table):
    history_df = table(
        "id int, kind string, debt double, credit double",
        [
            (1, "a", 100, 800),
            (1, "a", None, 800),
            (1, "b", 300, None),
            (1, None, None, 0),
            (2, None, 50, 0),
            (None, "a", 1, 1),
        ],
    )
    indicators = [Indicator("kind", level) for level in "abc"]
    features = {
        **rollups.mean_features(["debt"], "mean_"),
        "total": rollups.sum_expr("debt"),
        "ratio": rollups.ratio_of_sums_expr("debt", "credit"),
        "share_a": rollups.level_share_expr(indicators[0]),
        "kinds": rollups.distinct_level_count_expr(indicators),
    }
    applicants_df = table("id int, age int", [(1, 30), (2, 40), (3, None)])
    joined_df = joins.join_features(
        applicants_df, [rollups.aggregate_by_key(history_df, "id", features)], "id"
    )
    assert collect_sorted_rows(joined_df) == [
        (1, 30, 200, 400, 0.25, 0.5, 2),
        (2, 40, 50, 50, 0, 0, 0),
        (3, None, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 10), (1, 10), (2, 20), (None, 10)], (2, 1, 1, True)),
        ([(1, 10), (1, 11), (2, 20)], (3, 2, 1, False)),
        ([], (0, 0, 0, False)),
    ],
)
def test_key_fan_out(table, pairs, expected):
    assert (
        rollups.key_fan_out(table("a long, b long", pairs), "a", "b").first()
        == expected
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, table, many_tasks, no_broadcast
):
    requests_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1L WHEN 1 THEN id END AS client"
    )
    joined_df = joins.salted_lookup_join(
        requests_df,
        table("client long, score int", [(1, 10), (4, 40)]),
        ["client"],
        "id",
    )
    result = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result.id) == list(range(3000))
    assert result.score.value_counts().to_dict() == {10: 1001, 40: 1}
    assert result.task.value_counts().max() < 3000 / 5


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (50, False)])
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, no_broadcast, monkeypatch, max_bytes, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    df = spark.range(90).selectExpr("id % 9 AS team", "id")
    teams_df = spark.range(8).selectExpr("id AS team", "-id AS x")
    for joined_df in (
        df.join(joins.broadcast_if_small(teams_df), "team", "left"),
        joins.join_group_summary(df, teams_df, ["team"], "id"),
    ):
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert collect_sorted_rows(joined_df) == sorted(
            (n % 9, n, -(n % 9) if n % 9 < 8 else None) for n in range(90)
        )


def test_keep_and_exclude_ids_do_not_duplicate_rows(table):
    df = table("id int", [(1,), (2,)])
    ids_df = table("id int", [(1,), (1,), (None,), (9,)])
    assert collect_sorted_rows(joins.keep_ids(df, ids_df, "id")) == [(1,)]
    assert collect_sorted_rows(joins.exclude_ids(df, ids_df, "id")) == [(2,)]


def test_cumulative_sums_at_bounds_match_range_join(from_pandas, table, many_tasks):
    rng = np.random.default_rng(1)
    members = pd.DataFrame(
        {
            "team": rng.choice(["a", "a", "b"], 500),
            "age": rng.integers(20, 200, 500),
            "x": 2,
        }
    )
    bounds = [
        ("a", 0),
        ("a", 90),
        ("a", 90),
        ("b", int(members.age[members.team == "b"].min())),
        ("b", 999),
        ("c", 50),
    ]
    bounds_df = table("team string, age long", [*bounds, (None, 50), ("a", None)])
    totals_df = cumulative_sums_at_bounds(
        from_pandas(members), bounds_df, ["team"], "age", {"total": F.col("x")}
    )
    expected = {
        (team, age, members.x[(members.team == team) & (members.age <= age)].sum())
        for team, age in bounds
    }
    assert collect_sorted_rows(totals_df) == sorted(expected)


def test_explode_duplicates_excludes_first_occurrence(table):
    df = table(
        "a int, b string",
        [*[(1, None)] * 3, *[(None, None)] * 20_002, (1, "x"), (1, "X")],
    )
    duplicates_df = duplicates.explode_duplicates(duplicates.find_duplicate_rows(df))
    assert collect_sorted_rows(duplicates_df.groupBy("a", "b").count()) == [
        (None, None, 20_001),
        (1, None, 2),
    ]


@pytest.mark.parametrize("copies", [1, 2])
def test_duplicate_columns_must_match_in_type_and_row_values(table, copies):
    """When every row appears twice, the fingerprints cancel out, so only the verification scans distinguish columns."""
    rows = [(1, 1, 1, 1, 2, 2), (None, None, 2, 2, 1, 1)] * copies
    df = table("a double, b double, c int, d double, e double, f double", rows)
    assert duplicates.find_duplicate_columns(df) == {"b": "a", "f": "e"}


def test_profile_counts_distinct_ids_beyond_double_precision(table):
    ids_df = table("id long, gap double", [(2**60, None), (2**60 + 1, None)])
    tables = {"ids": ids_df, "empty": table("word string", [])}
    profile_df = profiling.describe_tables(tables).select(
        "column_name", "n_rows", "n_nulls", "n_distinct", "median"
    )
    assert collect_sorted_rows(profile_df) == [
        ("gap", 2, 2, 0, None),
        ("id", 2, 0, 2, 2.0**60),
        ("word", 0, 0, 0, None),
    ]


def test_mode_breaks_ties_by_smallest_value(table):
    df = table(
        "n int, word string, gap int",
        [(3, "a", None), (3, "a", None), (1, "B", None), (1, "B", None)],
    )
    modes_df = profiling.profile_values(df, df.columns).select(
        "column_name", "number_mode", "text_mode", "mode_count"
    )
    assert collect_sorted_rows(modes_df) == [
        ("gap", None, None, 0),
        ("n", 1, None, 2),
        ("word", None, "B", 2),
    ]


def test_null_summary(table):
    df = table(
        "a int, b string, c int", [(1, "", None), (None, None, None), (2, None, None)]
    )
    assert profiling.null_summary(df).first() == (3, 3, 6, 3, 1, 1)
