"""Tests for the filter that checks nearly every distinct value against the quantile boundaries of all bin counts."""

import re
from functools import reduce
from operator import or_

import pytest

from riskframe.operators.evidence import MAX_BINS
from riskframe.operators.quantiles import (
    compute_quantile_boundaries,
    is_near_quantile_boundary,
)

BIN_COUNTS = range(2, MAX_BINS + 1)


@pytest.mark.parametrize("parts", [BIN_COUNTS, [4, 2, 4, 3]])
def test_combined_filter_matches_union_of_individual_filters(spark, parts):
    count_exprs = (
        "id % 200 + 1 AS n_values",
        "id div 200 % 200 AS rows_before",
        "id div 40000 + 1 AS n_rows",
    )
    counts_df = (
        spark.range(120_000)
        .selectExpr(*count_exprs)
        .filter("rows_before + n_rows <= n_values")
    )
    union_filter = reduce(
        or_, (is_near_quantile_boundary([n_bins]) for n_bins in parts)
    )
    results = (
        counts_df.select(is_near_quantile_boundary(parts), union_filter)
        .distinct()
        .collect()
    )
    assert set(results) == {(False, False), (True, True)}


def test_codegen_for_all_bin_counts_stays_within_jit_limit(spark, monkeypatch, capsys):
    input_df = spark.range(500).selectExpr("sin(id) AS x")

    def to_arrow_spy(df, original_to_arrow=type(input_df).toArrow):
        arrow_table = original_to_arrow(df)
        df.explain("codegen")
        return arrow_table

    monkeypatch.setattr(type(input_df), "toArrow", to_arrow_spy)
    compute_quantile_boundaries(input_df, ["x"], BIN_COUNTS)
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
