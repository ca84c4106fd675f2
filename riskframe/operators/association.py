"""Measures of association between columns: Pearson, Spearman, chi-square and Cramér's V."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import sql_array, literal, quote
from riskframe.operators.matrices import summarize_blocks
from riskframe.operators.ranking import with_running_totals
from riskframe.operators.reshape import (
    create_column_names_df,
    unpivot_numeric,
    create_metadata_df,
)
from riskframe.sources.storage import materialize

_PAIR_SUMS = ("sum_a", "sum_b", "squares_a", "squares_b", "products")
_PAIR_SCHEMA = "a long, b long, n_rows long, " + ", ".join(
    f"{name} double" for name in (*_PAIR_SUMS, "low_a", "low_b", "high_a", "high_b")
)


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_rows` and Pearson's `r` for every ordered pair `col_a`, `col_b`, over rows where both are non-null.

    MLlib's correlation does not support pairwise deletion of nulls, so each task computes the sums for all pairs
    with a few matrix products. Values are centred on the approximate median for numerical stability.
    `r` is null when either column is constant over the pair's complete rows.
    """
    medians = df.approxQuantile(
        [quote(name) for name in columns], [0.5], relativeError=0.05
    )
    centres = np.array([median[0] if median else 0.0 for median in medians])
    sum_exprs = [f"sum({name}) AS {name}" for name in ("n_rows", *_PAIR_SUMS)]
    both_vary = "min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"
    partial_sums_df = summarize_blocks(
        df, columns, partial(_pair_sums, centres=centres), _PAIR_SCHEMA
    )
    norm_a, norm_b = (
        f"sqrt(squares_{side} - sum_{side} * sum_{side} / n_rows)" for side in "ab"
    )
    r = f"nanvl(try_divide(products - sum_a * sum_b / n_rows, {norm_a} * {norm_b}), NULL)"
    names_sql = sql_array(map(literal, columns))
    return (
        partial_sums_df.groupBy("a", "b")
        .agg(*map(F.expr, (*sum_exprs, both_vary)))
        .selectExpr(
            f"{names_sql}[a] AS col_a",
            f"{names_sql}[b] AS col_b",
            "n_rows",
            f"IF(both_vary, {r}, NULL) AS r",
        )
        .withColumn("r", F.expr("r / greatest(abs(r), 1)"))
    )


def _pair_sums(block: np.ndarray, centres: np.ndarray) -> Iterator[dict]:
    not_null = ~np.isnan(block)
    weights = not_null.astype(float)
    centred = np.where(not_null, block - centres, 0.0)
    sums = centred.T @ weights
    squares = np.square(centred).T @ weights
    # Min and max of every column over the rows where column b is non-null, cached by null mask.
    min_max_cache = {}
    mins, maxs = np.empty((2, block.shape[1], block.shape[1]))
    for b, row_mask in enumerate(not_null.T):
        mask_key = row_mask.tobytes()
        if mask_key not in min_max_cache:
            rows = block[row_mask]
            min_max_cache[mask_key] = np.fmin.reduce(
                rows, initial=np.inf
            ), np.fmax.reduce(rows, initial=-np.inf)
        mins[:, b], maxs[:, b] = min_max_cache[mask_key]
    a, b = np.indices(sums.shape)
    matrices = {
        "a": a,
        "b": b,
        "n_rows": (weights.T @ weights).astype(np.int64),
        "sum_a": sums,
        "sum_b": sums.T,
        "squares_a": squares,
        "squares_b": squares.T,
        "products": centred.T @ centred,
        "low_a": mins,
        "low_b": mins.T,
        "high_a": maxs,
        "high_b": maxs.T,
    }
    yield {name: matrix.ravel() for name, matrix in matrices.items()}


def spearman_with_label(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute `n_rows` and Spearman's `rho` between each column and a 0/1 label. Ties get their average rank.

    Ranking a binary label is a linear transformation, so only the columns need ranking, and only their
    distinct values are sorted.
    """
    counts_df = (
        unpivot_numeric(df, columns, [label])
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"), F.sum(label).alias("events"))
    )
    cumulative_df = with_running_totals(counts_df, ["column_name"], ["value"], ["n"])
    centred_ranks_df = cumulative_df.withColumn(
        "rank", F.expr("n_through - (n + n_total) / 2")
    )
    label_sum_squares = "double(sum(events)) * (sum(n) - sum(events)) / sum(n)"
    rho = F.expr(
        f"try_divide(sum(rank * events), sqrt(sum(rank * rank * n) * {label_sum_squares}))"
    )
    corr_df = centred_ranks_df.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), rho.alias("rho")
    )
    return (
        create_column_names_df(df.sparkSession, columns)
        .join(corr_df, "column_name", "left")
        .fillna(0, ["n_rows"])
    )


def contingency_cells(
    df: DataFrame, columns: Sequence[str], diagonal: bool = False
) -> DataFrame:
    """Compute the non-empty contingency table cells for every column pair (`col_a` before `col_b`) in one scan.

    Each pair excludes rows with a null in either column. Each cell has `n_rows`, the marginal totals `total_a` and
    `total_b`, the pair's `total`, and the `expected` count under independence.
    """
    names = sorted(columns)
    pairs = (combinations_with_replacement if diagonal else combinations)(
        range(len(names)), 2
    )
    pairs_sql = sql_array(f"named_struct('a', {a}, 'b', {b})" for a, b in pairs)
    cells_df = materialize(
        df.selectExpr(f"{sql_array(map(quote, names))} AS levels")
        .selectExpr("levels", f"inline({pairs_sql})")
        .selectExpr("a", "b", "levels[a] AS level_a", "levels[b] AS level_b")
        .dropna()
        .groupBy("a", "b", "level_a", "level_b")
        .agg(F.count("*").alias("n_rows"))
    )
    with_marginals_df = cells_df
    for total_col, level_cols in {
        "total_a": ["level_a"],
        "total_b": ["level_b"],
        "total": [],
    }.items():
        marginal_df = cells_df.groupBy("a", "b", *level_cols).agg(
            F.sum("n_rows").alias(total_col)
        )
        with_marginals_df = with_marginals_df.join(marginal_df, ["a", "b", *level_cols])
    names_sql = sql_array(map(literal, names))
    return with_marginals_df.selectExpr(
        f"{names_sql}[a] AS col_a",
        f"{names_sql}[b] AS col_b",
        "level_a",
        "level_b",
        "n_rows",
        "double(total_a) * total_b / total AS expected",
        "total_a",
        "total_b",
        "total",
    )


def cramers_v(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `chi_square` and bias-corrected `cramers_v` (Bergsma, 2013) for every ordered column pair.

    Yates' continuity correction is applied to 2x2 tables.
    """
    agg_exprs = (
        "max(total) AS n",
        # Cell proportions sum to 1 within each level, so these sums count the distinct levels.
        "round(sum(n_rows / total_a)) AS levels_a",
        "round(sum(n_rows / total_b)) AS levels_b",
        # Empty cells contribute their expected counts: the total minus the expected counts of non-empty cells.
        "sum(pow(n_rows - expected, 2) / expected)"
        " + greatest(0, max(total) - sum(double(total_a) * total_b) / max(total)) AS uncorrected",
        # In a 2x2 table, all four cells have the same absolute deviation.
        "max(abs(n_rows - expected)) AS deviation",
    )
    stats_df = (
        contingency_cells(df, columns, diagonal=True)
        .groupBy("col_a", "col_b")
        .agg(*map(F.expr, agg_exprs))
    )
    yates_factor = "IF(deviation > 0.5, pow(1 - 0.5D / deviation, 2), 0)"
    dof_a, dof_b = (
        f"levels_{side} - 1 - try_divide(pow(levels_{side} - 1, 2), n - 1)"
        for side in "ab"
    )
    chi_square_df = stats_df.selectExpr(
        "*",
        f"uncorrected * IF(levels_a = 2 AND levels_b = 2, {yates_factor}, 1) AS chi_square",
        f"least({dof_a}, {dof_b}) AS freedom",
    )
    pairs = combinations_with_replacement(sorted(columns), 2)
    pairs_df = create_metadata_df(df.sparkSession, pairs, "col_a string, col_b string")
    phi2_corrected = (
        "greatest(0, chi_square / n - (levels_a - 1) * (levels_b - 1) / (n - 1))"
    )
    return pairs_df.join(chi_square_df, ["col_a", "col_b"], "left").selectExpr(
        "inline(array_distinct(array(struct(col_a, col_b), named_struct('col_a', col_b, 'col_b', col_a))))",
        "coalesce(n, 0) AS n_rows",
        "chi_square",
        f"IF(freedom > 0, round(sqrt({phi2_corrected} / freedom), 4), NULL) AS cramers_v",
    )
