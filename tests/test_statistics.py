"""Check association, distributions, binning, WoE and mutual information against hand-computed or brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import association, binning, distributions, information
from riskframe.operators.evidence import woe_table, information_values
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def gappy() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"y": rng.integers(0, 2, 300), "far": 1e9 + rng.integers(0, 9, 300)}
    )
    pdf["smooth"] = pdf.y + rng.normal(size=300)
    pdf["tied"] = pdf.smooth.round(0).where(rng.random(300) < 0.7)
    pdf["flat_where_tied"] = np.where(pdf.tied.isna(), rng.random(300), 0.1)
    pdf["empty"] = np.nan
    return pdf


def test_pearson_uses_pairwise_complete_rows(from_pandas, gappy):
    actual = association.pearson_matrix(from_pandas(gappy), list(gappy)).toPandas()
    expected = gappy.assign(far=gappy.far - 1e9).corr()
    matrix = actual.pivot(index="col_a", columns="col_b", values="r").loc[
        expected.index, expected.columns
    ]
    np.testing.assert_allclose(matrix, expected, atol=1e-12)
    assert np.isnan(matrix.loc["tied", "flat_where_tied"])


def test_spearman_uses_average_ranks_for_ties(from_pandas, gappy, many_tasks):
    correlations_df = association.spearman_with_label(
        from_pandas(gappy), list(gappy)[1:], "y"
    )
    actual = correlations_df.toPandas().set_index("column_name")
    np.testing.assert_allclose(
        actual.rho, gappy.corr("spearman").y[actual.index], atol=1e-12
    )
    assert actual.n_rows.to_dict() == gappy.drop(columns="y").count().to_dict()


@pytest.mark.parametrize(
    ("counts", "chi_square", "strength"),
    [
        ([[30, 10], [10, 30]], 18.05, 0.4644),
        ([[10, 0], [5, 5], [0, 10]], 20, 0.7868),
        ([[4, 6]], 0, None),
        ([[0]], None, None),
    ],
)
def test_cramers_v(table, counts, chi_square, strength):
    rows = [
        (str(a), str(b))
        for (a, b), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    matrix_df = association.cramers_v(
        table("a string, b string", [*rows, ("0", None)]), ["a", "b"]
    )
    off_diagonal = (
        matrix_df.where("col_a != col_b").select("chi_square", "cramers_v").collect()
    )
    assert off_diagonal == [(pytest.approx(chi_square), strength)] * 2


def test_histogram_includes_upper_edge_and_widens_range_of_constant_columns(table):
    df = table(
        "x double, flat double, gap double",
        [(0, 7, None), (5, 7, None), (10, None, None)],
    )
    bins_df = distributions.equal_width_bins(df, df.columns)
    assert bins_df.count() == 20
    assert collect_sorted_rows(bins_df.where("n_rows > 0")) == [
        ("flat", 6, 7, 7.1, 2),
        ("x", 1, 0, 1, 1),
        ("x", 6, 5, 6, 1),
        ("x", 10, 9, 10, 1),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(table, many_tasks):
    rows = [*(("a", x) for x in (-9, 2, 3, 4, 7)), ("b", 1), ("b", None), (None, 5)]
    stats_df = distributions.box_stats(
        table("team string, x double", rows), ["team"], "x"
    )
    assert collect_sorted_rows(stats_df) == [
        ("a", 2, 3, 4, 5, 2, 7, 1),
        ("b", 1, 1, 1, 1, 1, 1, 0),
    ]


def test_kernel_density_integrates_to_one(table):
    df = table(
        "team string, x double",
        [("a", 40), ("a", 50), ("a", 65), ("flat", 3), ("flat", 3)],
    )
    densities = distributions.kernel_densities(
        df, ["x"], ["team"], range(-50, 150)
    ).toPandas()
    assert densities.groupby("team").density.sum().to_dict() == {"a": pytest.approx(1)}


def test_edge_bins_are_right_closed(table):
    binned_df = binning.with_edge_bins(
        table("x double", [(x,) for x in (None, 0, 1, 2, 2.5, 3, 4)]), "x", [1, 2, 3]
    )
    assert [row.bin for row in binned_df.collect()] == [None, None, 1, 1, 2, 2, None]
    with pytest.raises(ValueError, match="rise"):
        binning.with_edge_bins(binned_df, "x", [1, 1, 2])


def test_column_with_duplicate_quantile_edges_is_not_binned(table):
    df = table(
        "even int, spiky int, gap int",
        zip([1, 2, 3, 4, 5, None], [0, 0, 0, 0, 1, 2], [None] * 6),
    )
    assert collect_sorted_rows(binning.equal_frequency_bins(df, df.columns, 2)) == [
        ("even", 1, 1, 3, 3),
        ("even", 2, 3, 5, 2),
        ("gap", 0, None, None, 0),
        ("spiky", 0, None, None, 6),
    ]


def test_woe_selects_monotonic_binning_with_most_bins(table):
    labels = [0, 0, 0, 1, 1, 1, 0, 0, 0, 1, 1, 1]
    rows = [
        (x, max(x, 9), x > 6, None if x > 3 else x % 2, y)
        for x, y in enumerate(labels, 1)
    ]
    df = table("x int, spiky int, flag boolean, gappy_flag int, y int", rows)
    woe_df = woe_table(df, df.columns[:-1], "y", max_bins=4)
    x_bins_df = woe_df.where("var_name = 'x'").select(
        "bin", "min_value", "max_value", "event_rate", "iv"
    )
    iv = pytest.approx(0.732408, abs=1e-6)
    assert collect_sorted_rows(x_bins_df) == [
        (1, 1, 4, 0.25, iv),
        (2, 5, 8, 0.5, iv),
        (3, 9, 12, 0.75, iv),
    ]
    assert collect_sorted_rows(
        information_values(woe_df).select("var_name", "method", "n_bins")
    ) == [
        ("flag", "categorical", 2),
        ("gappy_flag", "fallback", 2),
        ("spiky", "fallback", 2),
        ("x", "monotonic", 3),
    ]


def test_single_class_level_has_zero_woe(table):
    counts_by_level = {"a": (1, 3), "b": (2, 1), "c": (0, 2), None: (1, 2)}
    rows = [
        (level, y)
        for level, (events, non_events) in counts_by_level.items()
        for y in [1] * events + [0] * non_events
    ]
    woe_pdf = (
        woe_table(table("x string, y int", rows), ["x"], "y").orderBy("bin").toPandas()
    )
    assert woe_pdf.level.tolist() == [None, "a", "b", "c"] and woe_pdf.bin.tolist() == [
        0,
        1,
        2,
        3,
    ]
    assert woe_pdf.woe.tolist() == pytest.approx([0, -0.405465, 1.386294, 0], abs=1e-6)
    assert woe_pdf.iv.tolist() == pytest.approx([0.570544] * 4, abs=1e-6)


def test_binned_mutual_information_ranges_from_zero_to_label_entropy(table):
    df = table(
        "copy int, flat int, word string, y int",
        [(n, 1, "ab"[n % 2], int(n >= 50)) for n in range(100)],
    )
    scores_df = information.binned_information(df, df.columns[:-1], "y")
    assert collect_sorted_rows(scores_df) == [
        ("copy", 10, pytest.approx(math.log(2))),
        ("flat", 1, 0),
        ("word", 2, 0),
    ]
    assert collect_sorted_rows(
        information.select_top_k_features(scores_df, 2).select("place", "column_name")
    ) == [(1, "copy"), (2, "flat")]


def brute_force_mutual_information(x: np.ndarray, y: np.ndarray, k: int = 3) -> float:
    digamma = np.r_[np.nan, 0, np.cumsum(1 / np.arange(1, len(x)))]
    terms = []
    for i in range(len(x)):
        distances = np.delete(np.abs(x - x[i]), i)
        same_class = np.delete(y == y[i], i)
        in_radius = distances <= np.sort(distances[same_class])[:k][-1]
        terms.append(
            digamma[(in_radius & same_class).sum()]
            - digamma[in_radius.sum()]
            - digamma[same_class.sum() + 1]
        )
    return max(0, digamma[len(x)] + np.mean(terms))


def test_knn_mutual_information_matches_brute_force(
    from_pandas, gappy, many_tasks, monkeypatch
):
    monkeypatch.setattr(information, "_VALUES_PER_STRETCH", 16)
    actual = dict(
        information.knn_mutual_information(from_pandas(gappy), list(gappy)[1:], "y")
        .drop("n_rows")
        .collect()
    )
    pairs = {
        name: gappy[[name, "y"]].dropna().to_numpy().T for name in list(gappy)[1:-1]
    }
    assert actual == pytest.approx(
        {name: brute_force_mutual_information(*pair) for name, pair in pairs.items()},
        abs=1e-9,
    )
    assert actual["smooth"] > 0.05


def test_knn_mutual_information_does_not_checkpoint_one_row_per_value(
    from_pandas, monkeypatch
):
    rng = np.random.default_rng(3)
    y = (rng.random(2000) < 0.03).astype(int)
    pdf = pd.DataFrame(
        {
            "y": y,
            "apart": 3 * y + rng.normal(size=2000),
            "lone": np.where(y, np.nan, 1.0),
        }
    )
    pdf.loc[y.argmax(), "lone"] = 1.0
    df, checkpoints = from_pandas(pdf), []

    def record_checkpoint(input_df, checkpoint=type(df).checkpoint):
        checkpoints.append(checkpoint(input_df))
        return checkpoints[-1]

    monkeypatch.setattr(type(df), "checkpoint", record_checkpoint)
    monkeypatch.setattr(information, "_VALUES_PER_STRETCH", 100)
    assert collect_sorted_rows(
        information.knn_mutual_information(df, ["apart", "lone"], "y")
    ) == [
        (
            "apart",
            2000,
            pytest.approx(
                brute_force_mutual_information(pdf.apart.to_numpy(), y), abs=1e-9
            ),
        ),
        ("lone", 2000 - y.sum(), pytest.approx(0, abs=1e-9)),
    ]
    assert max(checkpoint_df.count() for checkpoint_df in checkpoints) < 100
