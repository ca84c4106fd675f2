"""Summary statistics of the labelled applications for exploratory data analysis charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import association, distributions
from riskframe.operators.columns import numeric_columns, text_columns
from riskframe.operators.reshape import map_and_union_tables
from riskframe.operators.rollups import level_event_stats
from riskframe.operators.sampling import sample_rows
from riskframe.plans.cleaning import MEDIAN_FILLED
from riskframe.sources.catalog import APPLICANT_ID, NON_FEATURE_COLUMNS, TARGET, Catalog

CHARTED_AMOUNTS = ("amt_income_total", "amt_credit", "amt_annuity")
AMOUNT_GRID = range(0, 1_000_001, 10_000)


def sample_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of exactly 1,000 applicants for scatter plots."""
    sample = sample_rows(Catalog(spark, data_dir).train(), APPLICANT_ID, n=1000, seed=1)
    return sample.select("draw", APPLICANT_ID, TARGET, *CHARTED_AMOUNTS)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms with ten equal-width bins for the `MEDIAN_FILLED` columns in the train and test splits."""

    def compute_histograms(split_df: DataFrame) -> DataFrame:
        abs_days_df = split_df.withColumn(
            "days_last_phone_change", F.abs("days_last_phone_change")
        )
        return distributions.equal_width_bins(abs_days_df, MEDIAN_FILLED)

    return map_and_union_tables(
        Catalog(spark, data_dir).sides(), compute_histograms, "side"
    )


def income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of income per occupation."""
    stats = distributions.box_stats(
        Catalog(spark, data_dir).train(), ["occupation_type"], "amt_income_total"
    )
    return stats.select(
        "occupation_type",
        "n_rows",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def amount_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kernel densities of income, credit and annuity by car ownership and target, for violin plots."""
    train = Catalog(spark, data_dir).train(spread=True)
    return distributions.kernel_densities(
        train, CHARTED_AMOUNTS, ["flag_own_car", TARGET], AMOUNT_GRID
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of numeric columns, including the target, to find redundant features."""
    train = Catalog(spark, data_dir).train()
    return association.pearson_matrix(train, numeric_columns(train, [APPLICANT_ID]))


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's Spearman correlation with the target to find monotonic relationships."""
    train = Catalog(spark, data_dir).train(spread=True)
    return association.spearman_with_label(
        train, numeric_columns(train, NON_FEATURE_COLUMNS), TARGET
    )


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate every pair of categorical columns, with the counts expected under independence."""
    train = Catalog(spark, data_dir).train(spread=True)
    return association.contingency_cells(train, text_columns(train)).drop(
        "total_a", "total_b", "total"
    )


def cramers_v_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square statistic and Cramér's V for every pair of categorical columns."""
    train = Catalog(spark, data_dir).train(spread=True)
    return association.cramers_v(train, text_columns(train))


def group_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default and credit amount statistics for each level of every categorical column."""
    train = Catalog(spark, data_dir).train()
    stats = level_event_stats(train, text_columns(train), TARGET, "amt_credit")
    return stats.withColumnsRenamed(
        {f"{stat}_amount": f"{stat}_credit" for stat in ("min", "max", "mean")}
    )
