"""Data quality jobs: column profiles, null counts and duplicate detection."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import profiling
from riskframe.operators.columns import numeric_columns, project, text_columns
from riskframe.operators.duplicates import (
    COPIES_COLUMN,
    find_duplicate_columns,
    find_duplicate_rows,
    explode_duplicates,
)
from riskframe.operators.evidence import with_level_indices
from riskframe.operators.quantiles import column_medians
from riskframe.operators.ranking import leading_rows, top_k
from riskframe.operators.reshape import (
    map_and_union_tables,
    create_metadata_df,
    unpivot_text,
    union_all,
)
from riskframe.session import map_concurrently, run_concurrently
from riskframe.sources.catalog import (
    CREDIT_TABLES,
    SOURCE_TABLES,
    NON_FEATURE_COLUMNS,
    TARGET,
    Catalog,
)
from riskframe.sources.outputs import Outputs
from riskframe.sources.storage import materialize


def explore_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact summary statistics for every column of every source table.

    Also reports each table's column count per data type and its first five rows.
    """
    tables = Catalog(spark, data_dir).tables(SOURCE_TABLES)

    def build_overview(df: DataFrame) -> dict:
        preview_rows = leading_rows(df, df.columns[:1]).toArrow().to_pylist()
        return {
            "columns_per_type": Counter(data_type for _, data_type in df.dtypes),
            "leading_rows": preview_rows,
        }

    profile_df, overviews = run_concurrently(
        lambda: profiling.describe_tables(tables),
        lambda: map_concurrently(build_overview, tables.values()),
    )
    Outputs(spark, out_dir).report("table_overview", dict(zip(tables, overviews)))
    return profile_df


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every numeric non-ID column, in one scan per table."""
    numeric_tables = {
        name: project(
            df,
            (
                column
                for column in numeric_columns(df)
                if not column.startswith("sk_id_")
            ),
        )
        for name, df in Catalog(spark, data_dir).tables(CREDIT_TABLES).items()
    }
    return profiling.sketch_quartiles(numeric_tables)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column, in one scan per table."""
    return profiling.sketch_cardinality(Catalog(spark, data_dir).tables(CREDIT_TABLES))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise nulls per table. Sentinel values and empty strings do not count as missing."""
    return map_and_union_tables(
        Catalog(spark, data_dir).tables(SOURCE_TABLES), profiling.null_summary
    )


def most_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten application columns with the most nulls, separately for train and test."""
    null_counts_df = map_and_union_tables(
        Catalog(spark, data_dir).sides(), profiling.null_counts, "side"
    )
    return top_k(
        null_counts_df, ["side"], [F.desc("n_nulls"), "column_name"], 10
    ).selectExpr(
        "side",
        "place",
        "column_name",
        "n_nulls",
        "try_divide(100 * n_nulls, n_rows) AS percent_null",
    )


def duplicate_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the exact duplicate rows in each table, and write them to `<table>_repeats`."""
    catalog = Catalog(spark, data_dir)
    outputs = Outputs(spark, out_dir)

    def audit_duplicates(name: str) -> DataFrame:
        df = catalog.table(name)
        n_rows = df.count()
        duplicates_df = materialize(find_duplicate_rows(df))
        outputs.write(f"{name}_repeats", explode_duplicates(duplicates_df))
        n_duplicates = F.coalesce(F.sum(F.col(COPIES_COLUMN) - 1), F.lit(0))
        return duplicates_df.select(
            F.lit(name).alias("table_name"),
            F.lit(n_rows).cast("long").alias("n_rows"),
            (n_rows - n_duplicates).alias("n_distinct_rows"),
            n_duplicates.alias("n_repeats"),
            F.count("*").alias("n_repeated_rows"),
            F.coalesce(F.max(COPIES_COLUMN), F.lit(min(n_rows, 1))).alias("max_copies"),
        )

    return union_all(map_concurrently(audit_duplicates, CREDIT_TABLES))


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with the same data type and values as an earlier column in the same table."""
    catalog = Catalog(spark, data_dir)
    duplicates = map_concurrently(
        lambda name: find_duplicate_columns(catalog.table(name)), CREDIT_TABLES
    )
    rows = [
        (table, *pair)
        for table, duplicate_of in zip(CREDIT_TABLES, duplicates)
        for pair in duplicate_of.items()
    ]
    return create_metadata_df(
        spark, rows, "table_name string, column_name string, same_as string"
    )


def level_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test counts and proportions for each level of the application text columns, including null."""
    applicants_df = Catalog(spark, data_dir).applicants()
    row_counts = dict(applicants_df.groupBy("side").count().collect())
    splits = ("train", "test")
    counts_df = (
        unpivot_text(
            applicants_df, text_columns(applicants_df, NON_FEATURE_COLUMNS), ["side"]
        )
        .groupBy("column_name", "level")
        .agg(
            *(
                F.count_if(F.col("side") == split).alias(f"{split}_count")
                for split in splits
            )
        )
    )
    share_exprs = (
        F.try_divide(f"{split}_count", F.lit(row_counts.get(split, 0))).alias(
            f"{split}_share"
        )
        for split in splits
    )
    indexed_df = with_level_indices(counts_df, "level_no")
    return indexed_df.select(
        "column_name", "level_no", "level", "train_count", "test_count", *share_exprs
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the target and the class weights used in training."""
    return profiling.class_distribution(Catalog(spark, data_dir).train(), TARGET)


def central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and mode of each numeric application column per split, to choose imputation values."""
    splits = Catalog(spark, data_dir).sides(spread=True)

    def summarize(split: str) -> DataFrame:
        columns = numeric_columns(splits[split], NON_FEATURE_COLUMNS)
        medians_df = create_metadata_df(
            spark,
            column_medians(splits[split], columns).items(),
            "column_name string, median double",
        )
        profile_df = profiling.profile_values(splits[split], columns).join(
            medians_df, "column_name", "left"
        )
        stat_exprs = ("mean", "median", "number_mode AS mode", "mode_count")
        return profile_df.selectExpr(f"'{split}' AS side", "column_name", *stat_exprs)

    return union_all(map_concurrently(summarize, splits))


def top_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values in each of three median-imputed columns, to reveal spikes."""
    train_df = (
        Catalog(spark, data_dir)
        .train()
        .withColumn("days_last_phone_change", F.abs("days_last_phone_change"))
    )
    top_values_df = profiling.frequent_values(
        train_df, ["amt_goods_price", "ext_source_2", "days_last_phone_change"], 5
    )
    return top_values_df.select("column_name", "place", "value", "n_rows", "share")
