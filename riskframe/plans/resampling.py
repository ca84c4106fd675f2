"""Holdout splitting, stratified folds and minority oversampling for the labelled applicants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.training import TrainingConfig
from riskframe.operators.columns import numeric_columns
from riskframe.operators.matrices import unpack_array
from riskframe.operators.neighbours import find_nearest_neighbours
from riskframe.operators.oversampling import (
    DEFAULT_NUM_NEIGHBOURS,
    synthesize_minority,
    append_synthetic_rows,
)
from riskframe.operators.profiling import class_counts
from riskframe.operators.sampling import with_folds, with_holdout
from riskframe.operators.scaling import fit_fill_and_scale
from riskframe.plans.cleaning import CORE_MEASURES
from riskframe.sources.catalog import APPLICANT_ID, NON_FEATURE_COLUMNS, TARGET, Catalog
from riskframe.sources.outputs import Outputs
from riskframe.sources.storage import materialize


def train_holdout_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Randomly hold out exactly 20% of the applicants, and write the features and labels of both splits."""
    split_df = with_holdout(Catalog(spark, data_dir).train(), APPLICANT_ID)
    tables = {}
    for split, subset_df in {
        "fit": split_df.filter("NOT holdout"),
        "holdout": split_df.filter("holdout"),
    }.items():
        tables[f"{split}_features"] = subset_df.drop(TARGET, "holdout")
        tables[f"{split}_labels"] = subset_df.select(APPLICANT_ID, TARGET)
    Outputs(spark, out_dir).write_all(tables)
    return split_df.select(APPLICANT_ID, TARGET, "holdout")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each applicant to one of three folds, stratified by target."""
    return with_folds(
        Catalog(spark, data_dir).train().select(APPLICANT_ID, TARGET),
        APPLICANT_ID,
        TARGET,
        folds=3,
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each defaulter's five nearest neighbours among defaulters, using all standardised numeric features."""
    train_df = Catalog(spark, data_dir).train()
    defaulters_df = _build_standardised_vectors(
        train_df, numeric_columns(train_df, NON_FEATURE_COLUMNS)
    ).filter("label = 1")
    return find_nearest_neighbours(
        materialize(defaulters_df), DEFAULT_NUM_NEIGHBOURS
    ).withColumnRenamed("id", APPLICANT_ID)


def oversample_minority(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate synthetic minority-class applicants until the classes are balanced.

    Writes the original and synthetic rows to `balanced`, and reports the class counts before and after.
    """
    outputs = Outputs(spark, out_dir)
    vectors_df = _build_standardised_vectors(
        Catalog(spark, data_dir).train(), CORE_MEASURES
    )
    counts_before = class_counts(vectors_df, "label")
    synthetic_df = materialize(synthesize_minority(vectors_df, counts_before))

    def to_applicant_schema(df: DataFrame) -> DataFrame:
        return unpack_array(df, "vector", CORE_MEASURES).withColumnsRenamed(
            {"id": APPLICANT_ID, "label": TARGET}
        )

    balanced_df = append_synthetic_rows(vectors_df, synthetic_df).withColumn(
        "synthetic", F.col("id").isNull()
    )
    counts_after = class_counts(
        outputs.write("balanced", to_applicant_schema(balanced_df)), TARGET
    )
    outputs.report(
        "class_counts",
        {"before": counts_before._asdict(), "after": counts_after._asdict()},
    )
    return to_applicant_schema(synthetic_df)


def _build_standardised_vectors(train: DataFrame, features: Sequence[str]) -> DataFrame:
    return TrainingConfig(APPLICANT_ID, TARGET, features).points(
        fit_fill_and_scale(train, features).transform(train)
    )
