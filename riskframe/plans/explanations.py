"""Feature attribution reports and local explanations of client scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.lending import contribution_colour, loan_decision
from riskframe.models.surrogate import explain_locally
from riskframe.operators.columns import columns_except
from riskframe.operators.imputation import ImputerModel
from riskframe.operators.joins import keep_ids
from riskframe.operators.ranking import top_k
from riskframe.operators.reshape import unpivot_numeric
from riskframe.plans.scoring import score_train_applicants, load_served_scorecard
from riskframe.sources.catalog import APPLICANT_ID, CLIENT_ID, Catalog


def attribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each requested client's stored feature contributions, coloured by sign for the explanation chart."""
    catalog = Catalog(spark, data_dir)
    requested = keep_ids(
        catalog.table("attribution_values"), catalog.requests(), CLIENT_ID
    )
    features = columns_except(requested, [CLIENT_ID])
    contributions = unpivot_numeric(requested, features, [CLIENT_ID]).toDF(
        CLIENT_ID, "feature", "contribution"
    )
    return contributions.withColumn(
        "colour", contribution_colour(F.col("contribution"))
    )


def attribution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the mean absolute value of their stored contributions, per loan decision."""
    catalog = Catalog(spark, data_dir)
    attributions = catalog.table("attribution_values")
    features = columns_except(attributions, [CLIENT_ID])
    decision = loan_decision(F.col("prediction")).alias("decision")
    joined = attributions.join(
        score_train_applicants(catalog).select(
            F.col(APPLICANT_ID).alias(CLIENT_ID), decision
        ),
        CLIENT_ID,
    )
    stats = (
        unpivot_numeric(joined, features, ["decision"])
        .groupBy("decision", F.col("column_name").alias("feature"))
        .agg(
            F.count("value").alias("n_values"),
            F.count_if(F.col("value") < 0).alias("n_negative"),
            F.avg(F.abs("value")).alias("mean_abs"),
        )
    )
    return top_k(
        stats,
        ["decision"],
        [F.round("mean_abs", 9).desc_nulls_last(), "feature"],
        len(features),
    )


def local_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the served model's score for each requested test applicant using a local linear surrogate."""
    catalog = Catalog(spark, data_dir)
    scorecard = load_served_scorecard(catalog)
    features = list(scorecard.centers)
    imputer = ImputerModel(scorecard.centers)
    train, test = (
        imputer.transform(df.select(APPLICANT_ID, *features))
        for df in catalog.sides(spread=True).values()
    )
    requested = keep_ids(
        test,
        catalog.requests().withColumnRenamed(CLIENT_ID, APPLICANT_ID),
        APPLICANT_ID,
    )
    return explain_locally(scorecard, train, requested, APPLICANT_ID, features)
