"""Jobs that score applicants and requests with the served scorecard, and evaluate it on the labelled applicants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.lending import decision_message, loan_decision, refusal_reason
from riskframe.models.scorecard import Scorecard
from riskframe.operators import metrics
from riskframe.operators.joins import salted_lookup_join
from riskframe.sources.catalog import (
    APPLICANT_ID,
    CLIENT_ID,
    REQUEST_ID,
    TARGET,
    Catalog,
)
from riskframe.sources.outputs import Outputs


def load_served_scorecard(catalog: Catalog) -> Scorecard:
    """Load the scorecard from `served_model`, so that updates to the table are reflected in the scores."""
    return Scorecard.from_table(catalog.table("served_model"))


def score_applicants(catalog: Catalog) -> DataFrame:
    """Score train and test applicants with the served model, adding `z`, `probability` and `prediction`."""
    return load_served_scorecard(catalog).transform(catalog.applicants())


def score_train_applicants(catalog: Catalog) -> DataFrame:
    """Score the labelled applicants. Each row has both label and prediction, so evaluation needs no join."""
    return load_served_scorecard(catalog).transform(catalog.train())


def join_request_scores(requests_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Join scores to requests on client ID, adding `found`, `probability`, `prediction` and `decision`."""
    lookup_df = scored_df.select(
        F.col(APPLICANT_ID).alias(CLIENT_ID), "probability", "prediction"
    )
    prediction = F.col("prediction")
    joined_df = salted_lookup_join(requests_df, lookup_df, [CLIENT_ID], REQUEST_ID)
    return joined_df.withColumns(
        {"found": prediction.isNotNull(), "decision": loan_decision(prediction)}
    )


def batch_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all stored applicants with the served model, and write the result to `scores`."""
    scores_df = score_applicants(Catalog(spark, data_dir)).select(
        "side", APPLICANT_ID, "z", "probability", "prediction"
    )
    return Outputs(spark, out_dir).write("scores", scores_df)


def score_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried requests and score each request once. Unknown clients get a null score."""
    catalog = Catalog(spark, data_dir)
    responses_df = join_request_scores(
        catalog.requests().select(REQUEST_ID, CLIENT_ID).distinct(),
        score_applicants(catalog),
    )
    response_expr = "concat('[', prediction, ']') AS response"
    return responses_df.selectExpr(
        REQUEST_ID, CLIENT_ID, "found", "probability", "prediction", response_expr
    )


def loan_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each applicant and derive the loan decision, refusal reason and client-facing message."""
    decision = F.col("decision")
    reason = F.col("reason")
    return (
        score_applicants(Catalog(spark, data_dir))
        .withColumn("decision", loan_decision(F.col("prediction")))
        .withColumn("reason", refusal_reason(decision))
        .withColumn(
            "message", decision_message(decision, reason, F.col("amt_goods_price"))
        )
        .select("side", APPLICANT_ID, decision, reason, "message")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled applicants by true label and the served model's prediction."""
    return metrics.confusion_cells(_count_served_outcomes(spark, data_dir), TARGET)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's accuracy, precision, recall and F1, with defaulters as the positive class."""
    return metrics.with_rates(_count_served_outcomes(spark, data_dir)).drop(
        *metrics.OUTCOMES
    )


def business_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's total payoff and business score under each payoff matrix."""
    payoffs_df = metrics.with_payoffs(
        _count_served_outcomes(spark, data_dir), metrics.PAYOFFS
    )
    return payoffs_df.select("preset", "n_rows", "total_payoff", "business_score")


def payoff_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the decision threshold from 1% to 99%, and flag the best threshold for each payoff matrix."""
    sweep_df = metrics.threshold_sweep(
        score_train_applicants(Catalog(spark, data_dir)), TARGET, metrics.PAYOFFS
    )
    return sweep_df.select(
        "preset", "threshold_percent", *metrics.OUTCOMES, "business_score", "is_best"
    )


def ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's exact ROC AUC. Log odds equal to nine decimal places count as ties."""
    auc_df = metrics.exact_auc(
        score_train_applicants(Catalog(spark, data_dir)), F.round("z", 9), TARGET
    )
    return auc_df.withColumnsRenamed({"events": "n_defaults", "nonevents": "n_repaid"})


def _count_served_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        score_train_applicants(Catalog(spark, data_dir)), TARGET
    )
