"""Incremental updates of per-applicant debt features from bureau batches, without reprocessing earlier batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalar import first_match
from riskframe.operators.rollups import aggregate_by_key
from riskframe.plans.mart import DEBT_RATIOS
from riskframe.sources.batch_tables import KeyedTable
from riskframe.sources.catalog import APPLICANT_ID

_AMOUNT_COLUMNS = ("amt_credit_sum", "amt_credit_sum_debt", "amt_credit_sum_overdue")


class BureauFeatureStore:
    """Stores debt features under `path`, along with sums per applicant and loan type for incremental merges."""

    def __init__(self, spark: SparkSession, path: str):
        self._sums = KeyedTable(spark, f"{path}/sums", [APPLICANT_ID, "credit_type"])
        self._features = KeyedTable(spark, f"{path}/features", [APPLICANT_ID])

    def merge(self, batch_id: str, batch_df: DataFrame) -> None:
        """Merge a batch, upserting only the applicants it contains.

        Each of the two tables commits a batch atomically and at most once, so the merge is idempotent.
        After a failure, the previous features remain readable until the call is retried.
        """
        if self._features.has_batch(batch_id):
            return
        increments = (
            batch_df.filter(F.col(APPLICANT_ID).isNotNull())
            .groupBy(self._sums.key)
            .agg(
                F.count("*").alias("loans"),
                *(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS),
            )
        )
        self._sums.add(batch_id, increments)

        affected_ids = increments.select(APPLICANT_ID).distinct()
        feature_exprs = {
            "loan_count": "sum(loans)",
            "loan_types": "count(credit_type)",
            **DEBT_RATIOS,
        }
        updates_df = aggregate_by_key(
            self._sums.rows_for(affected_ids), APPLICANT_ID, feature_exprs
        )
        first_batch_id = F.lit(batch_id)
        if self._features.exists():
            existing_df = self._features.rows_for(affected_ids).select(
                APPLICANT_ID, "first_delivery"
            )
            updates_df = updates_df.join(existing_df, APPLICANT_ID, "left")
            first_batch_id = F.coalesce("first_delivery", first_batch_id)
        audit_columns = {
            "first_delivery": first_batch_id,
            "last_delivery": F.lit(batch_id),
        }
        self._features.upsert(batch_id, updates_df.withColumns(audit_columns))

    def read(self, latest_batch_id: str) -> DataFrame:
        """Return the features, with `merge_state` marking rows inserted, updated or unchanged by the latest batch."""
        state_cases = [
            (F.col("first_delivery") == latest_batch_id, "inserted"),
            (F.col("last_delivery") == latest_batch_id, "updated"),
        ]
        features_df = self._features.read().withColumn(
            "merge_state", first_match(state_cases, "unchanged")
        )
        return features_df.drop("first_delivery", "last_delivery")
