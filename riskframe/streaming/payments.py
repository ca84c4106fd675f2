"""Incrementally update the mart's instalment features from a stream of payments."""

from pyspark.sql import DataFrame

from riskframe.operators.columns import numeric_columns
from riskframe.operators.rollups import mean_features, aggregate_by_key
from riskframe.plans.mart import INSTALLMENTS
from riskframe.sources.batch_tables import KeyedTable
from riskframe.sources.catalog import APPLICANT_ID
from riskframe.streaming.follower import StreamingTableUpdater


def follow_installment_features(
    payments: DataFrame, out_dir: str
) -> StreamingTableUpdater:
    """Return an updater that maintains each applicant's row count and instalment means, filling null means with 0.

    The streaming state holds one sum and count per applicant and column, and each batch upserts only the
    applicants that it changed.
    """
    mean_exprs = mean_features(
        numeric_columns(payments, [APPLICANT_ID, INSTALLMENTS.loan_id]),
        INSTALLMENTS.prefix,
    )
    updates_df = aggregate_by_key(
        payments, APPLICANT_ID, {"n_rows": "count(*)", **mean_exprs}
    ).fillna(0.0, list(mean_exprs))
    features_table = KeyedTable(
        payments.sparkSession, f"{out_dir}/installment_features", [APPLICANT_ID]
    )
    return StreamingTableUpdater(
        updates_df,
        features_table,
        features_table.upsert,
        f"{out_dir}/installment_features_checkpoint",
    )
