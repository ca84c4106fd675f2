"""Streaming jobs that answer scoring requests and aggregate daily decision counts.

Retries can arrive arbitrarily late and must still be deduplicated, so request IDs stay in the streaming state
without a watermark. The RocksDB state store keeps them on disk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import broadcast_if_small
from riskframe.plans.scoring import join_request_scores
from riskframe.sources.batch_tables import AppendTable, KeyedTable
from riskframe.sources.catalog import APPLICANT_ID, CLIENT_ID, REQUEST_ID
from riskframe.sources.storage import materialize
from riskframe.streaming.follower import StreamingTableUpdater

_DECISIONS = ("granted", "refused", "unknown")


def follow_answers(
    requests: DataFrame, scored: DataFrame, out_dir: str
) -> StreamingTableUpdater:
    """Return an updater that appends one answer per unique request.

    `scored` contains each applicant's probability and prediction from any model.
    """
    scores_df = _materialise_scores(scored)
    answers_table = AppendTable(scored.sparkSession, f"{out_dir}/answers")

    def append_answers(batch_name: str, batch_df: DataFrame) -> None:
        answers_table.append(
            batch_name,
            _join_batch_scores(batch_df, scores_df).select(
                REQUEST_ID, CLIENT_ID, "probability", "decision"
            ),
        )

    return StreamingTableUpdater(
        _deduplicate_requests(requests),
        answers_table,
        append_answers,
        f"{out_dir}/answers_checkpoint",
    )


def follow_daily_totals(
    requests: DataFrame, scored: DataFrame, out_dir: str
) -> StreamingTableUpdater:
    """Return an updater for decision counts per UTC day. Late-arriving requests count towards their request date."""
    scores_df = _materialise_scores(scored)
    totals_table = KeyedTable(
        scored.sparkSession, f"{out_dir}/daily_totals", ["request_date"]
    )

    def update_totals(batch_name: str, batch_df: DataFrame) -> None:
        counts = (
            F.count_if(F.col("decision") == decision).alias(f"n_{decision}")
            for decision in _DECISIONS
        )
        by_day = _join_batch_scores(batch_df, scores_df).groupBy("request_date")
        totals_table.add(
            batch_name,
            materialize(
                by_day.agg(*counts, F.sum("probability").alias("probability_sum"))
            ),
        )

    return StreamingTableUpdater(
        _deduplicate_requests(requests),
        totals_table,
        update_totals,
        f"{out_dir}/daily_totals_checkpoint",
    )


def summarise_daily_decisions(daily_totals_df: DataFrame) -> DataFrame:
    """Return each day's request count, decision counts and mean probability of default among known clients."""
    return daily_totals_df.selectExpr(
        "request_date",
        "n_granted + n_refused + n_unknown AS n_requests",
        *(f"n_{decision}" for decision in _DECISIONS),
        "try_divide(probability_sum, n_granted + n_refused) AS mean_probability",
    )


def _join_batch_scores(requests: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Join requests to scores. For small batches, a broadcast semi-join avoids shuffling all of the scores."""
    requested_ids_df = broadcast_if_small(
        requests.select(F.col(CLIENT_ID).alias(APPLICANT_ID)).distinct()
    )
    return join_request_scores(
        requests, scores_df.join(requested_ids_df, APPLICANT_ID, "left_semi")
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    dated_df = requests.select(
        REQUEST_ID, CLIENT_ID, F.col("requested_at").cast("date").alias("request_date")
    )
    return dated_df.dropDuplicates([REQUEST_ID])


def _materialise_scores(scored: DataFrame) -> DataFrame:
    """Checkpoint the applicant scores to avoid recomputing them for every batch."""
    return materialize(scored.select(APPLICANT_ID, "probability", "prediction"))
