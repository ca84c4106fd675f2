"""Tests that streams and incremental merges match a full batch computation, even after failures and restarts."""

import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskframe.plans.bureau_refresh import BureauFeatureStore
from riskframe.plans.scoring import join_request_scores, score_applicants
from riskframe.sources.batch_tables import KeyedTable
from riskframe.sources.catalog import Catalog
from riskframe.streaming.follower import read_parquet_stream
from riskframe.streaming.payments import follow_installment_features
from riskframe.streaming.requests import (
    summarise_daily_decisions,
    follow_answers,
    follow_daily_totals,
)
from tests.support import assert_same_table, collect_sorted_rows

LOANS_SCHEMA = (
    "sk_id_curr long, credit_type string, "
    "amt_credit_sum double, amt_credit_sum_debt double, amt_credit_sum_overdue double"
)


@pytest.fixture
def catalog(spark, rough_dir) -> Catalog:
    return Catalog(spark, rough_dir)


@pytest.fixture
def follow_with_a_crash(catalog, tmp_path):
    """Stream a table as three files, crashing between the second write and its checkpoint commit, then restart."""

    def run_with_crash(table_name, make_consumer):
        source_table = pq.read_table(catalog.path(table_name))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def add_files_and_create_consumer(*parts):
            for part in parts:
                pq.write_table(
                    source_table.take(list(range(part, source_table.num_rows, 3))),
                    input_dir / f"{part}.parquet",
                )
            return make_consumer(
                read_parquet_stream(catalog.spark, table_name, str(input_dir), 1),
                str(tmp_path / "out"),
            )

        consumer = add_files_and_create_consumer(0, 1)

        def apply_and_crash(batch, changes):
            consumer.apply(batch, changes)
            if batch == "batch-1":
                raise RuntimeError("power cut")

        with pytest.raises(StreamingQueryException, match="power cut"):
            replace(consumer, apply=apply_and_crash).catch_up()
        return add_files_and_create_consumer(2).catch_up()

    return run_with_crash


def test_requests_are_processed_exactly_once(catalog, follow_with_a_crash):
    scored_df = score_applicants(catalog)
    responses_df = follow_with_a_crash(
        "score_requests",
        lambda stream, out_dir: follow_answers(stream, scored_df, out_dir),
    )
    assert_same_table(
        responses_df,
        join_request_scores(catalog.requests().distinct(), scored_df)
        .select(responses_df.columns)
        .toArrow(),
    )


def test_late_requests_update_daily_totals(catalog, follow_with_a_crash):
    scored_df = score_applicants(catalog)
    totals_df = follow_with_a_crash(
        "score_requests",
        lambda stream, out_dir: follow_daily_totals(stream, scored_df, out_dir),
    )
    counts = (
        F.count_if(F.col("decision") == decision).alias(f"n_{decision}")
        for decision in ("granted", "refused", "unknown")
    )
    expected_df = (
        join_request_scores(catalog.requests().distinct(), scored_df)
        .groupBy(F.to_date("requested_at").alias("request_date"))
        .agg(
            F.count("*").alias("n_requests"),
            *counts,
            F.avg("probability").alias("mean_probability"),
        )
    )
    assert_same_table(summarise_daily_decisions(totals_df), expected_df.toArrow())


def test_streaming_installment_features_match_batch(catalog, follow_with_a_crash):
    payments_df = catalog.table("installments_payments").dropna(subset="sk_id_curr")
    means = (F.avg(name).alias(f"insta_{name}") for name in payments_df.columns[2:])
    expected_df = (
        payments_df.groupBy("sk_id_curr")
        .agg(F.count("*").alias("n_rows"), *means)
        .fillna(0)
    )
    assert_same_table(
        follow_with_a_crash("installments_payments", follow_installment_features),
        expected_df.toArrow(),
    )


def test_empty_source_creates_empty_table_bound_to_its_checkpoint(catalog, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    payments_stream = read_parquet_stream(
        catalog.spark, "installments_payments", str(input_dir)
    )
    consumer, other_consumer = (
        follow_installment_features(payments_stream, str(tmp_path / name))
        for name in ("one", "other")
    )
    empty_df = consumer.catch_up()
    assert empty_df.isEmpty() and other_consumer.catch_up().isEmpty()

    shutil.copy(catalog.path("installments_payments"), input_dir)
    for checkpoint in (str(tmp_path / "new"), other_consumer.checkpoint):
        with pytest.raises(RuntimeError, match="under another checkpoint"):
            replace(consumer, checkpoint=checkpoint).catch_up()
    query = consumer.start(availableNow=True)
    query.awaitTermination()
    assert (
        consumer.table.read().dtypes == empty_df.dtypes
        and not consumer.table.read().isEmpty()
    )
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_empty_request_stream_produces_no_responses_or_daily_totals(catalog, tmp_path):
    (tmp_path / "inbox").mkdir()
    requests_stream = read_parquet_stream(
        catalog.spark, "score_requests", str(tmp_path / "inbox")
    )
    for make_consumer in (follow_answers, follow_daily_totals):
        assert (
            make_consumer(
                requests_stream, score_applicants(catalog), str(tmp_path / "out")
            )
            .catch_up()
            .isEmpty()
        )


def test_bureau_merge_is_idempotent_after_partial_failure(
    spark, table, tmp_path, monkeypatch
):
    store = BureauFeatureStore(spark, str(tmp_path))
    store.merge(
        "january",
        table(
            LOANS_SCHEMA,
            [(1, "car", 100, 50, 5), (2, None, 0, 10, None), (None, "car", 1, 1, 1)],
        ),
    )
    january_snapshot = collect_sorted_rows(store.read("january"))
    february_df = table(
        LOANS_SCHEMA,
        [(1, "car", 100, None, 0), *[(1, "Car", 100, 25, 10)] * 2, (3, "car", 8, 0, 1)],
    )

    original_upsert = KeyedTable.upsert

    def fail_on_feature_upsert(self, batch, rows):
        if "loan_count" in rows.columns:
            raise RuntimeError("power cut")
        original_upsert(self, batch, rows)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(KeyedTable, "upsert", fail_on_feature_upsert)
        store.merge("february", february_df)
    assert collect_sorted_rows(store.read("january")) == january_snapshot

    for _ in range(2):
        store.merge("february", february_df)
    assert collect_sorted_rows(store.read("february")) == [
        (1, 4, 2, 0.25, 0.25, "updated"),
        (2, 1, 0, 0, 0, "unchanged"),
        (3, 1, 1, 0, 0, "inserted"),
    ]
    (batch_path,) = (tmp_path / "features").glob("*february")
    assert sorted(pq.read_table(batch_path)["sk_id_curr"].to_pylist()) == [1, 3]
