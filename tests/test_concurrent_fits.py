"""Tests for concurrent model fits, which share executor memory."""

import threading
import time

import pytest
from pyspark.ml.classification import LogisticRegression

from riskframe import session
from riskframe.models.classifiers import Logistic
from riskframe.models.training import TrainingConfig


@pytest.fixture(scope="module")
def training(spark):
    df = spark.range(100).selectExpr("id", "sin(id) AS x", "int(id % 2) AS y")
    return TrainingConfig("id", "y", ["x"]).training_set(df, oversample=False)


@pytest.mark.parametrize(("room_for", "at_once"), [(0.5, 1), (2.5, 2)])
def test_fit_concurrency_is_limited_by_cache_capacity(
    training, monkeypatch, room_for, at_once
):
    active_threads, observed_concurrency = set(), []

    def fake_fit(*_):
        active_threads.add(threading.get_ident())
        time.sleep(0.5)
        observed_concurrency.append(len(active_threads))
        active_threads.remove(threading.get_ident())

    monkeypatch.setattr(LogisticRegression, "fit", fake_fit)
    monkeypatch.setattr(
        session,
        "cache_capacity",
        lambda _: room_for * 100 * Logistic().cached_row_bytes(1),
    )
    session.map_concurrently(training.fit_classifier, [Logistic()] * 4)
    assert len(observed_concurrency) == 4 and max(observed_concurrency) == at_once


def test_cache_capacity_is_fraction_of_jvm_heap(spark):
    assert (
        0.2
        < session.cache_capacity(spark) / spark._jvm.Runtime.getRuntime().maxMemory()
        < 0.6
    )
