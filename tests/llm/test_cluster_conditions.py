"""Verify that results are unchanged without broadcast joins and after an executor's shuffle files are lost."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import near_duplicates
from riskframe.llm.exact_duplicates import drop_exact_duplicates
from riskframe.llm.packing import pack_best_fit
from riskframe.llm.quality import QualityFilter
from riskframe.llm.surrogates import replace_personal_data
from riskframe.operators import joins
from tests.llm.support import generate_prose

# Synthetic test data: spam, exact duplicates, near duplicates and contact details.
TEXTS = [
    *("BUY!! NOW!! " * n_repeats for n_repeats in range(10, 20)),
    *(generate_prose(seed, 80) for seed in range(20)),
    *[generate_prose(0, 80)] * 20,
    *(f"{generate_prose(1, 80)} {generate_prose(seed, 1)}" for seed in range(30, 35)),
    *(
        f"{generate_prose(seed, 80)} Ask Dr. Weber at desk{seed % 2}@mail.test"
        for seed in range(40, 45)
    ),
]


def drop_junk(docs: DataFrame) -> DataFrame:
    labels = docs.filter("doc_id % 2 = 0").selectExpr(
        "doc_id", "int(text NOT LIKE 'BUY%') AS quality"
    )
    return QualityFilter(host="host", path="path").keep_good(docs, labels)


def pseudonymise(docs: DataFrame) -> DataFrame:
    return replace_personal_data(docs, "made up for the test").filter("n_replaced = 2")


def pack(docs: DataFrame) -> DataFrame:
    return pack_best_fit(
        docs.withColumn("length", F.col("doc_id") % 4 + 3), 8, ["doc_id"]
    )


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister all map outputs of the local executor, as the scheduler does on executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    ("operator", "n_rows"),
    [
        (drop_junk, 50),
        (drop_exact_duplicates, 40),
        (near_duplicates.drop_near_duplicates, 26),
        (pseudonymise, 5),
        (pack, 60),
    ],
)
def test_results_are_unchanged_by_shuffle_joins_and_shuffle_loss(
    spark, table, request, monkeypatch, operator, n_rows
):
    rows = [
        (doc_id, text, f"host{doc_id % 3}", None if doc_id % 5 else "/")
        for doc_id, text in enumerate(TEXTS)
    ]
    docs = table("doc_id long, text string, host string, path string", rows)
    expected = sorted(operator(docs).collect())
    assert len(expected) == n_rows

    request.getfixturevalue("no_broadcast")
    request.getfixturevalue("many_tasks")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(near_duplicates, "_MOST_BROADCAST_KEYS", -1)
    shuffled_df = operator(docs.repartition(3, "doc_id"))
    assert sorted(shuffled_df.collect()) == expected

    simulate_shuffle_loss(spark)
    assert sorted(shuffled_df.collect()) == expected
