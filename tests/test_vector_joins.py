"""Check that DataFrames of vectors are never broadcast, as Spark underestimates their size."""

import re

import pytest

from riskframe.operators import neighbours
from riskframe.operators.oversampling import synthesize_minority
from riskframe.operators.profiling import class_counts
from riskframe.sources.storage import materialize


@pytest.fixture(scope="module")
def points(spark):
    vector_expr = "transform(sequence(1, 30), n -> hash(id, n) / 1e9) AS vector"
    return materialize(
        spark.range(300).selectExpr("id", "int(id < 100) AS label", vector_expr)
    )


def get_broadcast_columns(df) -> set[str]:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) BroadcastExchange\n(.*)", plan)))
    )


def test_nearest_neighbour_search_does_not_broadcast_vectors(points, monkeypatch):
    graphs = []
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda graph: graphs.append(graph) or materialize(graph),
    )
    monkeypatch.setattr(neighbours, "_MOST_REFINEMENTS", 1)
    assert (
        neighbours.find_nearest_neighbours(
            points, 5, block_rows=32, orderings=1
        ).count()
        == 1500
    )
    assert ["vector" in get_broadcast_columns(graph) for graph in graphs] == [
        False,
        False,
    ]


def test_oversampling_does_not_broadcast_vectors(points):
    synthetic_df = synthesize_minority(points, class_counts(points, "label"))
    assert len(synthetic_df.collect()) == 100
    assert get_broadcast_columns(synthetic_df).isdisjoint({"vector", "start", "end"})
