"""All folds of a model are oversampled concurrently, so the broadcasts built for their joins must stay small."""

from collections.abc import Iterator

import pytest

from riskframe.operators import neighbours
from riskframe.operators.ranking import with_row_numbers
from riskframe.sources.storage import materialize

MAX_BROADCAST_BYTES = 2 * 1024 * 1024


def broadcast_metrics(df, metric: str) -> list[int]:
    """Execute `df` and return the given metric for each broadcast exchange in its final plan."""

    def walk(node) -> Iterator[int]:
        if node.nodeName() == "BroadcastExchange":
            yield node.metrics().apply(metric).value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


def test_row_numbering_broadcasts_stay_below_size_limit(spark, many_tasks):
    numbered_df = with_row_numbers(
        spark.range(1000).selectExpr("999 - id AS id"), [], ["id"]
    )
    assert max(broadcast_metrics(numbered_df, "dataSize")) < MAX_BROADCAST_BYTES
    assert numbered_df.filter("place = id + 1 AND group_size = 1000").count() == 1000


@pytest.fixture
def graphs(spark, many_tasks, monkeypatch):
    """Capture the unmaterialized DataFrames of the initial neighbour search and one refinement iteration."""
    points = materialize(
        spark.range(300).selectExpr(
            "id", "transform(sequence(1, 30), n -> sin(id * id * n)) vector"
        )
    )
    plans = []
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda graph: plans.append(graph) or materialize(graph),
    )
    monkeypatch.setattr(neighbours, "_MOST_REFINEMENTS", 1)
    neighbours.find_nearest_neighbours(points, 5, block_rows=32, orderings=2)
    assert len(plans) == 2
    return plans


def test_neighbour_search_broadcasts_stay_below_size_limit(graphs):
    assert (
        max(size for graph in graphs for size in broadcast_metrics(graph, "dataSize"))
        < MAX_BROADCAST_BYTES
    )


def test_neighbour_search_broadcasts_at_most_one_row_per_partition(spark, graphs):
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        max(
            n_rows
            for graph in graphs
            for n_rows in broadcast_metrics(graph, "numOutputRows")
        )
        <= n_partitions
    )
