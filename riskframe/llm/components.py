"""Connected components using alternating star operations (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.scratch import ScratchDirectory
from riskframe.llm.skew import join_skewed_groups


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each `child` to its component's smallest node, given materialized edges from `child` to a smaller `parent`.

    The smallest node (the root) never appears as a child. Edges stay distributed and their count never grows.
    High-degree nodes are split across tasks, and a chain converges in a logarithmic number of iterations.
    """
    while not (unconverged := scratch.store(_find_unconverged_nodes(edges))).isEmpty():
        # Link each node's other parents to its minimum parent (small-star), then its children (large-star).
        small_star = _join_min_parent(edges, unconverged, "child").selectExpr(
            "IF(parent != lowest, parent, child) AS child",
            "coalesce(lowest, parent) AS parent",
        )
        large_star = _join_min_parent(small_star, unconverged, "parent").selectExpr(
            "child", "coalesce(lowest, parent) AS parent"
        )
        edges = scratch.store(large_star.distinct())
    return edges


def merge_components(
    parents: DataFrame, merges: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Combine two `connected_components` results, where `merges` connects the roots of `parents`."""
    sizes = parents.groupBy("parent").agg(F.count("*").alias("members"))
    roots = scratch.store(
        sizes.join(
            merges.selectExpr("child AS parent", "parent AS root"), "parent", "left"
        )
    )
    joined = join_skewed_groups(parents, roots, "parent", spread_by="child")
    return scratch.store(
        joined.select(
            "child", F.coalesce("root", "parent").alias("parent")
        ).unionByName(merges)
    )


def _join_min_parent(
    edges: DataFrame, unconverged: DataFrame, join_key: str
) -> DataFrame:
    nodes = unconverged.withColumnRenamed("node", join_key)
    return join_skewed_groups(
        edges, nodes, join_key, spread_by=F.struct("child", "parent"), how="left"
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a parent and at least one other edge, with their minimum parent as `lowest`."""
    endpoints = edges.selectExpr(
        "stack(2, child, parent, parent, NULL) AS (node, above)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("above").alias("lowest"), F.count("*").alias("members")
    )
    return nodes.filter("lowest IS NOT NULL AND members > 1")
