"""Near-duplicate detection using MinHash LSH, Bayesian candidate pruning and exact Jaccard verification.

Documents with identical shingle sets collapse into one node, and nodes are bucketed by band key. Two passes then cover
every pair in every bucket, with no cap on pairs or bucket size. The first compares each node with its bucket's most
central node, which connects a duplicate cluster of any size in linear work. The second compares only nodes that are
still in different components.

Texts are not truncated. A null text or one without words has an empty shingle set and matches nothing. A document is a
distinct (id, text), so duplicate rows count once. A document with a null id is matched like any other, but represents
its component only if all members have null ids. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.batches import map_blocks, text_or_empty
from riskframe.llm.components import connected_components, merge_components
from riskframe.llm.minhash import SKETCH_SCHEMA, MinHashConfig
from riskframe.llm.scratch import ScratchDirectory
from riskframe.llm.skew import join_skewed_groups
from riskframe.llm.tiles import find_links_within_groups
from riskframe.operators.joins import broadcast_if_small
from riskframe.operators.ranking import top_k
from riskframe.sources.storage import materialize

# Approximate number of short documents on each side of a block comparison. Does not affect the result.
BLOCK_WEIGHT = 256

# This many document keys take about 32 MB.
_MOST_BROADCAST_KEYS = 500_000


def near_duplicate_components(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return one row per document with `key`, `n_shingles`, `component_id` (its component's smallest id) and `kept`.

    Only the `key` and `text` columns are read.
    """
    doc_id = F.col("document.id")
    component_id = F.col("first.id")
    return _compute_components(docs, similarity, key, text, block_weight).select(
        doc_id.alias(key),
        "n_shingles",
        component_id.alias("component_id"),
        F.expr("document = first").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns regardless of name."""
    components = _compute_components(docs, similarity, key, text, BLOCK_WEIGHT)
    keyed_rows = docs.select(
        F.struct("*").alias("row"), _document_join_key(docs, key, text)
    )
    duplicate_keys = components.filter("document != first OR copies > 1").select(
        "document"
    )
    unique_rows = keyed_rows.join(
        broadcast_if_small(duplicate_keys), "document", "left_anti"
    ).select("row.*")
    repeated_canonical_keys = components.filter(
        "document = first AND copies > 1"
    ).select("document")
    if repeated_canonical_keys.isEmpty():
        return unique_rows
    canonical_copies = keyed_rows.join(
        broadcast_if_small(repeated_canonical_keys), "document", "left_semi"
    )
    return unique_rows.union(
        top_k(canonical_copies, ["document"], [F.to_json("row")], 1).select("row.*")
    )


def _document_join_key(docs: DataFrame, key: str, text: str) -> Column:
    """Build a non-null join key that sorts documents by id, with null ids last."""
    fields = (
        docs[key].isNull().alias("unnamed"),
        docs[key].alias("id"),
        F.xxhash64(text_or_empty(text)).alias("text"),
    )
    return F.struct(*fields).alias("document")


def _compute_components(
    docs: DataFrame, similarity: MinHashConfig, key: str, text: str, block_weight: int
) -> DataFrame:
    """Return each `document` with its `n_shingles`, row count (`copies`) and canonical document (`first`)."""
    texts = docs.select(
        _document_join_key(docs, key, text), text_or_empty(text).alias("text")
    )
    sketch = map_blocks(similarity.sketch, F.col("text"), SKETCH_SCHEMA)
    with ScratchDirectory(docs.sparkSession) as scratch:
        sketches = scratch.store(
            texts.select("document", sketch.alias("sketch")).select(
                "document", "sketch.*"
            )
        )
        nodes = scratch.store(_deduplicate_sketches(sketches))
        members = scratch.store(_bucket_members(nodes, scratch))
        candidates = scratch.store(_join_candidate_texts(nodes, members, texts))

        def find_edges(groups: DataFrame) -> DataFrame:
            return scratch.store(
                find_links_within_groups(
                    scratch.store(groups), candidates, similarity, block_weight, scratch
                )
            )

        non_centres = scratch.store(_non_centre_members(members, scratch))
        parents = connected_components(
            find_edges(_group_by_centre(non_centres)), scratch
        )
        extra_edges = find_edges(_find_unmerged_buckets(non_centres, parents, scratch))
        if not extra_edges.isEmpty():
            parents = merge_components(
                parents, connected_components(extra_edges, scratch), scratch
            )
        return materialize(_label_documents(sketches, nodes, parents, scratch))


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with its first document. Ids are unstable until stored."""
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "bands", "signature")
    )
    grouped = sketches.filter("n_shingles > 0").groupBy("digest")
    unique_sketches = grouped.agg(
        F.min("document").alias("document"), F.count("*").alias("rows"), *sketch_aggs
    )
    return unique_sketches.withColumn("node", F.monotonically_increasing_id())


def _bucket_members(nodes: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the members of each LSH bucket that contains more than one node.

    A node's `centrality` is the total size of its buckets, and `is_first` flags one row per node.
    """
    banded = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared_buckets = scratch.store(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    node_window = Window.partitionBy("node")
    return join_skewed_groups(
        banded, shared_buckets, "bucket", spread_by="node"
    ).select(
        *banded.columns,
        F.sum("members").over(node_window).alias("centrality"),
        (F.col("bucket") == F.min("bucket").over(node_window)).alias("is_first"),
    )


def _join_candidate_texts(
    nodes: DataFrame, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the sketch and text of each node in a shared bucket. Other texts are not processed further."""
    candidate_ids = members.filter("is_first").select("node")
    maybe_broadcast = (
        F.broadcast if candidate_ids.count() <= _MOST_BROADCAST_KEYS else lambda df: df
    )
    candidates = nodes.join(maybe_broadcast(candidate_ids), "node", "left_semi")
    node_texts = texts.join(
        maybe_broadcast(candidates.select("document", "node")), "document"
    ).select("node", "text")
    return candidates.select("node", "bands", "signature").join(
        node_texts.dropDuplicates(["node"]), "node"
    )


def _non_centre_members(members: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the members of each bucket except its `centre`, the node with the highest centrality."""
    centre = F.max(F.struct("centrality", "node", "n_shingles")).alias("centre")
    centres = scratch.store(
        members.groupBy("bucket").agg(centre, F.count("*").alias("members"))
    )
    return join_skewed_groups(members, centres, "bucket", spread_by="node").filter(
        "node != centre.node"
    )


def _group_by_centre(non_centres: DataFrame) -> DataFrame:
    """Build one group per centre: the centre as the probe, plus the distinct nodes assigned to it in any bucket."""
    stacked = non_centres.selectExpr(
        "centre.node AS group",
        "stack(2, centre.node, centre.n_shingles, true, node, n_shingles, false) AS (node, n_shingles, is_probe)",
    )
    return stacked.distinct().withColumns(
        {"party": F.col("is_probe").cast("long"), "label": F.col("node")}
    )


def _find_unmerged_buckets(
    non_centres: DataFrame, parents: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Find buckets whose non-centre nodes span multiple components. Nodes outside the largest one are probes."""
    labelled = _with_component_labels(
        non_centres.filter("members > 2").select("bucket", "node", "n_shingles"),
        parents,
    )
    component_sizes = labelled.groupBy("bucket", "label").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "label")).alias("largest"),
        F.sum("count").alias("members"),
    )
    return (
        join_skewed_groups(
            labelled, scratch.store(bucket_stats), "bucket", spread_by="node"
        )
        .filter("largest.count < members")
        .selectExpr(
            *labelled.columns, "label AS party", "label != largest.label AS is_probe"
        )
        .withColumnRenamed("bucket", "group")
    )


def _with_component_labels(df: DataFrame, parents: DataFrame) -> DataFrame:
    joined = df.join(parents.withColumnRenamed("child", "node"), "node", "left")
    return joined.select(*df.columns, F.coalesce("parent", "node").alias("label"))


def _label_documents(
    sketches: DataFrame, nodes: DataFrame, parents: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    labelled = _with_component_labels(
        nodes.select("node", "digest", "document", "rows"), parents
    )
    components = labelled.groupBy("label").agg(
        F.min("document").alias("first"),
        F.count("*").alias("members"),
        F.sum("rows").alias("all_rows"),
    )
    dup_nodes = join_skewed_groups(
        labelled,
        scratch.store(components.filter("all_rows > 1")),
        "label",
        spread_by="node",
    )
    canonical_docs = scratch.store(
        dup_nodes.select("digest", "first", F.col("rows").alias("members"))
    )

    # Documents without words share a digest and could skew the join, so give each its own non-matching key.
    digest = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(
        F.unhex(F.hex(F.xxhash64("document")))
    )
    documents = sketches.groupBy("document", digest.alias("digest"), "n_shingles").agg(
        F.count("*").alias("copies")
    )
    joined = join_skewed_groups(
        documents, canonical_docs, "digest", spread_by="document", how="left"
    )
    return joined.select(
        "document",
        "n_shingles",
        "copies",
        F.coalesce("first", "document").alias("first"),
    )
