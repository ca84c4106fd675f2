import numpy as np
import pyarrow as pa

from riskframe.llm import jobs, jobs_sql
from riskframe.llm.maxscore import ShardIndex, quantized_terms, find_top_k_matches
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_table, collect_sorted_rows, run_sql

SPARSE_VECTOR_SCHEMA = "vec_id long, terms map<string,long>"


def test_nearest_embeddings_match_reference_sql(spark, corpus_dir):
    assert_same_table(
        jobs.nearest_embeddings(spark, corpus_dir),
        run_sql(jobs_sql.NEAREST_EMBEDDINGS, corpus_dir),
    )


def test_sharded_search_of_sparse_signed_vectors_matches_brute_force(spark, many_tasks):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (400, 12)) * (rng.random((400, 12)) < 0.25)
    matrix[::3] = matrix[0]
    rows = [
        (vec_id, {f"t{term}": int(row[term]) for term in np.flatnonzero(row)})
        for vec_id, row in enumerate(matrix)
    ]
    corpus = spark.createDataFrame(rows, SPARSE_VECTOR_SCHEMA)
    expected = []
    for query_id, scores in enumerate(matrix[:60] @ matrix.T):
        top_ids = sorted(
            set(range(400)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert (
        collect_sorted_rows(
            find_top_k_matches(
                corpus.filter("vec_id < 60"), corpus, 7, shard_rows=70, block_rows=25
            )
        )
        == expected
    )


def test_low_weight_common_term_is_probed_only_for_candidates(monkeypatch):
    rare_term_rows = range(0, 1000, 100)
    terms, weights = zip(
        *(
            ([1, 2], [1, 50 + row]) if row in rare_term_rows else ([1], [1])
            for row in range(1000)
        )
    )
    index = ShardIndex(
        pa.table({"id": range(1000), "terms": terms, "weights": weights})
    )
    probe_sizes, original_probe = [], index._probe
    monkeypatch.setattr(
        index,
        "_probe",
        lambda slot, rows: probe_sizes.append(len(rows)) or original_probe(slot, rows),
    )
    assert index.search(np.array([1, 2]), np.array([1, 1]), 2) == [
        (900, 951),
        (800, 851),
    ]
    assert probe_sizes == [2]


def test_handles_nulls_duplicates_mismatched_dimensions_and_overflow(table):
    rows = [
        (0, [1.0, 1.0]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [-0.001, 0.0, 9.0]),
        (4, [1e30, 1e30]),
        (None, [1.0]),
    ]
    vectors = table(
        "vec_id long, vector array<float>", [*rows, (5, None), (6, [1.0, None])]
    )
    corpus = with_clashing_columns(
        vectors.withColumn("terms", quantized_terms("vector", 256))
    )
    assert collect_sorted_rows(
        find_top_k_matches(corpus.filter("vec_id IN (0, 5)"), corpus, 9)
    ) == [
        (0, 1, 4, 2**63 - 1),
        (0, 2, 1, 65536),
        (0, 3, 2, 0),
        (0, 4, 3, -256),
    ]


def test_handles_empty_queries_or_corpus(spark):
    vector_df = spark.createDataFrame([(0, {})], SPARSE_VECTOR_SCHEMA)
    for queries, corpus in [
        (vector_df.limit(0), vector_df),
        (vector_df, vector_df.limit(0)),
        (vector_df, vector_df),
    ]:
        assert not find_top_k_matches(queries, corpus, 5).collect()
