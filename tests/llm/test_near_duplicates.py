import random

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import jobs
from riskframe.llm.batches import to_byte_buffer
from riskframe.llm.components import connected_components
from riskframe.llm.minhash import MinHashConfig
from riskframe.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from riskframe.llm.scratch import ScratchDirectory
from riskframe.operators.matrices import to_matrix
from tests.llm.support import (
    DOCS_SCHEMA,
    components_by_brute_force,
    generate_prose,
    shingle_set,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def test_sample_corpus_components_match_brute_force(spark, corpus_dir, corpus_texts):
    components = components_by_brute_force(corpus_texts, 2)
    expected = [
        (
            doc_id,
            len(shingle_set(corpus_texts[doc_id], 2)),
            component_id,
            doc_id == component_id,
        )
        for doc_id, component_id in components.items()
    ]
    assert collect_sorted_rows(jobs.near_duplicates(spark, corpus_dir)) == sorted(
        expected
    )


def test_skewed_buckets_chains_and_borderline_pairs_match_brute_force(
    table, many_tasks, no_broadcast
):
    chain_words = generate_prose(3, 400).split()
    template = generate_prose(4, 100)
    variants = [apply_random_edits(template, seed, 4) for seed in range(60)]
    texts = [
        *(apply_random_edits(generate_prose(1, 100), seed, 1) for seed in range(300)),
        *(apply_random_edits(generate_prose(2, 100), seed, 3) for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *variants,
        *(f"{variant} more" for variant in variants[:20]),
        *[generate_prose(5, 30)] * 200,
        *("a b c d e", "a b c d e f", "p q r s", "p q r s t"),
    ]
    random.Random(0).shuffle(texts)
    expected = components_by_brute_force(dict(enumerate(texts)), 2)
    components_df = near_duplicate_components(
        table(DOCS_SCHEMA, enumerate(texts)).repartition(3),
        MinHashConfig(2),
        block_weight=16,
    )
    assert dict(components_df.select("doc_id", "component_id").collect()) == expected
    assert len(set(expected.values())) == 60


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    def make_text_pair(seed: int, n_shared: int) -> list[str]:
        n_unique = (100 - n_shared) // 2
        return [
            " ".join(f"w{seed}x{i}" for i in range(start, start + n_shared + n_unique))
            for start in (0, n_unique)
        ]

    config = MinHashConfig(shingle_words=1)
    pairs = np.arange(4000).reshape(-1, 2)
    for n_shared, expected_count in [(80, 2000), (50, 0)]:
        sketch = config.sketch(
            pa.array(
                [
                    text
                    for seed in range(2000)
                    for text in make_text_pair(seed, n_shared)
                ]
            )
        )
        signatures = to_byte_buffer(sketch.field("signature"))[0].reshape(4000, -1)
        bands = to_matrix(sketch.field("bands"))
        assert (
            len(
                config.plausible(
                    pairs, signatures, sketch.field("n_shingles").to_numpy()
                )
            )
            == expected_count
        )
        assert (bands[::2] == bands[1::2]).mean() == pytest.approx(
            (n_shared / 100) ** config.banding[1], rel=0.1
        )
        assert not expected_count or (bands[::2] == bands[1::2]).any(axis=1).all()


def test_connected_components_of_chain_and_star_graphs(spark, table):
    chain_nodes = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (900, 100),
    ]
    with ScratchDirectory(spark) as scratch:
        parents = collect_sorted_rows(
            connected_components(
                table("parent long, child long", map(sorted, edges)), scratch
            )
        )
    assert parents == [
        *((node, 0) for node in range(1, 24)),
        *((node, 100) for node in [*range(101, 400), 900]),
    ]


def test_deduplication_handles_nulls_duplicate_rows_and_blank_texts(table):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text.upper()} end"),
        (None, text),
        (None, other_text),
        (1, None),
        (2, ""),
        (3, " "),
    ]
    docs = with_clashing_columns(table(DOCS_SCHEMA, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted_rows(deduped_df)] == [
        (None, other_text),
        (1, None),
        (2, ""),
        (3, " "),
        (5, text),
    ]


def test_handles_empty_input(table):
    assert near_duplicate_components(table(DOCS_SCHEMA, [])).isEmpty()
