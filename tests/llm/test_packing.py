import bisect
import zlib

import numpy as np
import pandas as pd

from riskframe.llm import jobs
from riskframe.llm.packing import assemble_sequences, pack_best_fit, chunk_documents
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(layout: pd.DataFrame, capacity: int) -> None:
    layout = layout.sort_values(["sequence_id", "offset"])
    end_offsets = layout.groupby("sequence_id").length.cumsum()
    assert (
        layout.offset + layout.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    sequence_ids = layout.sequence_id.unique().tolist()
    assert sequence_ids == list(range(len(sequence_ids)))
    assert len(sequence_ids) <= 1.005 * best_fit_decreasing(
        layout.length.tolist(), capacity
    )


def test_sample_corpus_is_chunked_correctly_and_packed_efficiently(
    spark, corpus_dir, corpus_texts, tokenizer
):
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    layout = jobs.packing_layout(spark, corpus_dir).toPandas()
    assert sorted(layout.iloc[:, :5].itertuples(index=False, name=None)) == sorted(
        expected
    )
    assert_well_packed(layout, 2048)


def test_layout_with_skewed_lengths_is_independent_of_partitioning(
    spark, table, many_tasks
):
    lengths = [*np.random.default_rng(0).integers(1, 25, 2000).tolist(), *[5] * 1000]
    chunks = table("doc_id long, length long", enumerate(lengths))
    partitioned_layout = pack_best_fit(chunks.repartition(5), 24, ["doc_id"])
    assert_well_packed(partitioned_layout.toPandas(), 24)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert collect_sorted_rows(partitioned_layout) == collect_sorted_rows(
        pack_best_fit(chunks, 24, ["doc_id"])
    )


def test_sequence_assembly_handles_nulls_and_duplicate_rows(table):
    def serialize_ids(*ids: int) -> bytes:
        return np.array(ids, "<u4").tobytes()

    rows = [
        (1, serialize_ids(1, 2, 3, 4, 5)),
        (2, serialize_ids(6, 7)),
        (2, serialize_ids(6, 7)),
        (None, None),
        (3, b""),
    ]
    chunks = chunk_documents(
        with_clashing_columns(table("doc_id long, ids binary", rows)),
        capacity=4,
        separator=9,
    )
    sequences = assemble_sequences(
        pack_best_fit(with_clashing_columns(chunks), 4, ["doc_id", "piece"])
    ).collect()
    assert sorted(
        (np.frombuffer(row.ids, "<u4").tolist(), row.offsets) for row in sequences
    ) == [
        ([1, 2], [0]),
        ([3, 4, 5, 9], [0]),
        *[([6, 7, 9, 9], [0, 3])] * 2,
    ]


def test_handles_invalid_lengths_and_empty_input(table):
    chunks = table(
        "doc_id long, length long, offset string",
        [(1, None, "x"), (2, 0, "x"), (3, 9, "x")],
    )
    assert collect_sorted_rows(pack_best_fit(chunks, 8, ["doc_id"])) == [
        (1, None, None, None),
        (2, 0, None, None),
        (3, 9, None, None),
    ]
    assert pack_best_fit(chunks.limit(0), 8, ["doc_id"]).isEmpty()
