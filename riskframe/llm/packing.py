"""Best-fit packing of tokenized documents into training sequences, in bulk-synchronous iterations.

Only documents longer than a sequence are split (Ding et al., 2024). Each iteration then

1. range-sorts the pending chunks and the gaps (remaining capacity) of the open sequences together, largest first;
2. matches every chunk with its successor: the smallest available gap that fits it;
3. shrinks the gaps by their assigned chunks, and leaves unmatched chunks for the next iteration.

In this sort order, assignment reduces to bracket matching, with gaps opening and chunks closing. When chunks compete
for a gap, the higher-ranked one gets it and the other gets the next larger gap. Matched rows are adjacent among rows
of equal nesting depth, so matching needs only one window function. Depth is computed from a row's rank in its
partition (`slice`) plus a prefix sum over earlier partitions. A frequent length spans many partitions and depths, and
no depth has more than two rows per length.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.bpe import ID_BYTES
from riskframe.llm.expressions import total
from riskframe.llm.scratch import ScratchDirectory
from riskframe.operators.joins import broadcast_if_small
from riskframe.operators.reshape import create_metadata_df, union_all
from riskframe.sources.storage import materialize

# A gap sorts before a chunk of the same size, since the chunk fits in it.
_GAP, _PIECE = 0, 1
_NEW_SLICE = -1


class _Run(NamedTuple):
    """Consecutive rows of the same size and kind within a sorted partition."""

    size: int
    kind: int
    slice: int
    first_row: int
    rows: int


def chunk_documents(
    docs: DataFrame,
    capacity: int,
    separator: int,
    key: str = "doc_id",
    ids: str = "ids",
) -> DataFrame:
    """Append the `separator` id to each document and split it into chunks (`key`, `piece`, `start`, `length`, `ids`).

    `ids` use the `bpe.pack_token_ids` format. Long documents are split into chunks of `capacity` tokens; the first
    chunk may be shorter. A null or empty document yields only the separator. Every row is chunked, regardless of key.
    """
    separator_bytes = F.lit(separator.to_bytes(ID_BYTES, "little"))
    tokens = docs.select(
        docs[key].alias("id"),
        F.concat(F.coalesce(ids, F.lit(b"")), separator_bytes).alias("tokens"),
    )
    last_index = F.expr(f"length(tokens) div {ID_BYTES} - 1")
    chunk_ends = F.sequence(last_index % capacity + 1, last_index + 1, F.lit(capacity))
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    length = F.col("end") - start
    return tokens.select(
        "*", F.posexplode_outer(chunk_ends).alias("piece", "end")
    ).select(
        F.col("id").alias(key),
        "piece",
        start.alias("start"),
        length.alias("length"),
        F.substring(
            "tokens",
            (start * ID_BYTES + 1).cast("int"),
            (length * ID_BYTES).cast("int"),
        ).alias("ids"),
    )


def pack_best_fit(
    chunks: DataFrame, capacity: int, keys: Sequence[str], length: str = "length"
) -> DataFrame:
    """Add a zero-based `sequence_id` and a contiguous `offset` within it, replacing any columns with those names.

    Every row is packed, including duplicates. `keys` only break ties between equal lengths, so that the layout does
    not depend on partitioning; they may be null. A row whose length is null or outside 1 to `capacity` cannot be
    packed and gets nulls. The iterations use only lengths; the other columns are shuffled at most once.
    """
    indexed = materialize(
        chunks.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")
        )
    )
    row = F.col("row")
    pending = indexed.filter(row[length].between(1, capacity)).select(
        row[length].cast("int").alias("size"),
        F.lit(_PIECE).alias("kind"),
        F.xxhash64(*(row[key] for key in keys)).alias("tie"),
        "id",
    )
    with ScratchDirectory(chunks.sparkSession) as scratch:
        assignments = broadcast_if_small(_assign_chunks(pending, capacity, scratch))
    input_cols = (
        row[name].alias(name)
        for name in chunks.columns
        if name.lower() not in ("sequence_id", "offset")
    )
    return indexed.join(assignments, "id", "left").select(
        *input_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its packed `ids` and the `offsets` where the attention mask must reset."""
    parts = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return parts.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _assign_chunks(
    pending: DataFrame, capacity: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return each chunk's `id`, `sequence_id` and `offset`. Each iteration roughly halves the max pending length."""
    empty_array = F.array().cast("array<struct<size:int,tie:long,id:long>>")
    states = [
        scratch.store(
            _range_partition_and_sort(pending.withColumn("taken", empty_array))
        )
    ]
    n_sequences = 0
    while _count_by_size(runs := _collect_runs(states[-1]), _PIECE):
        new_run = _Run(
            capacity,
            _GAP,
            _NEW_SLICE,
            first_row=n_sequences,
            rows=_count_new_sequences(runs, capacity),
        )
        state = (
            states[-1]
            .drop("taken")
            .unionByName(_create_empty_sequences(pending.sparkSession, new_run))
        )
        states.append(
            scratch.store(
                _range_partition_and_sort(
                    _match_chunks_to_gaps(state, [new_run, *runs])
                )
            )
        )
        n_sequences += new_run.rows

    # The chunks assigned to a sequence in an iteration end where its remaining gap begins.
    assigned = union_all(states).select(
        "id", "size", "taken", F.posexplode("taken").alias("at", "piece")
    )
    suffix_sizes = F.slice("taken.size", F.col("at") + 1, capacity)
    offset = F.aggregate(
        suffix_sizes, capacity - F.col("size"), lambda end, size: end - size
    )
    return assigned.select(
        "piece.id",
        F.col("id").alias("sequence_id"),
        offset.cast("long").alias("offset"),
    )


def _range_partition_and_sort(state: DataFrame) -> DataFrame:
    sort_cols = [F.desc("size"), "kind", "tie", "id"]
    sorted_state = state.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return sorted_state.withColumns(
        {"slice": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
    )


def _collect_runs(state: DataFrame) -> list[_Run]:
    """Collect the runs in sort order. There are at most two per size plus one per partition, for any row count."""
    run_stats = (
        state.groupBy("size", "kind", "slice")
        .agg(F.min("row"), F.count("*"))
        .coalesce(1)
    )
    return sorted(
        (_Run(*run) for run in run_stats.collect()),
        key=lambda run: (-run.size, run.kind, run.slice),
    )


def _count_by_size(runs: Sequence[_Run], kind: int) -> Counter[int]:
    counts = Counter()
    for run in runs:
        if run.kind == kind:
            counts[run.size] += run.rows
    return counts


def _count_gap_slots(gap_size: int, sorted_lengths: Sequence[int]) -> int:
    """Count the chunks a gap can accept in one iteration, based on the longest pending length that fits."""
    n_fitting = bisect_right(sorted_lengths, gap_size)
    return gap_size // sorted_lengths[n_fitting - 1] if n_fitting else 0


def _count_new_sequences(runs: Sequence[_Run], capacity: int) -> int:
    """Count the new sequences needed to fit the longest chunks, and the tokens of all chunks over half that length."""
    chunk_counts = _count_by_size(runs, _PIECE)
    gap_counts = _count_by_size(runs, _GAP)
    lengths = sorted(chunk_counts)
    slots_per_sequence = _count_gap_slots(capacity, lengths)
    needed = excess_tokens = excess_chunks = 0
    for size in range(capacity, lengths[-1] // 2, -1):
        excess_tokens += (chunk_counts[size] - gap_counts[size]) * size
        excess_chunks += chunk_counts[size] - gap_counts[size] * _count_gap_slots(
            size, lengths
        )
        unassigned = excess_chunks if capacity // size == slots_per_sequence else 0
        needed = max(
            needed,
            math.ceil(excess_tokens / capacity),
            math.ceil(unassigned / slots_per_sequence),
        )
    return needed


def _create_empty_sequences(spark: SparkSession, run: _Run) -> DataFrame:
    constants = {
        "size": F.lit(run.size),
        "kind": F.lit(run.kind),
        "slice": F.lit(run.slice),
    }
    sequence_ids = spark.range(run.first_row, run.first_row + run.rows)
    return sequence_ids.withColumns(
        {**constants, "tie": F.col("id"), "row": F.col("id")}
    )


def _match_chunks_to_gaps(state: DataFrame, runs: Sequence[_Run]) -> DataFrame:
    """Assign chunks to gaps, shrinking each gap and listing its chunks in `taken`. Drop gaps that fit no chunk."""
    ranked = state.join(
        F.broadcast(_compute_run_depths(state.sparkSession, runs)),
        ["size", "kind", "slice"],
    )
    is_gap = F.col("kind") == _GAP
    step = F.col("step")
    depth_before = F.col("first_depth") + (F.col("row") - F.col("first_row")) * step
    # A slot is filled only if the depth later drops below it, so skip slots that would stay empty.
    min_depth = F.when(is_gap, F.greatest(depth_before, "lowest_later") + 1).otherwise(
        depth_before
    )
    max_depth = F.when(is_gap, depth_before + step).otherwise(depth_before)
    exploded = ranked.filter(min_depth <= max_depth).withColumn(
        "depth", F.explode(F.sequence(min_depth, max_depth))
    )

    current_row = F.struct("size", "kind", "tie", "id")
    matching_gap = F.lag(current_row).over(
        Window.partitionBy("depth").orderBy(F.desc("size"), "kind")
    )
    matched = exploded.withColumn("gap", matching_gap).filter(~is_gap)
    assignments = matched.select(
        F.coalesce("gap", current_row).alias("holder"),
        F.when(F.col("gap").isNotNull(), F.struct("size", "tie", "id")).alias("piece"),
    )
    open_gaps = ranked.filter(step > 0).select(current_row.alias("holder"))
    return (
        union_all([assignments, open_gaps])
        .groupBy("holder.size", "holder.kind", "holder.tie", "holder.id")
        .agg(F.sort_array(F.collect_list("piece"), asc=False).alias("taken"))
        .withColumn("size", F.col("size") - total(F.col("taken.size")))
    )


def _compute_run_depths(spark: SparkSession, runs: Sequence[_Run]) -> DataFrame:
    """Compute each run's depth change per row, its starting depth, and the minimum depth after it."""
    lengths = sorted(_count_by_size(runs, _PIECE))
    steps = [
        _count_gap_slots(run.size, lengths) if run.kind == _GAP else -1 for run in runs
    ]
    depths = list(
        accumulate((run.rows * step for run, step in zip(runs, steps)), initial=0)
    )
    suffix_minima = list(accumulate(reversed(depths[1:]), min))[::-1]
    schema = "size int, kind int, slice int, first_row long, rows long, step long, first_depth long, lowest_later long"
    return create_metadata_df(
        spark,
        [(*run, *stats) for run, *stats in zip(runs, steps, depths, suffix_minima)],
        schema,
    )
