"""Detect duplicate rows and columns using null-safe equality and exact string comparison."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote
from riskframe.operators.reshape import explode_columns

COPIES_COLUMN = "_copies"
_COPIES_PER_CHUNK = 10_000


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each distinct row that occurs more than once, with its occurrence count in `_copies`."""
    counts_df = df.sparkSession.sql(
        f"SELECT *, count(*) AS {COPIES_COLUMN} FROM {{rows}} GROUP BY ALL", rows=df
    )
    return counts_df.filter(F.col(COPIES_COLUMN) > 1)


def explode_duplicates(duplicates_df: DataFrame) -> DataFrame:
    """Explode the output of `find_duplicate_rows` into one row per occurrence, excluding the first.

    Heavily duplicated rows are split into chunks and exploded across tasks to avoid skew.
    """
    columns = [quote(name) for name in duplicates_df.columns if name != COPIES_COLUMN]
    chunks_df = duplicates_df.selectExpr(
        "*", f"explode(sequence(1L, {COPIES_COLUMN} - 1, {_COPIES_PER_CHUNK})) AS _done"
    )
    return (
        chunks_df.repartition(F.expr(f"xxhash64(_done, {', '.join(columns)})"))
        .selectExpr(
            "*",
            f"explode(sequence(1L, least({_COPIES_PER_CHUNK}, {COPIES_COLUMN} - _done))) AS _copy",
        )
        .selectExpr(*columns)
    )


def find_duplicate_columns(df: DataFrame) -> dict[str, str]:
    """Map each duplicate column to the first column with the same type and the same value in every row.

    All columns are fingerprinted in one scan. Matches are then verified row by row, reading only the
    candidate columns, so hash collisions cannot affect the result.
    """
    fingerprints = _fingerprint_columns(df)
    columns_by_fingerprint = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_fingerprint[data_type, fingerprints.get(name)].append(name)

    duplicate_of = {}
    candidate_groups = [
        names for names in columns_by_fingerprint.values() if len(names) > 1
    ]
    while candidate_groups:
        pairs = [
            (name, first) for first, *others in candidate_groups for name in others
        ]
        mismatch_counts = df.selectExpr(
            *(f"count_if(NOT {quote(a)} <=> {quote(b)})" for a, b in pairs)
        ).first()
        duplicate_of.update(
            pair for pair, count in zip(pairs, mismatch_counts) if count == 0
        )
        unmatched = (
            [name for name in others if name not in duplicate_of]
            for _, *others in candidate_groups
        )
        candidate_groups = [names for names in unmatched if len(names) > 1]
    return duplicate_of


def _fingerprint_columns(df: DataFrame) -> dict[str, int]:
    """Fingerprint each column, salting values with their row's hash to distinguish equal values in different rows."""
    names = [quote(name) for name in df.columns]
    hashed_df = df.selectExpr("*", f"xxhash64({', '.join(names)}) AS _row")
    digests_df = explode_columns(
        hashed_df, df.columns, {"digest": [f"xxhash64(_row, {name})" for name in names]}
    )
    return dict(digests_df.groupBy("column_name").agg(F.bit_xor("digest")).collect())
