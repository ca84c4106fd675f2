"""Generate a copy of the lender's tables with realistic data quality issues."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from riskframe.sources.schemas import SCHEMAS

# Synthetic categorical levels that exercise edge cases in quoting, case-insensitive column names and sorting.
EDGE_CASE_LEVELS = [
    "closed",
    "Closed ",
    " M",
    "a.b`c",
    'it\'s "x", y\\',
    "${env:HOME}",
    "two\nlines",
    "～",
    "😀",
]

# In these tables, rows sharing an ID must be exact duplicates, so rows are duplicated only after noise is injected.
_TABLES_WITH_EXACT_DUPLICATES = ("bureau", "score_requests")
_TABLES_WITH_DUPLICATES = (
    *_TABLES_WITH_EXACT_DUPLICATES,
    "bureau_balance",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Write shuffled tables with nulls, edge-case levels, duplicates and a third of history skewed to one applicant."""
    rng = np.random.default_rng(7)
    hot_key = pq.read_table(f"{source_dir}/application_train.parquet")["sk_id_curr"][0]
    for name in (*SCHEMAS, "attribution_values"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in _TABLES_WITH_EXACT_DUPLICATES:
            table = table.take(np.unique(table.column(0), return_index=True)[1])
        n_rows = table.num_rows
        for column_index, field in enumerate(table.schema):
            if (
                column_index == 0
                or field.name in ("target", "requested_at")
                or name == "served_model"
            ):
                continue
            values = table[field.name]
            if field.name in ("sk_id_curr", "id_client"):
                values = pc.if_else(rng.random(n_rows) < 1 / 3, hot_key, values)
            if field.type == pa.string():
                values = pc.if_else(
                    rng.random(n_rows) < 0.02,
                    pa.array(rng.choice(EDGE_CASE_LEVELS, n_rows)),
                    values,
                )
            values = pc.if_else(
                rng.random(n_rows) < 0.03, pa.scalar(None, field.type), values
            )
            table = table.set_column(column_index, field.name, values)
        duplicate_indices = rng.integers(
            n_rows, size=n_rows // 10 if name in _TABLES_WITH_DUPLICATES else 0
        )
        pq.write_table(
            table.take(rng.permutation(np.r_[np.arange(n_rows), duplicate_indices])),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
