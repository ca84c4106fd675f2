"""SQL fragments shared by the DuckDB implementations of the jobs. They favour clear correctness over performance."""

from collections.abc import Callable, Iterable, Sequence

from riskframe.sources.catalog import NON_FEATURE_COLUMNS
from riskframe.sources.schemas import SCHEMAS, STRING


def get_numeric_columns(table: str, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric columns in a table's declared schema, except those in `exclude`."""
    return [
        field.name
        for field in SCHEMAS[table]
        if field.dataType != STRING and field.name not in exclude
    ]


def get_text_columns(table: str) -> list[str]:
    """Return the text columns in a table's declared schema."""
    return [field.name for field in SCHEMAS[table] if field.dataType == STRING]


def union_all_sql(items: Iterable, build_query: Callable[..., str]) -> str:
    """Build one query per item and combine them with UNION ALL."""
    return "(" + "\nUNION ALL ".join(f"({build_query(item)})" for item in items) + ")"


def unpivot_numeric_sql(
    source: str, columns: Sequence[str], id_columns: str = ""
) -> str:
    """Build a query that unpivots numeric columns into `column_name` and a double `value`, keeping `id_columns`."""
    return _unpivot_sql(source, columns, id_columns, "value", "DOUBLE")


def unpivot_text_sql(source: str, columns: Sequence[str], id_columns: str = "") -> str:
    """Build a query that unpivots text columns into `column_name` and `level`, keeping `id_columns`."""
    return _unpivot_sql(source, columns, id_columns, "level", "VARCHAR")


def _unpivot_sql(
    source: str,
    columns: Sequence[str],
    id_columns: str,
    value_column: str,
    data_type: str,
) -> str:
    cast_exprs = ", ".join(f"{column}::{data_type}" for column in columns)
    return f"""(
        SELECT unnest({list(columns)}::VARCHAR[]) AS column_name, unnest([{cast_exprs}]::{data_type}[]) AS {value_column}, {id_columns}
        FROM {source}
    )"""


def unpivot_mixed_sql(
    source: str,
    numbers: Sequence[str],
    text_columns: Sequence[str],
    id_columns: str = "",
) -> str:
    """Build a query that unpivots numeric columns into `value` and text columns into `level`."""
    return f"(FROM {unpivot_numeric_sql(source, numbers, id_columns)} UNION ALL BY NAME FROM {unpivot_text_sql(source, text_columns, id_columns)})"


def unpivot_tables_sql(tables: Sequence[str]) -> str:
    """Build a query that unpivots every column of the given tables, tagging each row with `table_name`."""
    return union_all_sql(
        tables,
        lambda table: "FROM "
        + unpivot_mixed_sql(
            table,
            get_numeric_columns(table),
            get_text_columns(table),
            f"'{table}' AS table_name",
        ),
    )


def column_metadata_sql(tables: Sequence[str]) -> str:
    """Build a query listing `table_name`, `column_name`, `column_no` and `data_type` for the given tables."""
    rows = (
        str((table, field.name, ordinal, field.dataType.simpleString()))
        for table in tables
        for ordinal, field in enumerate(SCHEMAS[table], 1)
    )
    return f"(FROM (VALUES {', '.join(rows)}) AS listed(table_name, column_name, column_no, data_type))"


def quantile_edges_sql(source: str, bin_counts: Iterable[int]) -> str:
    """Build a query for the exact quantile `edge` per `column_name`, bin count `parts` and `k` from 0 to `parts`."""
    return f"""(
        SELECT column_name, parts, k, low.value + (coalesce(high.value, low.value) - low.value) * share AS edge
        FROM (
            SELECT *, k * (size - 1) // parts AS position, k * (size - 1) % parts / parts AS share
            FROM (
                SELECT *, unnest(range(parts + 1)) AS k
                FROM (SELECT column_name, count(value) AS size, unnest({list(bin_counts)}) AS parts
                      FROM {source} GROUP BY column_name)
            )
        )
        JOIN {_sorted_values_sql(source, 1)} AS low USING (column_name, position)
        LEFT JOIN {_sorted_values_sql(source, 2)} AS high USING (column_name, position)
    )"""


def _sorted_values_sql(source: str, offset: int) -> str:
    position_expr = f"row_number() OVER (PARTITION BY column_name ORDER BY value) - {offset} AS position"
    return f"(SELECT column_name, value, {position_expr} FROM {source} WHERE value IS NOT NULL)"


NUMERIC_COLUMNS = get_numeric_columns("application_train", NON_FEATURE_COLUMNS)
TEXT_COLUMNS = get_text_columns("application_train")

APPLICANTS = """(
    SELECT 'train' AS side, * FROM application_train UNION ALL BY NAME SELECT 'test' AS side, * FROM application_test
)"""

TRAIN_CELLS = unpivot_mixed_sql(
    "application_train", NUMERIC_COLUMNS, TEXT_COLUMNS, "target"
)

SCORED_APPLICANTS = f"""(
    SELECT *, 1 / (1 + exp(-z)) AS probability, (z > 0)::INT AS prediction,
           if(z > 0, 'refused', 'granted') AS decision,
           CASE WHEN z <= 0 THEN NULL WHEN flag_document_3 <= 0 THEN 'flag_document_3'
                WHEN ext_source_1 <= 0 THEN 'ext_source_1' WHEN ext_source_2 <= 0 THEN 'ext_source_2'
                WHEN ext_source_3 <= 0 THEN 'ext_source_3' ELSE 'other' END AS reason
    FROM {APPLICANTS}
    JOIN (
        SELECT sk_id_curr,
               (SELECT weight FROM served_model WHERE feature = 'intercept')
                   + coalesce(sum(weight * (value - center) / spread), 0) AS z
        FROM {unpivot_numeric_sql(APPLICANTS, NUMERIC_COLUMNS, "sk_id_curr")} LEFT JOIN served_model ON feature = column_name
        GROUP BY sk_id_curr
    ) USING (sk_id_curr)
)"""

SCORED_REQUESTS = f"(FROM (SELECT DISTINCT * FROM score_requests) LEFT JOIN {SCORED_APPLICANTS} ON sk_id_curr = id_client)"

DEBT_RATIOS = """
    coalesce(sum(amt_credit_sum_debt) / nullif(sum(amt_credit_sum), 0), 0) AS debt_credit_ratio,
    coalesce(sum(amt_credit_sum_overdue) / nullif(sum(amt_credit_sum_debt), 0), 0) AS overdue_debt_ratio"""


def box_plot_stats_sql(source: str, group_columns: str) -> str:
    """Build a query for income box plot statistics by `group_columns`, excluding null occupations and incomes."""
    return f"""(
        SELECT {group_columns}, count(*) AS n_rows, q1, median, q3,
               min(amt_income_total) FILTER (inside) AS whisker_low,
               max(amt_income_total) FILTER (inside) AS whisker_high,
               count(*) FILTER (NOT inside) AS n_outliers
        FROM (
            SELECT *, amt_income_total BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
            FROM (
                SELECT *, quantile_cont(amt_income_total, 0.25) OVER box AS q1,
                       quantile_cont(amt_income_total, 0.5) OVER box AS median,
                       quantile_cont(amt_income_total, 0.75) OVER box AS q3
                FROM {source} WHERE occupation_type IS NOT NULL AND amt_income_total IS NOT NULL
                WINDOW box AS (PARTITION BY {group_columns})
            )
        )
        GROUP BY ALL
    )"""
