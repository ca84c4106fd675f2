"""The data quality jobs in DuckDB SQL."""

from riskframe.plans.shared_sql import (
    APPLICANTS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    unpivot_numeric_sql,
    unpivot_tables_sql,
    column_metadata_sql,
    unpivot_text_sql,
    union_all_sql,
)
from riskframe.sources.catalog import CREDIT_TABLES, SOURCE_TABLES
from riskframe.sources.schemas import SCHEMAS

EXPLORE_TABLES = f"""
SELECT table_name, column_name, column_no, data_type, count(*) AS n_rows,
       count(*) - count(value) - count(level) AS n_nulls,
       count(DISTINCT value) + count(DISTINCT level) AS n_distinct,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM {unpivot_tables_sql(SOURCE_TABLES)} JOIN {column_metadata_sql(SOURCE_TABLES)} USING (table_name, column_name)
GROUP BY ALL
"""


def _all_null_row_count_sql(table: str) -> str:
    all_null_predicate = " AND ".join(
        f"{column} IS NULL" for column in SCHEMAS[table].names
    )
    return f"SELECT '{table}' AS table_name, count(*) AS all_null_rows FROM {table} WHERE {all_null_predicate}"


_NULL_COUNTS = f"""(
    SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(value) - count(level) AS n_nulls
    FROM {unpivot_tables_sql(SOURCE_TABLES)} GROUP BY ALL
)"""

MISSING_SUMMARY = f"""
SELECT table_name, n_rows, count(*)::INT AS n_columns, sum(n_nulls)::BIGINT AS null_cells,
       count_if(n_nulls > 0)::INT AS columns_with_nulls, count_if(n_nulls = n_rows)::INT AS all_null_columns,
       all_null_rows
FROM {_NULL_COUNTS} JOIN {union_all_sql(SOURCE_TABLES, _all_null_row_count_sql)} USING (table_name)
GROUP BY ALL
"""

MOST_MISSING_COLUMNS = f"""
SELECT replace(table_name, 'application_', '') AS side,
       (row_number() OVER (PARTITION BY table_name ORDER BY n_nulls DESC, column_name))::INT AS place,
       column_name, n_nulls, 100 * n_nulls / n_rows AS percent_null
FROM {_NULL_COUNTS} WHERE table_name IN ('application_train', 'application_test')
QUALIFY place <= 10
"""


def _repeats(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct_rows,
               sum(copies - 1)::BIGINT AS n_repeats, count(*) FILTER (copies > 1) AS n_repeated_rows,
               max(copies) AS max_copies
        FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)"""


DUPLICATE_ROWS = f"SELECT * FROM {union_all_sql(CREDIT_TABLES, _repeats)}"


def _column_contents_sql(table: str) -> str:
    columns = SCHEMAS[table].names
    list_exprs = ", ".join(
        f"list({column}::VARCHAR ORDER BY row_no)" for column in columns
    )
    return f"""
        SELECT '{table}' AS table_name, unnest({columns}) AS column_name, unnest([{list_exprs}]) AS contents
        FROM (SELECT *, row_number() OVER () AS row_no FROM {table})"""


DUPLICATE_COLUMNS = f"""
SELECT table_name, column_name,
       first(column_name) OVER (PARTITION BY table_name, data_type, contents ORDER BY column_no) AS same_as
FROM {union_all_sql(CREDIT_TABLES, _column_contents_sql)} JOIN {column_metadata_sql(CREDIT_TABLES)} USING (table_name, column_name)
QUALIFY same_as != column_name
"""

LEVEL_FREQUENCIES = f"""
SELECT column_name, (count(level) OVER (PARTITION BY column_name ORDER BY level NULLS FIRST))::INT AS level_no,
       level, train_count, test_count,
       train_count / (SELECT count(*) FROM application_train) AS train_share,
       test_count / (SELECT count(*) FROM application_test) AS test_share
FROM (
    SELECT column_name, level, count(*) FILTER (side = 'train') AS train_count,
           count(*) FILTER (side = 'test') AS test_count
    FROM {unpivot_text_sql(APPLICANTS, TEXT_COLUMNS, "side")} GROUP BY ALL
)
"""

CLASS_BALANCE = """
SELECT target, n_rows, n_rows / sum(n_rows) OVER () AS share,
       sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS balanced_weight,
       max(n_rows) OVER () / min(n_rows) OVER () AS majority_ratio
FROM (SELECT target, count(*) AS n_rows FROM application_train GROUP BY target)
"""

CENTRAL_TENDENCY = f"""
SELECT side, column_name, avg(value) AS mean, median(value) AS median,
       first(value ORDER BY copies DESC, value) AS mode, max(copies) AS mode_count
FROM (
    SELECT *, count(value) OVER (PARTITION BY side, column_name, value) AS copies
    FROM {unpivot_numeric_sql(APPLICANTS, NUMERIC_COLUMNS, "side")}
)
GROUP BY ALL
"""

_FREQUENT_VALUE_CELLS = unpivot_numeric_sql(
    "(SELECT * REPLACE (abs(days_last_phone_change) AS days_last_phone_change) FROM application_train)",
    ["amt_goods_price", "ext_source_2", "days_last_phone_change"],
)

TOP_FREQUENT_VALUES = f"""
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value))::INT AS place,
       value, n_rows, n_rows / (SELECT count(*) FROM application_train) AS share
FROM (SELECT column_name, value, count(*) AS n_rows FROM {_FREQUENT_VALUE_CELLS} WHERE value IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
"""
