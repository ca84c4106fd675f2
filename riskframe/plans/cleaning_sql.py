"""DuckDB reference queries for the cleaning jobs."""

from riskframe.plans.cleaning import MEDIAN_FILLED, SPARSE_COLUMNS, SPARSE_SUFFIXES
from riskframe.plans.shared_sql import (
    APPLICANTS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    TRAIN_CELLS,
    unpivot_mixed_sql,
)

_CELLS = unpivot_mixed_sql(
    APPLICANTS, NUMERIC_COLUMNS, TEXT_COLUMNS, "side, sk_id_curr, target"
)

SELECT_COLUMNS_BY_PROFILE = f"""
SELECT column_name, count(DISTINCT value) + count(DISTINCT level) AS n_distinct,
       column_name IN {tuple(TEXT_COLUMNS)} AS is_text,
       is_text AND column_name NOT IN ('flag_own_car', 'flag_own_realty', 'emergencystate_mode') AS one_hot,
       n_distinct > 1000 AS high_cardinality, n_distinct <= 100 AS low_cardinality,
       bool_or(value IS NULL AND level IS NULL) AS has_nulls
FROM {TRAIN_CELLS} GROUP BY column_name
"""

DROP_SPARSE_COLUMNS = f"""
SELECT column_name, count(*) FILTER (side = 'train' AND missing) AS train_nulls,
       count(*) FILTER (side = 'test' AND missing) AS test_nulls,
       train_nulls / count(*) FILTER (side = 'train') AS train_share,
       test_nulls / count(*) FILTER (side = 'test') AS test_share,
       10 * train_nulls >= 3 * count(*) FILTER (side = 'train') AND column_name != 'occupation_type' AS dropped
FROM (SELECT *, value IS NULL AND level IS NULL AS missing FROM {_CELLS})
GROUP BY column_name
"""

CLEAN_APPLICATIONS = f"""
WITH cells AS (
    SELECT * REPLACE (if(starts_with(column_name, 'days_'), abs(value), value) AS value) FROM {_CELLS}
    WHERE column_name NOT IN {SPARSE_COLUMNS} AND NOT regexp_matches(column_name, '({"|".join(SPARSE_SUFFIXES)})$')
),
fills AS (
    SELECT column_name, count(DISTINCT value) + count(DISTINCT level) <= 100 AS by_mode,
           CASE WHEN column_name IN {MEDIAN_FILLED} THEN median(value)
                WHEN by_mode THEN first(value ORDER BY copies DESC, value) END AS number_fill,
           CASE WHEN by_mode THEN first(level ORDER BY copies DESC, level) END AS text_fill
    FROM (
        SELECT *, count(*) OVER (PARTITION BY column_name, value, level) AS copies
        FROM cells WHERE side = 'train' AND (value IS NOT NULL OR level IS NOT NULL)
    )
    GROUP BY column_name
)
SELECT side, sk_id_curr, target, column_name, coalesce(value, number_fill) AS number_value,
       coalesce(level, text_fill) AS text_value
FROM cells LEFT JOIN fills USING (column_name)
"""
