"""DuckDB reference queries for the encoding jobs."""

from riskframe.functions.lending import YES_NO_CODES
from riskframe.plans.encodings import ORDERED_LEVELS
from riskframe.plans.shared_sql import (
    APPLICANTS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    unpivot_numeric_sql,
    unpivot_text_sql,
)

_CATEGORICAL_CELLS = unpivot_text_sql(
    APPLICANTS,
    [name for name in TEXT_COLUMNS if name not in YES_NO_CODES],
    "side, sk_id_curr",
)

_INDICATORS = f"""(
    FROM (SELECT DISTINCT side, column_name, level FROM {_CATEGORICAL_CELLS} WHERE level IS NOT NULL)
    QUALIFY level > min(level) OVER (PARTITION BY side, column_name)
)"""

ONE_HOT_ENCODE = f"""
SELECT side, sk_id_curr, column_name, level, feature_no
FROM {_CATEGORICAL_CELLS}
JOIN (
    SELECT column_name, level, (row_number() OVER (ORDER BY column_name, level) - 1)::INT AS feature_no
    FROM {_INDICATORS} WHERE side = 'train'
) USING (column_name, level)
"""

ALIGN_ENCODED_SCHEMAS = f"""
SELECT feature, bool_or(side != 'test') AS in_train, bool_or(side != 'train') AS in_test,
       in_train AND in_test OR feature = 'target' AS kept
FROM (
    SELECT side, column_name || '_' || level AS feature FROM {_INDICATORS}
    UNION ALL SELECT 'both', unnest({["sk_id_curr", *NUMERIC_COLUMNS, *YES_NO_CODES]})
    UNION ALL SELECT 'train', 'target'
)
GROUP BY feature
"""

_ORDINAL_CODE_EXPRS = ", ".join(
    f"list_position({levels}, {name}) - 1 AS {name}"
    for name, levels in ORDERED_LEVELS.items()
)

ORDINAL_ENCODE = f"""
SELECT *, {" + ".join(ORDERED_LEVELS)} IS NULL AS rejected FROM (SELECT side, sk_id_curr, {_ORDINAL_CODE_EXPRS} FROM {APPLICANTS})
"""

STANDARD_SCALE = f"""
WITH cells AS {unpivot_numeric_sql(APPLICANTS, NUMERIC_COLUMNS, "side, sk_id_curr")}
SELECT side, sk_id_curr, column_name, (value - mean) / std AS scaled
FROM cells
JOIN (
    SELECT column_name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS std
    FROM cells WHERE side = 'train' GROUP BY column_name
) USING (column_name)
"""
