"""The exploratory statistics in DuckDB SQL."""

from riskframe.plans.cleaning import MEDIAN_FILLED
from riskframe.plans.exploration import CHARTED_AMOUNTS
from riskframe.plans.shared_sql import (
    APPLICANTS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    box_plot_stats_sql,
    unpivot_numeric_sql,
    unpivot_text_sql,
)

_POSITIVE_DAYS = f"(SELECT * REPLACE (abs(days_last_phone_change) AS days_last_phone_change) FROM {APPLICANTS})"

HISTOGRAMS = f"""
WITH cells AS (FROM {unpivot_numeric_sql(_POSITIVE_DAYS, MEDIAN_FILLED, "side")} WHERE value IS NOT NULL),
bins AS (
    SELECT side, column_name, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high, unnest(range(1, 11))::INT AS bin
    FROM cells GROUP BY side, column_name
)
SELECT side, column_name, bin, low + (bin - 1) * (high - low) / 10 AS lower_edge,
       low + bin * (high - low) / 10 AS upper_edge,
       count(*) FILTER (bin = least(10, 1 + floor(10 * (value - low) / (high - low)))) AS n_rows
FROM bins JOIN cells USING (side, column_name)
GROUP BY ALL
"""

INCOME_BOX_STATS = (
    f"SELECT * FROM {box_plot_stats_sql('application_train', 'occupation_type')}"
)

AMOUNT_DENSITIES = f"""
WITH cells AS (
    FROM {unpivot_numeric_sql("application_train", CHARTED_AMOUNTS, "flag_own_car, target")} WHERE value IS NOT NULL
),
curves AS (
    SELECT column_name, flag_own_car, target, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
           unnest(range(0, 1000001, 10000))::INT AS x
    FROM cells GROUP BY column_name, flag_own_car, target HAVING count(DISTINCT value) > 1
)
SELECT column_name, flag_own_car, target, x, max(bandwidth) AS bandwidth,
       avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM curves JOIN cells USING (column_name, flag_own_car, target)
GROUP BY ALL
"""

CORRELATION_MATRIX = f"""
WITH cells AS {unpivot_numeric_sql("application_train", ["target", *NUMERIC_COLUMNS], "sk_id_curr")},
pairs AS (
    SELECT a.column_name AS col_a, b.column_name AS col_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells AS a JOIN cells AS b USING (sk_id_curr)
)
SELECT col_a, col_b, count(x) AS n_rows, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM pairs GROUP BY ALL
"""

RANK_CORRELATIONS = f"""
SELECT column_name, count(*) AS n_rows, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rho
FROM (
    SELECT column_name,
           rank() OVER (PARTITION BY column_name ORDER BY value)
               + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS x,
           rank() OVER (PARTITION BY column_name ORDER BY target)
               + (count(*) OVER (PARTITION BY column_name, target) - 1) / 2 AS y
    FROM {unpivot_numeric_sql("application_train", NUMERIC_COLUMNS, "target")} WHERE value IS NOT NULL
)
GROUP BY column_name
"""

_CROSS_TABLES = f"""
cells AS (FROM {unpivot_text_sql("application_train", TEXT_COLUMNS, "sk_id_curr")} WHERE level IS NOT NULL),
observed AS (
    SELECT a.column_name AS col_a, b.column_name AS col_b, a.level AS level_a, b.level AS level_b, count(*) AS found
    FROM cells AS a JOIN cells AS b USING (sk_id_curr) GROUP BY ALL
),
cross_tables AS (
    SELECT col_a, col_b, level_a, level_b, coalesce(found, 0) AS n_rows, total_a * total_b / total AS expected
    FROM (SELECT col_a, col_b, level_a, sum(found) AS total_a FROM observed GROUP BY ALL)
    JOIN (SELECT col_a, col_b, level_b, sum(found) AS total_b FROM observed GROUP BY ALL) USING (col_a, col_b)
    JOIN (SELECT col_a, col_b, sum(found) AS total FROM observed GROUP BY ALL) USING (col_a, col_b)
    LEFT JOIN observed USING (col_a, col_b, level_a, level_b)
)"""

CONTINGENCY_TABLES = f"WITH {_CROSS_TABLES} SELECT * FROM cross_tables WHERE col_a < col_b AND n_rows > 0"

CRAMERS_V_MATRIX = f"""
WITH {_CROSS_TABLES},
tests AS (
    SELECT col_a, col_b, sum(n_rows)::BIGINT AS n, count(DISTINCT level_a) AS r, count(DISTINCT level_b) AS k,
           if(r = 2 AND k = 2, sum(pow(greatest(0, abs(n_rows - expected) - 0.5), 2) / expected),
              sum(pow(n_rows - expected, 2) / expected)) AS chi_square,
           least(r - 1 - pow(r - 1, 2) / (n - 1), k - 1 - pow(k - 1, 2) / (n - 1)) AS freedom
    FROM cross_tables GROUP BY col_a, col_b
)
SELECT col_a, col_b, n AS n_rows, chi_square,
       if(n > 1 AND freedom > 0, round(sqrt(greatest(0, chi_square / n - (k - 1) * (r - 1) / (n - 1)) / freedom), 4),
          NULL) AS cramers_v
FROM tests
"""

GROUP_EVENT_STATS = f"""
SELECT column_name, level, count(*) AS n_rows, count(*) FILTER (target = 1) AS events,
       count(*) FILTER (target = 0) AS nonevents, avg(target) AS event_rate,
       min(amt_credit) AS min_credit, max(amt_credit) AS max_credit, avg(amt_credit) AS mean_credit
FROM {unpivot_text_sql("application_train", TEXT_COLUMNS, "target, amt_credit")}
WHERE level IS NOT NULL GROUP BY ALL
"""
