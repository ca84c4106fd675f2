"""The binning and feature screening jobs in DuckDB SQL. Rows are binned by comparison with explicit bin edges."""

from riskframe.plans.mart import HISTORIES, HistorySpec
from riskframe.plans.mart_sql import HISTORY_CATEGORY_SHARES, HISTORY_MEASURES
from riskframe.plans.shared_sql import (
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    TRAIN_CELLS,
    unpivot_numeric_sql,
    quantile_edges_sql,
    unpivot_text_sql,
    get_text_columns,
    union_all_sql,
)

EDGE_BINS = """
SELECT sk_id_curr, amt_credit, bin, lower_edge::DOUBLE AS lower_edge, upper_edge::DOUBLE AS upper_edge
FROM application_train
LEFT JOIN (VALUES (1, 50000, 250000), (2, 250000, 500000), (3, 500000, 1000000), (4, 1000000, 2000000))
    AS bands(bin, lower_edge, upper_edge)
    ON amt_credit <= upper_edge AND (amt_credit > lower_edge OR bin = 1 AND amt_credit = lower_edge)
"""

QUANTILE_BINS = f"""
WITH cells AS {unpivot_numeric_sql("application_train", NUMERIC_COLUMNS)},
edges AS {quantile_edges_sql("cells", [10])},
usable AS (SELECT column_name FROM edges GROUP BY column_name HAVING count(DISTINCT edge) = 11),
bins AS (
    SELECT column_name, k::INT AS bin, lag(edge) OVER (PARTITION BY column_name ORDER BY k) AS lower_edge,
           edge AS upper_edge
    FROM edges SEMI JOIN usable USING (column_name) QUALIFY k > 0
)
SELECT column_name, bin, lower_edge, upper_edge,
       count(*) FILTER (value <= upper_edge AND (value > lower_edge OR bin = 1)) AS n_rows
FROM bins JOIN cells USING (column_name) GROUP BY ALL
UNION ALL
SELECT column_name, 0, NULL, NULL, count(value) FROM cells ANTI JOIN usable USING (column_name) GROUP BY column_name
"""


def _woe_table_sql(source: str) -> str:
    """Build the weight of evidence (WoE) query for unpivoted rows with `column_name`, `value`, `level` and `target`."""
    return f"""(
        WITH cells AS MATERIALIZED {source},
        counts AS (SELECT column_name, value, level, count(*) AS n, sum(target) AS e FROM cells GROUP BY ALL),
        graded AS (SELECT column_name FROM counts GROUP BY column_name HAVING count(*) > 2 AND count(level) = 0),
        cuts AS (
            SELECT column_name, parts, list(edge ORDER BY k) AS edges, count(DISTINCT edge) = parts + 1 AS apart
            FROM {quantile_edges_sql("cells", range(2, 21))} SEMI JOIN graded USING (column_name)
            GROUP BY column_name, parts
        ),
        tried AS (
            SELECT column_name, parts, apart,
                   if(value IS NULL, 0, greatest(1, len([edge FOR edge IN edges IF edge < value]))) AS bin,
                   min(value) AS min_value, max(value) AS max_value, sum(n) AS n, sum(e) AS e
            FROM counts JOIN cuts USING (column_name) GROUP BY ALL
        ),
        finest AS (
            SELECT column_name, max(parts) AS best
            FROM (
                SELECT column_name, parts, list(e / n ORDER BY bin) AS rates
                FROM tried WHERE apart AND bin > 0 GROUP BY ALL
            )
            WHERE len(list_distinct(rates)) = parts AND rates IN (list_sort(rates), list_reverse_sort(rates))
            GROUP BY column_name
        ),
        bins AS (
            SELECT column_name, if(best IS NULL, 'fallback', 'monotonic') AS method, bin, min_value, max_value, n, e
            FROM tried LEFT JOIN finest USING (column_name) WHERE parts = coalesce(best, 2)
            UNION ALL BY NAME
            SELECT column_name, 'categorical' AS method, count(value) OVER up + count(level) OVER up AS bin, level,
                   value AS level_value, n, e
            FROM counts ANTI JOIN graded USING (column_name)
            WINDOW up AS (PARTITION BY column_name ORDER BY value NULLS FIRST, level NULLS FIRST)
        )
        SELECT *, sum(bin_iv) OVER (PARTITION BY var_name) AS iv
        FROM (
            SELECT column_name AS var_name, method, bin::INT AS bin, level, level_value, min_value, max_value,
                   n::BIGINT AS n_rows, e::BIGINT AS events, n_rows - events AS nonevents, e / n AS event_rate,
                   e / greatest(1, sum(e) OVER variable) AS dist_event,
                   (n - e) / greatest(1, sum(n - e) OVER variable) AS dist_non_event,
                   if(e IN (0, n), 0, ln(dist_event / dist_non_event)) AS woe,
                   (dist_event - dist_non_event) * woe AS bin_iv
            FROM bins WINDOW variable AS (PARTITION BY column_name)
        )
    )"""


_WOE_COLUMNS = (
    "n_rows, events, nonevents, event_rate, dist_event, dist_non_event, woe, bin_iv, iv"
)
_SCREENING_EXPRS = (
    "method, count(*)::INT AS n_bins, sum(bin_iv) AS iv, sum(bin_iv) > 0.02 AS selected"
)

WOE_MONOTONIC = f"""
SELECT var_name, bin, min_value, max_value, {_WOE_COLUMNS}, method = 'fallback' AS fallback
FROM {_woe_table_sql(TRAIN_CELLS)} WHERE method != 'categorical'
"""

WOE_CATEGORICAL = f"""
SELECT var_name, bin, level, level_value, {_WOE_COLUMNS} FROM {_woe_table_sql(TRAIN_CELLS)} WHERE method = 'categorical'
"""

INFORMATION_VALUE = f"SELECT var_name, {_SCREENING_EXPRS} FROM {_woe_table_sql(TRAIN_CELLS)} GROUP BY ALL"


def _dense_shares_sql(history: HistorySpec) -> str:
    levels_sql = f"SELECT DISTINCT column_name, level FROM {unpivot_text_sql(history.table, get_text_columns(history.table))}"
    return f"""
        SELECT '{history.prefix}' || column_name || '_' || level, coalesce(share, 0), sk_id_curr
        FROM (SELECT *, unnest((SELECT list(sk_id_curr) FROM application_train)) AS sk_id_curr FROM ({levels_sql}))
        LEFT JOIN (FROM shares WHERE table_name = '{history.table}') USING (sk_id_curr, column_name, level)
        WHERE level IS NOT NULL"""


_HISTORY_CELLS = f"""(
    WITH shares AS ({HISTORY_CATEGORY_SHARES})
    SELECT column_name, round(value, 6) AS value, NULL::VARCHAR AS level, target
    FROM (FROM {HISTORY_MEASURES} UNION ALL FROM {union_all_sql(HISTORIES, _dense_shares_sql)})
    JOIN application_train USING (sk_id_curr)
)"""

SCREEN_MART_FEATURES = f"SELECT var_name AS feature, {_SCREENING_EXPRS} FROM {_woe_table_sql(_HISTORY_CELLS)} GROUP BY ALL"


def _mutual_information_sql(source: str) -> str:
    """Build the mutual information query for unpivoted rows with `column_name`, `value`, `level` and `target`."""
    return f"""(
        WITH cells AS MATERIALIZED {source},
        deciles AS (
            SELECT column_name, list(edge) AS edges FROM {quantile_edges_sql("cells", [10])}
            WHERE k BETWEEN 1 AND 9
                AND column_name IN (SELECT column_name FROM cells GROUP BY ALL HAVING count(DISTINCT value) > 10)
            GROUP BY column_name
        ),
        joint AS (
            SELECT column_name, level, target, count(*) / (SELECT count(*) FROM application_train) AS p,
                   if(edges IS NULL OR value IS NULL, value, len([edge FOR edge IN edges IF edge < value])) AS bin
            FROM cells LEFT JOIN deciles USING (column_name) GROUP BY column_name, level, target, bin
        )
        SELECT column_name, count(DISTINCT (bin, level))::INT AS n_bins, sum(p * ln(p / p_bin / p_target)) AS mi
        FROM (
            SELECT *, sum(p) OVER (PARTITION BY column_name, bin, level) AS p_bin,
                   sum(p) OVER (PARTITION BY column_name, target) AS p_target
            FROM joint
        )
        GROUP BY column_name
    )"""


MUTUAL_INFORMATION = f"SELECT * FROM {_mutual_information_sql(TRAIN_CELLS)}"

_ENCODED_CELLS = f"""(
    WITH answers AS {unpivot_text_sql("application_train", TEXT_COLUMNS, "target")}
    SELECT *, NULL::VARCHAR AS level FROM {unpivot_numeric_sql("application_train", NUMERIC_COLUMNS, "target")}
    UNION ALL
    SELECT column_name || '_' || listed, if(level = listed, 1, 0), target, NULL
    FROM answers
    JOIN (
        SELECT column_name, unnest(list(DISTINCT level ORDER BY level)[2:]) AS listed
        FROM answers WHERE level IS NOT NULL GROUP BY column_name
    ) USING (column_name)
)"""

SELECT_K_BEST = f"""
SELECT (row_number() OVER (ORDER BY round(mi, 10) DESC, column_name))::INT AS place, column_name AS feature, mi
FROM {_mutual_information_sql(_ENCODED_CELLS)} QUALIFY place <= 100
"""
