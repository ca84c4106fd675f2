"""DuckDB reference queries for the audit jobs."""

from riskframe.plans.audits import BOTH_APPLICATIONS, LINKS, ForeignKey
from riskframe.plans.shared_sql import (
    APPLICANTS,
    NUMERIC_COLUMNS,
    SCORED_APPLICANTS,
    TEXT_COLUMNS,
    unpivot_mixed_sql,
    unpivot_text_sql,
    union_all_sql,
)

POPULATION_STABILITY = f"""
WITH cells AS (FROM {unpivot_mixed_sql(APPLICANTS, NUMERIC_COLUMNS, TEXT_COLUMNS, "side")}),
edges AS (
    SELECT column_name, [sorted[1 + k * (len(sorted) - 1) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT column_name, list(value ORDER BY value) AS sorted FROM cells
        WHERE side = 'train' AND value IS NOT NULL GROUP BY column_name HAVING count(DISTINCT value) > 10
    )
), bins AS (
    SELECT column_name,
           greatest(count(*) FILTER (side = 'train') / (SELECT count(*) FROM application_train), 0.0001) AS a,
           greatest(count(*) FILTER (side = 'test') / (SELECT count(*) FROM application_test), 0.0001) AS b
    FROM cells LEFT JOIN edges USING (column_name)
    GROUP BY column_name, level, if(edges IS NULL OR value IS NULL, value, len([e FOR e IN edges IF e < value]))
)
SELECT column_name, count(*)::INT AS n_bins, sum((b - a) * ln(b / a)) AS psi FROM bins GROUP BY column_name
"""

SCORE_BANDS = f"""
SELECT *, n_defaults / n_rows AS default_rate,
       sum(n_defaults) OVER (ORDER BY band) / nullif(sum(n_defaults) OVER (), 0) AS cum_default_share,
       sum(n_rows - n_defaults) OVER (ORDER BY band) / nullif(sum(n_rows - n_defaults) OVER (), 0) AS cum_repaid_share,
       abs(cum_default_share - cum_repaid_share) AS ks_gap
FROM (
    SELECT band, min(z) AS min_z, max(z) AS max_z, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_defaults
    FROM (
        SELECT *, (1 + 10 * (rank() OVER (ORDER BY z DESC) - 1) // count(*) OVER ())::INT AS band
        FROM (SELECT round(z, 9) AS z, target FROM {SCORED_APPLICANTS} WHERE side = 'train')
    )
    GROUP BY band
)
"""

_SCORED_TRAIN_WITH_AGE = f"(SELECT *, 10 * floor(abs(days_birth) / 3652.5)::BIGINT AS age_decade FROM {SCORED_APPLICANTS} WHERE side = 'train')"

DECISION_FAIRNESS_AUDIT = f"""
WITH cells AS (
    FROM {unpivot_text_sql(_SCORED_TRAIN_WITH_AGE, ["code_gender", "name_family_status", "age_decade"], "target, probability, prediction")}
    WHERE level IS NOT NULL
)
SELECT *, grant_rate / nullif(
           (SELECT avg(1 - prediction) FROM cells WHERE column_name = own.attribute AND level != own.level), 0
       ) AS grant_ratio
FROM (
    SELECT column_name AS attribute, level, count(*) AS n_rows, avg(target) AS default_rate,
           avg(probability) AS mean_probability, avg(1 - prediction) AS grant_rate,
           avg(prediction) FILTER (target = 0) AS false_alarm_rate, avg(1 - prediction) FILTER (target = 1) AS miss_rate
    FROM cells GROUP BY ALL
) AS own
"""


def _foreign_key_counts_sql(link: ForeignKey) -> str:
    parent_table = APPLICANTS if link.parent == BOTH_APPLICATIONS else link.parent
    parent_keys = f"(SELECT DISTINCT {link.key} AS id FROM {parent_table})"
    return f"""
        SELECT '{link.child}' AS child_table, '{link.parent}' AS parent_table, count(*) AS n_rows,
               count(*) - count({link.key}) AS n_null_id, count({link.key}) - count(id) AS n_orphans,
               count(id) AS n_matched, (SELECT count(id) FROM {parent_keys}) AS n_parents,
               (SELECT count(id) FROM {parent_keys}) - count(DISTINCT id) AS n_childless
        FROM {link.child} LEFT JOIN {parent_keys} ON id = {link.key}"""


HISTORY_LINK_AUDIT = f"FROM {union_all_sql(LINKS, _foreign_key_counts_sql)}"
