"""The feature attribution reports in DuckDB SQL."""

from riskframe.plans.shared_sql import SCORED_APPLICANTS

_CONTRIBUTIONS = """(
    FROM attribution_values UNPIVOT INCLUDE NULLS (contribution FOR feature IN (COLUMNS(* EXCLUDE (id_client))))
)"""

ATTRIBUTION_REPORT = f"""
SELECT id_client, feature, contribution, if(contribution < 0, 'red', 'blue') AS colour
FROM {_CONTRIBUTIONS} SEMI JOIN score_requests USING (id_client)
"""

ATTRIBUTION_RANKING = f"""
SELECT decision, feature, count(contribution) AS n_values, count(*) FILTER (contribution < 0) AS n_negative,
       avg(abs(contribution)) AS mean_abs,
       (row_number() OVER (PARTITION BY decision ORDER BY round(mean_abs, 9) DESC NULLS LAST, feature))::INT AS place
FROM {_CONTRIBUTIONS} JOIN {SCORED_APPLICANTS} ON sk_id_curr = id_client AND side = 'train'
GROUP BY decision, feature
"""
