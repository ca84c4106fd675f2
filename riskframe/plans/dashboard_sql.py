"""DuckDB reference queries for the dashboard jobs. These join each form directly to every member of its cohort."""

from riskframe.plans.dashboard import BREAKDOWN_ATTRIBUTES
from riskframe.plans.shared_sql import (
    NUMERIC_COLUMNS,
    SCORED_APPLICANTS,
    box_plot_stats_sql,
    unpivot_numeric_sql,
    unpivot_text_sql,
)

_FORMS = """(
    SELECT DISTINCT *, requested_at::DATE - form_birth_date AS form_age
    FROM score_requests WHERE form_gender IS NOT NULL
)"""

_STANDARD_FORMS = """(
    FROM (VALUES (1, 0, 16000, 0, 1), (2, 1, 20000, 5, 0), (3, 1, 14000, 0, 0.5))
        AS forms(form_no, form_gender, form_age, form_car_age, form_prior_loan)
)"""

_CLIENTS = """(
    SELECT *, code_gender IS NOT DISTINCT FROM 'M' AS male, coalesce(own_car_age, 0) AS car_age, abs(days_birth) AS age
    FROM application_train
    LEFT JOIN (SELECT sk_id_curr, avg(if(credit_active = 'Closed', 1, 0)) AS closed FROM bureau GROUP BY ALL)
        USING (sk_id_curr)
)"""

_COHORT_JOIN_CONDITION = """
    male = (form_gender = 1) AND age <= form_age AND car_age = form_car_age
    AND CASE form_prior_loan WHEN 1 THEN closed = 1 WHEN 0.5 THEN closed = 0 ELSE true END"""

_STANDARD_COHORTS = (
    f"(FROM {_STANDARD_FORMS} JOIN {_CLIENTS} ON {_COHORT_JOIN_CONDITION})"
)
_PROFILE_COLUMNS = "sk_id_curr, male, car_age, age, closed"

REQUEST_FORM_SUMMARY = f"""
SELECT request_id, if(form_gender = 1, 'male', 'female') AS gender, form_age::INT AS age_days,
       (year(requested_at) - year(form_birth_date))::INT AS age_years, form_car_age != 0 AS has_car,
       CASE WHEN form_prior_loan = 0 THEN 'none' WHEN form_prior_loan = 0.5 THEN 'active'
            WHEN form_prior_loan IS NOT NULL THEN 'closed' END AS prior_loan,
       form_down_payment AS down_payment
FROM {_FORMS}
"""

SIMILAR_CLIENTS = f"""
SELECT form_no, sk_id_curr, row_number() OVER (PARTITION BY form_no ORDER BY sk_id_curr) AS place, amt_goods_price,
       amt_income_total, name_family_status, name_income_type, occupation_type, organization_type
FROM {_STANDARD_COHORTS}
"""

COHORT_INCOME_BOXES = f"""
SELECT form_no, occupation_type, n_rows AS n_clients, q1, median, q3, n_outliers
FROM {box_plot_stats_sql(_STANDARD_COHORTS, "form_no, occupation_type")}
"""

SELECTED_CLIENT_CHART = f"""
SELECT form_no, sk_id_curr, amt_goods_price AS value, avg(amt_goods_price) OVER cohort AS cohort_mean,
       if(sk_id_curr = min(sk_id_curr) OVER cohort, 'selected', 'other') AS tag
FROM {_STANDARD_COHORTS} WINDOW cohort AS (PARTITION BY form_no)
"""

COHORT_BREAKDOWN = f"""
SELECT request_id, column_name AS attribute, level, count(*) AS n_clients,
       (sum(count(*)) OVER (PARTITION BY request_id, column_name))::BIGINT AS cohort_size
FROM {_FORMS} JOIN {unpivot_text_sql(_CLIENTS, BREAKDOWN_ATTRIBUTES, _PROFILE_COLUMNS)} ON {_COHORT_JOIN_CONDITION}
GROUP BY request_id, column_name, level
QUALIFY level IS NOT NULL
"""

PEER_GAP = f"""
SELECT sk_id_curr, n_peers, peer_mean, amt_goods_price - peer_mean AS gap, z > 0 AS refused,
       coalesce(refused AND gap >= 0, false) AS amount_too_high
FROM (
    SELECT sk_id_curr, count(age) OVER peers AS n_peers,
           avg(if(age IS NULL, NULL, amt_goods_price)) OVER peers AS peer_mean
    FROM {_CLIENTS} WINDOW peers AS (PARTITION BY male, car_age ORDER BY age NULLS FIRST)
)
JOIN {SCORED_APPLICANTS} USING (sk_id_curr)
"""

DASHBOARD_DECISION_REPORT = f"""
SELECT request_id, id_client, cohort_size, cohort_mean, decision, reason,
       if(z > 0 AND amt_goods_price >= cohort_mean, amt_goods_price - cohort_mean, NULL) AS excess_amount
FROM (
    SELECT request_id, id_client, count(sk_id_curr) AS cohort_size, avg(amt_goods_price) AS cohort_mean
    FROM {_FORMS} LEFT JOIN {_CLIENTS} ON {_COHORT_JOIN_CONDITION} GROUP BY ALL
)
JOIN {SCORED_APPLICANTS} ON sk_id_curr = id_client AND side = 'train'
"""

PICKED_COLUMN_COMPARISON = f"""
WITH cells AS {unpivot_numeric_sql(_CLIENTS, NUMERIC_COLUMNS, _PROFILE_COLUMNS)}
SELECT request_id, picked_column, client_in_cohort, value AS client_value, n_others, others_mean
FROM (
    SELECT request_id, picked_column, id_client, coalesce(bool_or(sk_id_curr = id_client), false) AS client_in_cohort,
           count(value) FILTER (sk_id_curr IS DISTINCT FROM id_client) AS n_others,
           avg(value) FILTER (sk_id_curr IS DISTINCT FROM id_client) AS others_mean
    FROM {_FORMS} LEFT JOIN cells ON column_name = picked_column AND {_COHORT_JOIN_CONDITION}
    WHERE picked_column IN {tuple(NUMERIC_COLUMNS)}
    GROUP BY request_id, picked_column, id_client
)
LEFT JOIN cells ON column_name = picked_column AND sk_id_curr = id_client
"""
