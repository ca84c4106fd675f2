"""The credit history aggregations in DuckDB SQL."""

from riskframe.plans.mart import HISTORIES, REPAYMENT_STATUSES, HistorySpec
from riskframe.plans.shared_sql import (
    APPLICANTS,
    DEBT_RATIOS,
    unpivot_numeric_sql,
    get_numeric_columns,
    unpivot_text_sql,
    get_text_columns,
    union_all_sql,
)


def _history_means_sql(history: HistorySpec) -> str:
    measures = get_numeric_columns(history.table, ["sk_id_curr", history.loan_id])
    source_sql = f"(FROM (SELECT sk_id_curr FROM {APPLICANTS}) LEFT JOIN {history.table} USING (sk_id_curr))"
    return f"""
        SELECT '{history.prefix}' || column_name AS column_name, coalesce(avg(value), 0) AS value, sk_id_curr
        FROM {unpivot_numeric_sql(source_sql, measures, "sk_id_curr")} GROUP BY ALL"""


BUREAU_DEBT_FEATURES = f"""
SELECT side, sk_id_curr, count(sk_id_bureau) AS loan_count, count(DISTINCT credit_type) AS loan_types,
       coalesce(sum(amt_credit_sum), 0) AS total_credit, coalesce(sum(amt_credit_sum_debt), 0) AS total_debt,
       coalesce(sum(amt_credit_sum_overdue), 0) AS total_overdue, {DEBT_RATIOS}
FROM (SELECT side, sk_id_curr FROM {APPLICANTS}) LEFT JOIN bureau USING (sk_id_curr)
GROUP BY side, sk_id_curr
"""

_HISTORY_COUNTS = f"""(
    SELECT *, loan_count AS bureau_loan_count, loan_types AS bureau_loan_types,
           (SELECT count(*) FROM previous_application WHERE sk_id_curr = debts.sk_id_curr) AS prev_app_count
    FROM ({BUREAU_DEBT_FEATURES}) AS debts
)"""
_COUNT_AND_RATIO_COLUMNS = [
    "bureau_loan_count",
    "bureau_loan_types",
    "prev_app_count",
    "debt_credit_ratio",
    "overdue_debt_ratio",
]

# Per-applicant history means, counts and debt ratios in long format: `column_name`, `value` and `sk_id_curr`.
HISTORY_MEASURES = f"""(
    FROM {union_all_sql(HISTORIES, _history_means_sql)} UNION ALL FROM {unpivot_numeric_sql(_HISTORY_COUNTS, _COUNT_AND_RATIO_COLUMNS, "sk_id_curr")}
)"""

_DERIVED_FEATURE_EXPRS = {
    "flag_own_car": "CASE flag_own_car WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END",
    "flag_own_realty": "CASE flag_own_realty WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END",
    "emergencystate_mode": "CASE emergencystate_mode WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END",
    "days_employed": "nullif(days_employed, 365243)",
    "credit_flag": "if(amt_income_total > amt_credit, 1, 0)",
    "percent_days_employed": "100 * nullif(days_employed, 365243) / nullif(days_birth, 0)",
    "annuity_as_percent_income": "100 * amt_annuity / nullif(amt_income_total, 0)",
    "credit_as_percent_income": "100 * amt_credit / nullif(amt_income_total, 0)",
    "bureau_credit_active_closed": """(
        SELECT coalesce(avg(if(credit_active = 'Closed', 1, 0)), 0) FROM bureau WHERE sk_id_curr = applicant.sk_id_curr
    )""",
}
_APPLICATION_FEATURES = f"""(
    SELECT sk_id_curr, {", ".join(f"{expr} AS {name}" for name, expr in _DERIVED_FEATURE_EXPRS.items())}
    FROM {APPLICANTS} AS applicant
)"""

APPLICANT_FEATURE_MART = f"""
SELECT side, sk_id_curr, target, column_name AS feature, value
FROM (SELECT side, sk_id_curr, target FROM {APPLICANTS})
JOIN (FROM {HISTORY_MEASURES} UNION ALL FROM {unpivot_numeric_sql(_APPLICATION_FEATURES, list(_DERIVED_FEATURE_EXPRS), "sk_id_curr")}) USING (sk_id_curr)
"""


def _shares(history: HistorySpec) -> str:
    return f"""
        SELECT '{history.table}' AS table_name, sk_id_curr, column_name, level, count(*) AS n_rows,
               count(*) / max(all_rows) AS share
        FROM {unpivot_text_sql(history.table, get_text_columns(history.table), "sk_id_curr")}
        JOIN (SELECT sk_id_curr, count(*) AS all_rows FROM {history.table} GROUP BY ALL) USING (sk_id_curr)
        WHERE level IS NOT NULL GROUP BY ALL"""


HISTORY_CATEGORY_SHARES = f"SELECT * FROM {union_all_sql(HISTORIES, _shares)}"

CARD_BALANCE_MEANS = """
SELECT sk_id_curr, count(*) AS n_rows, count(amt_balance) AS n_balances, avg(amt_balance) AS mean_balance
FROM credit_card_balance WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

_STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (status = '{code}') AS status_{code.lower()}"
    for code in REPAYMENT_STATUSES
)

BUREAU_STATUS_CROSSTAB = f"""
SELECT sk_id_curr, count(sk_id_bureau) AS n_rows, {_STATUS_COUNTS},
       count(sk_id_bureau) FILTER (status IS NULL OR status NOT IN {REPAYMENT_STATUSES}) AS status_other
FROM application_train
LEFT JOIN (
    FROM bureau_balance JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) USING (sk_id_bureau)
) USING (sk_id_curr)
GROUP BY sk_id_curr
"""


def _key_fan_out_sql(history: HistorySpec) -> str:
    return f"""
        SELECT '{history.table}' AS table_name, count(*) AS n_pairs, max(loans) AS max_loans_per_applicant,
               max(applicants) AS max_applicants_per_loan, max(loans) = 1 AND max(applicants) = 1 AS one_to_one
        FROM (
            SELECT count(*) OVER (PARTITION BY sk_id_curr) AS loans, count(*) OVER (PARTITION BY loan) AS applicants
            FROM (SELECT DISTINCT sk_id_curr, {history.loan_id} AS loan FROM {history.table})
            WHERE sk_id_curr IS NOT NULL AND loan IS NOT NULL
        )"""


KEY_CARDINALITY = f"SELECT * FROM {union_all_sql(HISTORIES, _key_fan_out_sql)}"
