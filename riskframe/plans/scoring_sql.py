"""The scoring and evaluation jobs in DuckDB SQL."""

from riskframe.plans.shared_sql import SCORED_REQUESTS, SCORED_APPLICANTS

_SCORED_TRAIN = f"(FROM {SCORED_APPLICANTS} WHERE side = 'train')"

_OUTCOME_COUNT_EXPRS = """
    count(*) FILTER (target = 0 AND prediction = 0) AS tn, count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn, count(*) FILTER (target = 1 AND prediction = 1) AS tp"""

_PAYOFFS = """(
    VALUES ('training', 0, 0, 1), ('training', 0, 1, 0.5), ('training', 1, 0, 0), ('training', 1, 1, 1),
           ('serving', 0, 0, 0.5), ('serving', 0, 1, 0), ('serving', 1, 0, 0.25), ('serving', 1, 1, 1)
) AS payoffs(preset, target, prediction, payoff)"""

BATCH_SCORE = (
    f"SELECT side, sk_id_curr, z, probability, prediction FROM {SCORED_APPLICANTS}"
)

SCORE_BY_ID = f"""
SELECT request_id, id_client, sk_id_curr IS NOT NULL AS found, probability, prediction,
       '[' || prediction || ']' AS response
FROM {SCORED_REQUESTS}
"""

LOAN_DECISIONS = f"""
SELECT side, sk_id_curr, decision, reason,
       concat('Your request', printf(' for %.2f', amt_goods_price), ' is ', decision, '.',
              ' Main reason: ' || reason || '.') AS message
FROM {SCORED_APPLICANTS}
"""

CONFUSION_MATRIX = f"""
SELECT target, prediction, count(sk_id_curr) AS n_rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(target, prediction)
LEFT JOIN {_SCORED_TRAIN} USING (target, prediction) GROUP BY ALL
"""

CLASSIFICATION_METRICS = f"""
SELECT n_rows, (tp + tn) / greatest(n_rows, 1) AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT count(*) AS n_rows, {_OUTCOME_COUNT_EXPRS} FROM {_SCORED_TRAIN})
"""

BUSINESS_SCORES = f"""
SELECT preset, count(*) AS n_rows, sum(payoff)::DOUBLE AS total_payoff, avg(payoff::DOUBLE) AS business_score
FROM {_SCORED_TRAIN} JOIN {_PAYOFFS} USING (target, prediction) GROUP BY preset
"""

PAYOFF_BY_THRESHOLD = f"""
SELECT preset, threshold_percent, {_OUTCOME_COUNT_EXPRS}, avg(payoff::DOUBLE) AS business_score,
       row_number() OVER (PARTITION BY preset ORDER BY sum(payoff) DESC, threshold_percent) = 1 AS is_best
FROM (
    SELECT target, threshold_percent, (probability > threshold_percent / 100)::INT AS prediction
    FROM (SELECT target, probability, unnest(range(1, 100))::INT AS threshold_percent FROM {_SCORED_TRAIN})
)
JOIN {_PAYOFFS} USING (target, prediction)
GROUP BY preset, threshold_percent
"""

RANKING_AUC = f"""
SELECT count(*) FILTER (target = 1) AS n_defaults, count(*) FILTER (target = 0) AS n_repaid,
       (sum(place * target) - n_defaults * (n_defaults + 1) / 2) / nullif(n_defaults * n_repaid, 0) AS auc
FROM (
    SELECT target, rank() OVER (ORDER BY round(z, 9)) + (count(*) OVER (PARTITION BY round(z, 9)) - 1) / 2 AS place
    FROM {_SCORED_TRAIN}
)
"""
