"""The serving tables and lookups in DuckDB SQL."""

from riskframe.plans.shared_sql import NUMERIC_COLUMNS, TEXT_COLUMNS, unpivot_mixed_sql

PUBLISH_SERVING_TABLES = """
SELECT sk_id_curr AS id_client, target, if(code_gender = 'M', 1, 0) AS code_gender_m, days_birth, own_car_age,
       (SELECT coalesce(avg(if(credit_active = 'Closed', 1, 0)), 0) FROM bureau WHERE sk_id_curr = client.sk_id_curr)
           AS bureau_credit_active_closed,
       amt_goods_price, flag_document_3, ext_source_1, ext_source_2, ext_source_3, organization_type,
       sk_id_curr IN (SELECT stored.id_client FROM attribution_values AS stored) AS has_attributions
FROM application_train AS client
"""

ASSIGN_CLIENT_POSITIONS = """
SELECT sk_id_curr, row_number() OVER (ORDER BY sk_id_curr) - 1 AS client_position FROM application_train
"""

CLIENT_LOOKUP = f"""
SELECT sk_id_curr AS id_client, column_name, value AS number_value, level AS text_value
FROM {unpivot_mixed_sql("application_train", NUMERIC_COLUMNS, TEXT_COLUMNS, "sk_id_curr")}
WHERE sk_id_curr IN (SELECT request.id_client FROM score_requests AS request)
"""
