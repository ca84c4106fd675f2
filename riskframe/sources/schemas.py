"""Declared schemas of the lender's tables, with columns in source order."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()


def _build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    """Build a schema from ordered (data type, whitespace-separated column names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


# Each building measure has three source columns: average, mode and median.
_BUILDING_MEASURES = """apartments basementarea years_beginexpluatation years_build commonarea elevators entrances
    floorsmax floorsmin landarea livingapartments livingarea nonlivingapartments nonlivingarea""".split()

_LABELLED_APPLICATION_SCHEMA = _build_schema(
    (BIGINT, "sk_id_curr"),
    (INT, "target"),
    (STRING, "name_contract_type code_gender flag_own_car flag_own_realty"),
    (BIGINT, "cnt_children"),
    (DOUBLE, "amt_income_total amt_credit amt_annuity amt_goods_price"),
    (
        STRING,
        "name_type_suite name_income_type name_education_type name_family_status name_housing_type",
    ),
    (DOUBLE, "region_population_relative"),
    (BIGINT, "days_birth days_employed"),
    (DOUBLE, "days_registration"),
    (BIGINT, "days_id_publish"),
    (DOUBLE, "own_car_age"),
    (
        INT,
        "flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email",
    ),
    (STRING, "occupation_type"),
    (DOUBLE, "cnt_fam_members"),
    (BIGINT, "region_rating_client region_rating_client_w_city"),
    (STRING, "weekday_appr_process_start"),
    (BIGINT, "hour_appr_process_start"),
    (
        INT,
        "reg_region_not_live_region reg_region_not_work_region live_region_not_work_region",
    ),
    (INT, "reg_city_not_live_city reg_city_not_work_city live_city_not_work_city"),
    (STRING, "organization_type"),
    (DOUBLE, "ext_source_1 ext_source_2 ext_source_3"),
    *(
        (DOUBLE, f"{measure}_{stat}")
        for stat in ("avg", "mode", "medi")
        for measure in _BUILDING_MEASURES
    ),
    (STRING, "fondkapremont_mode housetype_mode"),
    (DOUBLE, "totalarea_mode"),
    (STRING, "wallsmaterial_mode emergencystate_mode"),
    *(
        (DOUBLE, f"{prefix}_{days}_cnt_social_circle")
        for days in (30, 60)
        for prefix in ("obs", "def")
    ),
    (DOUBLE, "days_last_phone_change"),
    *((INT, f"flag_document_{number}") for number in range(2, 22)),
    *(
        (DOUBLE, f"amt_req_credit_bureau_{period}")
        for period in ("hour", "day", "week", "mon", "qrt", "year")
    ),
)

SCHEMAS = {
    "application_train": _LABELLED_APPLICATION_SCHEMA,
    "application_test": StructType(
        [field for field in _LABELLED_APPLICATION_SCHEMA if field.name != "target"]
    ),
    "bureau": _build_schema(
        (BIGINT, "sk_id_bureau sk_id_curr"),
        (STRING, "credit_active credit_currency"),
        (BIGINT, "days_credit credit_day_overdue"),
        (DOUBLE, "days_credit_enddate days_enddate_fact amt_credit_max_overdue"),
        (BIGINT, "cnt_credit_prolong"),
        (
            DOUBLE,
            "amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit amt_credit_sum_overdue",
        ),
        (STRING, "credit_type"),
        (BIGINT, "days_credit_update"),
        (DOUBLE, "amt_annuity"),
    ),
    "bureau_balance": _build_schema(
        (BIGINT, "sk_id_bureau months_balance"), (STRING, "status")
    ),
    "previous_application": _build_schema(
        (BIGINT, "sk_id_prev sk_id_curr"),
        (STRING, "name_contract_type"),
        (
            DOUBLE,
            "amt_annuity amt_application amt_credit amt_down_payment amt_goods_price",
        ),
        (STRING, "weekday_appr_process_start"),
        (BIGINT, "hour_appr_process_start"),
        (DOUBLE, "rate_down_payment rate_interest_primary"),
        (STRING, "name_cash_loan_purpose name_contract_status"),
        (BIGINT, "days_decision"),
        (
            STRING,
            "code_reject_reason name_type_suite name_client_type name_goods_category channel_type",
        ),
        (DOUBLE, "cnt_payment"),
        (STRING, "name_yield_group"),
        (DOUBLE, "days_first_due days_last_due nflag_insured_on_approval"),
    ),
    "pos_cash_balance": _build_schema(
        (BIGINT, "sk_id_prev sk_id_curr months_balance"),
        (DOUBLE, "cnt_instalment cnt_instalment_future"),
        (STRING, "name_contract_status"),
        (BIGINT, "sk_dpd sk_dpd_def"),
    ),
    "installments_payments": _build_schema(
        (BIGINT, "sk_id_prev sk_id_curr"),
        (DOUBLE, "num_instalment_version"),
        (BIGINT, "num_instalment_number"),
        (DOUBLE, "days_instalment days_entry_payment amt_instalment amt_payment"),
    ),
    "credit_card_balance": _build_schema(
        (BIGINT, "sk_id_prev sk_id_curr months_balance"),
        (DOUBLE, "amt_balance"),
        (BIGINT, "amt_credit_limit_actual"),
        (
            DOUBLE,
            "amt_drawings_atm_current amt_drawings_current amt_drawings_other_current amt_drawings_pos_current",
        ),
        (
            DOUBLE,
            "amt_inst_min_regularity amt_payment_current amt_payment_total_current",
        ),
        (
            DOUBLE,
            "amt_receivable_principal amt_receivable amt_total_receivable cnt_drawings_atm_current",
        ),
        (BIGINT, "cnt_drawings_current"),
        (
            DOUBLE,
            "cnt_drawings_other_current cnt_drawings_pos_current cnt_instalment_mature_cum",
        ),
        (STRING, "name_contract_status"),
        (BIGINT, "sk_dpd sk_dpd_def"),
    ),
    "column_descriptions": _build_schema(
        (BIGINT, "entry_id"), (STRING, "source_table source_column description special")
    ),
    "score_requests": _build_schema(
        (BIGINT, "request_id"),
        (TimestampNTZType(), "requested_at"),
        (BIGINT, "id_client"),
        (INT, "form_gender"),
        (DateType(), "form_birth_date"),
        (INT, "form_car_age"),
        (DOUBLE, "form_prior_loan"),
        (INT, "form_down_payment"),
        (STRING, "picked_column"),
    ),
    "served_model": _build_schema(
        (STRING, "feature"), (DOUBLE, "center spread weight")
    ),
}
