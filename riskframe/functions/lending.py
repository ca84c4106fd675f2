"""Lending business rules as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.scalar import (
    first_match,
    is_true_null_safe,
    map_values,
    percent_of,
    sentinel_to_null,
)

# Sentinel for a missing value in day-offset columns.
DAYS_SENTINEL = 365243

# Yes/no columns that are encoded as a single 0/1 flag instead of being one-hot encoded.
YES_NO_CODES = {
    "flag_own_car": {"Y": 1, "N": 0},
    "flag_own_realty": {"Y": 1, "N": 0},
    "emergencystate_mode": {"Yes": 1, "No": 0},
}

# Columns reported as the refusal reason when their value is <= 0, in order of precedence.
REFUSAL_REASONS = ("flag_document_3", "ext_source_1", "ext_source_2", "ext_source_3")


def yes_no_flags() -> dict[str, Column]:
    """Encode the yes/no columns as 1/0. Any other value becomes null."""
    return {
        name: map_values(F.col(name), codes) for name, codes in YES_NO_CODES.items()
    }


def days_employed() -> Column:
    """Return the employment start as a day offset, or null for applicants who are not employed."""
    return sentinel_to_null(F.col("days_employed"), DAYS_SENTINEL)


def affordability_features() -> dict[str, Column]:
    """Build affordability features from the requested loan and the applicant's income and employment length."""
    income = F.col("amt_income_total")
    return {
        "credit_flag": is_true_null_safe(income > F.col("amt_credit")).cast("int"),
        "percent_days_employed": percent_of(days_employed(), F.col("days_birth")),
        "annuity_as_percent_income": percent_of(F.col("amt_annuity"), income),
        "credit_as_percent_income": percent_of(F.col("amt_credit"), income),
    }


def is_male() -> Column:
    """Return whether the applicant's gender code is exactly 'M'. The result is never null."""
    return F.col("code_gender").eqNullSafe("M")


def age_in_days(birth_date: Column, as_of: Column) -> Column:
    """Return the age in days on the `as_of` date."""
    return F.datediff(as_of, birth_date)


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the difference in calendar years, regardless of whether the birthday has passed."""
    return F.year(as_of) - F.year(birth_date)


def loan_decision(prediction: Column, refuse_label: int = 1) -> Column:
    """Map a prediction to 'refused' if it equals `refuse_label`, 'unknown' if it is null, and 'granted' otherwise."""
    return first_match(
        [(prediction.isNull(), "unknown"), (prediction == refuse_label, "refused")],
        "granted",
    )


def refusal_reason(decision: Column) -> Column:
    """Return the name of the first `REFUSAL_REASONS` column that is <= 0, else 'other'. Null unless refused."""
    reason = first_match(
        ((F.col(name) <= 0, name) for name in REFUSAL_REASONS), "other"
    )
    return F.when(decision == "refused", reason)


def decision_message(decision: Column, reason: Column, amount: Column) -> Column:
    """Build the client-facing decision message. A null amount or reason is omitted."""
    amount_clause = F.when(amount.isNotNull(), F.format_string(" for %.2f", amount))
    reason_clause = F.concat(F.lit(" Main reason: "), reason, F.lit("."))
    return F.concat_ws(
        "",
        F.lit("Your request"),
        amount_clause,
        F.lit(" is "),
        decision,
        F.lit("."),
        reason_clause,
    )


def amount_case(decision: Column, excess: Column) -> Column:
    """Return 'granted' if granted, else 'too_high' if the amount exceeds the cohort mean, else 'not_the_cause'."""
    return first_match(
        [(decision == "granted", "granted"), (excess.isNotNull(), "too_high")],
        "not_the_cause",
    )


def amount_message(case: Column, excess: Column, cohort_mean: Column) -> Column:
    """Build the message about the requested amount for a refused client. Null for granted loans."""
    too_high_msg = F.format_string(
        "The amount is too high by %.2f: similar clients ask for %.2f.",
        excess,
        cohort_mean,
    )
    return F.when(case == "too_high", too_high_msg).when(
        case == "not_the_cause", "The amount is not the cause."
    )


def contribution_colour(contribution: Column) -> Column:
    """Return the chart colour for a feature contribution: red if negative, otherwise blue."""
    return F.when(contribution < 0, "red").otherwise("blue")
