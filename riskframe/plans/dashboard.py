"""Dashboard metrics, computed in batch for all submitted forms.

A form describes a visitor. Their *cohort* is the labelled clients with the same gender and car age who are no
older than the visitor. If the visitor's prior loan is closed, all of a member's bureau loans must be closed; if it
is active, none may be closed. In both cases, members must have at least one bureau loan.

Cohorts overlap heavily and one may contain a third of all clients, so cohort aggregates use cumulative sums by
age instead of joining forms to clients.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.lending import (
    age_in_days,
    age_in_years,
    is_male,
    loan_decision,
    refusal_reason,
)
from riskframe.functions.scalar import (
    first_match,
    deviation_from_mean,
    is_true_null_safe,
    map_values,
)
from riskframe.operators.columns import numeric_columns, prefix_columns
from riskframe.operators.distributions import box_stats
from riskframe.operators.joins import (
    broadcast_if_small,
    salted_lookup_join,
    join_group_summary,
)
from riskframe.operators.range_totals import cumulative_sums_at_bounds
from riskframe.operators.ranking import with_row_numbers
from riskframe.operators.reshape import (
    unpivot_numeric,
    create_metadata_df,
    unpivot_text,
)
from riskframe.operators.rollups import aggregate_by_key
from riskframe.plans.mart import CLOSED_LOAN
from riskframe.plans.scoring import score_train_applicants
from riskframe.session import run_concurrently
from riskframe.sources.catalog import (
    APPLICANT_ID,
    CLIENT_ID,
    NON_FEATURE_COLUMNS,
    REQUEST_ID,
    Catalog,
)
from riskframe.sources.outputs import Outputs
from riskframe.sources.storage import materialize

# Cohort members match the visitor on the COHORT keys, and their AGE is at most the visitor's.
COHORT = ("is_male", "car_age", "prior_loan")
AGE = "age_days"
PROFILE = (*COHORT, AGE)

# Form codes for prior loan status.
PRIOR_LOAN_CODES = {0.0: "none", 0.5: "active", 1.0: "closed"}

BREAKDOWN_ATTRIBUTES = (
    "name_family_status",
    "name_income_type",
    "occupation_type",
    "organization_type",
)


class VisitorProfile(NamedTuple):
    """A visitor's form inputs. A `car_age` of 0 means no car."""

    is_male: bool
    car_age: float
    prior_loan: str
    age_days: int


# Default visitors for jobs that list individual cohort members.
STANDARD_VISITORS = (
    VisitorProfile(is_male=False, car_age=0.0, prior_loan="closed", age_days=16_000),
    VisitorProfile(is_male=True, car_age=5.0, prior_loan="none", age_days=20_000),
    VisitorProfile(is_male=True, car_age=0.0, prior_loan="active", age_days=14_000),
)
MAX_LISTED_VISITORS = 1000


def get_submitted_forms(requests: DataFrame) -> DataFrame:
    """Return deduplicated dashboard requests with profile columns. An unknown prior loan code means no loan filter."""
    profile_exprs = {
        "is_male": F.col("form_gender") == 1,
        "car_age": F.col("form_car_age").cast("double"),
        "prior_loan": F.coalesce(
            map_values(F.col("form_prior_loan"), PRIOR_LOAN_CODES), F.lit("none")
        ),
        AGE: age_in_days(
            F.col("form_birth_date"), F.col("requested_at").cast("date")
        ).cast("long"),
    }
    return (
        requests.filter(F.col("form_gender").isNotNull())
        .distinct()
        .withColumns(profile_exprs)
    )


def with_client_profile(clients: DataFrame) -> DataFrame:
    """Add `is_male`, `car_age` (0 without a car) and `age_days`."""
    return clients.withColumns(
        {
            "is_male": is_male(),
            "car_age": F.coalesce("own_car_age", F.lit(0.0)),
            AGE: F.abs("days_birth"),
        }
    )


def load_cohort_members(catalog: Catalog) -> DataFrame:
    """Load labelled clients with profile columns, one row per client and matching `prior_loan` value."""
    is_closed = CLOSED_LOAN.condition
    agg_exprs = {
        "loan_status": f"CASE WHEN every{is_closed} THEN 'closed' WHEN NOT some{is_closed} THEN 'active' END"
    }
    clients = catalog.train().join(
        aggregate_by_key(catalog.table("bureau"), APPLICANT_ID, agg_exprs),
        APPLICANT_ID,
        "left",
    )
    exploded_df = with_client_profile(clients).withColumn(
        "prior_loan", F.expr("explode(array('none', loan_status))")
    )
    return exploded_df.filter(F.col("prior_loan").isNotNull())


def request_form_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each submitted form into readable labels and add the visitor's age as of the request date."""
    loan_code = F.col("form_prior_loan")
    prior_loan = first_match(
        [
            (loan_code.isin(*PRIOR_LOAN_CODES), F.col("prior_loan")),
            (loan_code.isNotNull(), "closed"),
        ]
    )
    return get_submitted_forms(Catalog(spark, data_dir).requests()).select(
        REQUEST_ID,
        F.when(F.col("is_male"), "male").otherwise("female").alias("gender"),
        F.col(AGE).cast("int"),
        age_in_years(F.col("form_birth_date"), F.col("requested_at")).alias(
            "age_years"
        ),
        (F.col("car_age") != 0).alias("has_car"),
        prior_loan.alias("prior_loan"),
        F.col("form_down_payment").alias("down_payment"),
    )


def similar_clients(
    spark: SparkSession,
    data_dir: str,
    visitors: Sequence[VisitorProfile] = STANDARD_VISITORS,
) -> DataFrame:
    """List each visitor's cohort members with their raw attributes, numbered in applicant ID order."""
    display_columns = ["amt_goods_price", "amt_income_total", *BREAKDOWN_ATTRIBUTES]
    members = _load_visitor_cohorts(Catalog(spark, data_dir), visitors).select(
        "form_no", APPLICANT_ID, *display_columns
    )
    return with_row_numbers(members, ["form_no"], [APPLICANT_ID]).select(
        "form_no", APPLICANT_ID, "place", *display_columns
    )


def cohort_income_boxes(
    spark: SparkSession,
    data_dir: str,
    visitors: Sequence[VisitorProfile] = STANDARD_VISITORS,
) -> DataFrame:
    """Compute income box plot statistics per occupation within each visitor's cohort."""
    group_keys = ["form_no", "occupation_type"]
    income_stats = box_stats(
        _load_visitor_cohorts(Catalog(spark, data_dir), visitors),
        group_keys,
        "amt_income_total",
    )
    return income_stats.selectExpr(
        *group_keys, "n_rows AS n_clients", "q1", "median", "q3", "n_outliers"
    )


def selected_client_chart(
    spark: SparkSession,
    data_dir: str,
    visitors: Sequence[VisitorProfile] = STANDARD_VISITORS,
    column: str = "amt_goods_price",
    client: int | None = None,
) -> DataFrame:
    """Return bar chart data for `column`: one row per member, tagged 'selected' or 'other', with the cohort mean.

    If `client` is omitted, the lowest ID in each cohort is selected, matching the dashboard's default.
    """
    members = _load_visitor_cohorts(Catalog(spark, data_dir), visitors)
    member_values = materialize(
        members.select(
            "form_no", APPLICANT_ID, F.col(column).cast("double").alias("value")
        )
    )
    selected_id = F.min(APPLICANT_ID) if client is None else F.lit(client)
    # Safe to broadcast: there is one row per visitor.
    cohort_stats = F.broadcast(
        member_values.groupBy("form_no").agg(
            F.avg("value").alias("cohort_mean"), selected_id.alias("selected")
        )
    )
    tag = F.when(F.col(APPLICANT_ID) == F.col("selected"), "selected").otherwise(
        "other"
    )
    return (
        member_values.join(cohort_stats, "form_no")
        .withColumn("tag", tag)
        .drop("selected")
    )


def _load_visitor_cohorts(
    catalog: Catalog, visitors: Sequence[VisitorProfile]
) -> DataFrame:
    """Load cohort members by `form_no`. Client rows fan out per visitor, so the number of visitors is capped."""
    if len(visitors) > MAX_LISTED_VISITORS:
        raise ValueError(
            f"Members can be listed for at most {MAX_LISTED_VISITORS} visitors at a time"
        )
    rows = [(form_no, *visitor) for form_no, visitor in enumerate(visitors, 1)]
    schema = (
        "form_no int, is_male boolean, car_age double, prior_loan string, oldest long"
    )
    forms = create_metadata_df(catalog.spark, rows, schema)
    return (
        load_cohort_members(catalog)
        .join(F.broadcast(forms), list(COHORT))
        .filter(F.col(AGE) <= F.col("oldest"))
    )


def cohort_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each form's cohort members by family status, income type, occupation and employer type."""
    catalog = Catalog(spark, data_dir)
    forms, members = run_concurrently(
        lambda: materialize(
            get_submitted_forms(catalog.requests()).select(REQUEST_ID, *PROFILE)
        ),
        lambda: materialize(
            load_cohort_members(catalog).select(*PROFILE, *BREAKDOWN_ATTRIBUTES)
        ),
    )
    unpivoted_df = (
        unpivot_text(members, BREAKDOWN_ATTRIBUTES, PROFILE)
        .dropna()
        .withColumnRenamed("column_name", "attribute")
    )
    group_keys = [*COHORT, "attribute", "level"]
    # Pair each profile only with levels whose youngest member is in its cohort, so every lookup has a match.
    level_min_ages = broadcast_if_small(
        unpivoted_df.groupBy(group_keys).agg(F.min(AGE).alias("youngest"))
    )
    profile_levels = (
        forms.select(*PROFILE)
        .distinct()
        .join(level_min_ages, list(COHORT))
        .filter(F.col("youngest") <= F.col(AGE))
    )
    level_counts, cohort_sizes = run_concurrently(
        lambda: cumulative_sums_at_bounds(
            unpivoted_df, profile_levels, group_keys, AGE, {"n_clients": F.lit(1)}
        ),
        lambda: cumulative_sums_at_bounds(
            members, forms, COHORT, AGE, {"cohort_size": F.lit(1)}
        ),
    )
    breakdown_df = join_group_summary(
        forms,
        level_counts.join(cohort_sizes, list(PROFILE)),
        PROFILE,
        REQUEST_ID,
        "inner",
    )
    return breakdown_df.select(
        REQUEST_ID, "attribute", "level", "n_clients", "cohort_size"
    )


def peer_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's requested amount with the peer mean, and flag refusals at or above that mean.

    Peers are the cohort for the client's own profile, including the client, with no prior loan filter.
    """
    clients = with_client_profile(score_train_applicants(Catalog(spark, data_dir)))
    peer_stats = _with_cohort_amounts(
        clients, clients, ["is_male", "car_age"], APPLICANT_ID
    )
    gap = deviation_from_mean(F.col("amt_goods_price"), F.col("cohort_mean"))
    is_refused = F.col("prediction") == 1
    return peer_stats.select(
        APPLICANT_ID,
        F.col("cohort_size").alias("n_peers"),
        F.col("cohort_mean").alias("peer_mean"),
        gap.alias("gap"),
        is_refused.alias("refused"),
        is_true_null_safe(is_refused & (gap >= 0)).alias("amount_too_high"),
    )


def dashboard_decision_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return cohort statistics, the loan decision and any refusal reason for each form referencing a labelled client.

    Also reports client counts, overall and by gender.
    """
    catalog = Catalog(spark, data_dir)
    clients = score_train_applicants(catalog)
    client_counts = clients.select(
        F.count("*"), F.count_if(is_male()), F.count_if(~is_male())
    ).first()
    Outputs(spark, out_dir).report(
        "client_overview", dict(zip(("clients", "male", "female"), client_counts))
    )
    return build_form_decisions(catalog, clients).drop("amt_goods_price", "probability")


def build_form_decisions(catalog: Catalog, clients: DataFrame) -> DataFrame:
    """Return the loan decision and cohort statistics for each form that references one of `clients`.

    `clients` contains applications with `probability` and `prediction` columns from any model.
    """
    decision = F.col("decision")
    client_decisions = clients.withColumn(
        "decision", loan_decision(F.col("prediction"))
    ).select(
        F.col(APPLICANT_ID).alias(CLIENT_ID),
        "amt_goods_price",
        "probability",
        decision,
        refusal_reason(decision).alias("reason"),
    )
    forms = get_submitted_forms(catalog.requests()).select(
        REQUEST_ID, CLIENT_ID, *PROFILE
    )
    forms = materialize(
        salted_lookup_join(forms, client_decisions, [CLIENT_ID], REQUEST_ID, "inner")
    )
    excess = deviation_from_mean(F.col("amt_goods_price"), F.col("cohort_mean"))
    return _with_cohort_amounts(
        forms, load_cohort_members(catalog), COHORT, REQUEST_ID
    ).select(
        REQUEST_ID,
        CLIENT_ID,
        "amt_goods_price",
        "cohort_size",
        "cohort_mean",
        "probability",
        decision,
        "reason",
        F.when((decision == "refused") & (excess >= 0), excess).alias("excess_amount"),
    )


def picked_column_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each form's selected client with the rest of the cohort on the selected numeric column."""
    catalog = Catalog(spark, data_dir)
    numeric_features = numeric_columns(catalog.train(), NON_FEATURE_COLUMNS)
    forms = get_submitted_forms(catalog.requests()).filter(
        F.array_contains(F.lit(numeric_features), F.col("picked_column"))
    )
    forms = materialize(forms.select(REQUEST_ID, CLIENT_ID, "picked_column", *PROFILE))
    # Read only the columns selected in at least one form.
    selected_columns = sorted(
        row.picked_column for row in forms.select("picked_column").distinct().collect()
    )
    members = load_cohort_members(catalog).withColumnRenamed(APPLICANT_ID, CLIENT_ID)
    unpivoted_df = unpivot_numeric(
        members,
        selected_columns or numeric_features[:1],
        [CLIENT_ID, *PROFILE, "loan_status"],
    )
    unpivoted_df = unpivoted_df.withColumnRenamed("column_name", "picked_column")

    join_keys = [CLIENT_ID, "picked_column"]
    client_lookup = prefix_columns(
        unpivoted_df.filter("prior_loan = 'none'"), "client_", keep=join_keys
    )
    is_member = F.expr(
        "client_is_male = is_male AND client_car_age = car_age AND client_age_days <= age_days"
        " AND prior_loan IN ('none', client_loan_status)"
    )
    joined_df = salted_lookup_join(forms, client_lookup, join_keys, REQUEST_ID)
    forms = materialize(
        joined_df.withColumn("client_in_cohort", is_true_null_safe(is_member))
    )

    measures = {
        "n_values": F.col("value").isNotNull().cast("int"),
        "value_sum": F.col("value"),
    }
    client_contribution = F.when(F.col("client_in_cohort"), F.col("client_value"))
    n_others = F.col("n_values") - client_contribution.isNotNull().cast("int")
    return _with_cohort_totals(
        forms, unpivoted_df, [*COHORT, "picked_column"], REQUEST_ID, measures
    ).select(
        REQUEST_ID,
        "picked_column",
        "client_in_cohort",
        "client_value",
        n_others.alias("n_others"),
        F.try_divide(
            F.col("value_sum") - F.coalesce(client_contribution, F.lit(0.0)), n_others
        ).alias("others_mean"),
    )


def _with_cohort_totals(
    df: DataFrame,
    members: DataFrame,
    group_keys: Sequence[str],
    id_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add the sums of `measures` over each row's cohort, using 0 for empty cohorts."""
    totals = cumulative_sums_at_bounds(members, df, group_keys, AGE, measures)
    return join_group_summary(df, totals, [*group_keys, AGE], id_col).fillna(
        0, list(measures)
    )


def _with_cohort_amounts(
    df: DataFrame, members: DataFrame, group_keys: Sequence[str], id_col: str
) -> DataFrame:
    """Add `cohort_size` and `cohort_mean`, the cohort's mean requested amount (`amt_goods_price`)."""
    price = F.col("amt_goods_price")
    measures = {
        "cohort_size": F.lit(1),
        "n_prices": price.isNotNull().cast("int"),
        "price_sum": price,
    }
    totals = _with_cohort_totals(df, members, group_keys, id_col, measures)
    return totals.withColumn("cohort_mean", F.try_divide("price_sum", "n_prices"))
