"""Aggregate the credit history tables to one row per applicant."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.lending import (
    affordability_features,
    days_employed,
    yes_no_flags,
)
from riskframe.operators import rollups
from riskframe.operators.columns import numeric_columns, text_columns
from riskframe.operators.encoding import Indicator, build_indicators, collect_levels
from riskframe.operators.joins import join_features
from riskframe.operators.reshape import map_and_union_tables, unpivot_numeric, union_all
from riskframe.plans.encodings import fit_answer_encoder
from riskframe.session import map_concurrently, run_concurrently
from riskframe.sources.catalog import APPLICANT_ID, NON_FEATURE_COLUMNS, Catalog
from riskframe.sources.outputs import Outputs

CLOSED_LOAN = Indicator("credit_active", "Closed")
CLOSED_SHARE = "bureau_credit_active_closed"

DEBT_TOTALS = {
    "total_credit": rollups.sum_expr("amt_credit_sum"),
    "total_debt": rollups.sum_expr("amt_credit_sum_debt"),
    "total_overdue": rollups.sum_expr("amt_credit_sum_overdue"),
}
DEBT_RATIOS = {
    "debt_credit_ratio": rollups.ratio_of_sums_expr(
        "amt_credit_sum_debt", "amt_credit_sum"
    ),
    "overdue_debt_ratio": rollups.ratio_of_sums_expr(
        "amt_credit_sum_overdue", "amt_credit_sum_debt"
    ),
}

# Monthly repayment statuses: closed (C), unknown (X), on time (0), and increasing delinquency (1 to 5).
REPAYMENT_STATUSES = ("C", "X", "0", "1", "2", "3", "4", "5")


@dataclass(frozen=True)
class HistorySpec:
    """Aggregation spec for a history table: a mean per numeric column and a row share per categorical level.

    `extras` are additional SQL aggregates and `level_counts` are distinct counts of categorical columns.
    `named_shares` have explicit column names and are included even when their level is absent from the data.
    """

    table: str
    prefix: str
    loan_id: str = "sk_id_prev"
    extras: Mapping[str, str] = field(default_factory=dict)
    level_counts: Mapping[str, str] = field(default_factory=dict)
    named_shares: Mapping[Indicator, str] = field(default_factory=dict)


INSTALLMENTS = HistorySpec("installments_payments", "insta_")
HISTORIES = (
    HistorySpec(
        "bureau",
        "bureau_",
        loan_id="sk_id_bureau",
        extras={"bureau_loan_count": "count(*)", **DEBT_RATIOS},
        level_counts={"bureau_loan_types": "credit_type"},
        named_shares={CLOSED_LOAN: CLOSED_SHARE},
    ),
    HistorySpec("previous_application", "prev_", extras={"prev_app_count": "count(*)"}),
    HistorySpec("pos_cash_balance", "pos_"),
    INSTALLMENTS,
    HistorySpec("credit_card_balance", "credit_"),
)


@dataclass(frozen=True)
class FeatureTable:
    """A table of features per applicant.

    `measures` are the derived columns that are always present. `levels` maps the column for each
    observed categorical level to its original feature name.
    """

    table: DataFrame
    measures: list[str]
    levels: dict[str, str]


def aggregate_history(spec: HistorySpec, rows: DataFrame) -> FeatureTable:
    """Collect a history table's categorical levels, then compute all its features in a single aggregation."""
    indicators = build_indicators(collect_levels(rows, text_columns(rows)))
    share_names = {
        indicator: spec.prefix + indicator.stored_name for indicator in indicators
    } | spec.named_shares
    measures = rollups.mean_features(
        numeric_columns(rows, [APPLICANT_ID, spec.loan_id]), spec.prefix
    )
    measures.update(spec.extras)
    for name, column in spec.level_counts.items():
        measures[name] = rollups.distinct_level_count_expr(
            indicator for indicator in indicators if indicator.column == column
        )
    shares = {
        name: rollups.level_share_expr(indicator)
        for indicator, name in share_names.items()
    }
    return FeatureTable(
        rollups.aggregate_by_key(rows, APPLICANT_ID, measures | shares),
        [*measures, *spec.named_shares.values()],
        {
            share_names[indicator]: spec.prefix + indicator.feature
            for indicator in indicators
        },
    )


def aggregate_histories(catalog: Catalog) -> list[FeatureTable]:
    """Aggregate all five history tables by applicant."""
    return map_concurrently(
        lambda spec: aggregate_history(spec, catalog.table(spec.table)), HISTORIES
    )


def join_history_features(
    applicants: DataFrame, histories: Sequence[FeatureTable]
) -> FeatureTable:
    """Join the history aggregates, already partitioned by applicant, filling in 0 for applicants with no history."""
    return FeatureTable(
        join_features(
            applicants, [history.table for history in histories], APPLICANT_ID
        ),
        [name for history in histories for name in history.measures],
        {
            name: feature
            for history in histories
            for name, feature in history.levels.items()
        },
    )


def write_mart(catalog: Catalog, outputs: Outputs) -> FeatureTable:
    """Write the all-numeric feature table as `mart`, and the original names of its level columns as `mart_levels`."""
    encoder, histories = run_concurrently(
        lambda: fit_answer_encoder(catalog.train()),
        lambda: aggregate_histories(catalog),
    )
    mart = join_history_features(catalog.applicants(spread=True), histories)
    # Encoding doubles the column count, so apply it after the shuffle.
    derived = {
        **yes_no_flags(),
        "days_employed": days_employed(),
        **affordability_features(),
    }
    encoded = encoder.transform(mart.table.withColumns(derived))
    levels = {
        indicator.stored_name: indicator.feature for indicator in encoder.indicators
    } | mart.levels
    outputs.report("mart_levels", levels)
    return FeatureTable(
        outputs.write("mart", encoded), [*derived, *mart.measures], levels
    )


def applicant_feature_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the wide feature table: encoded categoricals, affordability ratios and aggregates of five history tables.

    Writes one row per applicant, and returns the derived measures unpivoted to one row per applicant and feature.
    """
    mart = write_mart(Catalog(spark, data_dir), Outputs(spark, out_dir))
    return unpivot_numeric(
        mart.table, mart.measures, NON_FEATURE_COLUMNS
    ).withColumnRenamed("column_name", "feature")


def bureau_debt_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's bureau loan and loan type counts, and credit, debt and overdue totals and ratios."""
    catalog = Catalog(spark, data_dir)
    features = {
        "loan_count": "count(*)",
        "loan_types": "count(DISTINCT credit_type)",
        **DEBT_TOTALS,
        **DEBT_RATIOS,
    }
    debts = rollups.aggregate_by_key(catalog.table("bureau"), APPLICANT_ID, features)
    return join_features(
        catalog.applicants().select("side", APPLICANT_ID), [debts], APPLICANT_ID
    )


def history_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each categorical level observed in an applicant's history rows."""
    tables = Catalog(spark, data_dir).tables(spec.table for spec in HISTORIES)
    return map_and_union_tables(
        tables, lambda df: rollups.level_shares(df, APPLICANT_ID, text_columns(df))
    )


def card_balance_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each customer's monthly card balances."""
    features = {
        "n_rows": "count(*)",
        "n_balances": "count(amt_balance)",
        "mean_balance": "avg(amt_balance)",
    }
    return rollups.aggregate_by_key(
        Catalog(spark, data_dir).table("credit_card_balance"), APPLICANT_ID, features
    )


def bureau_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each labelled applicant's months in every repayment status across their bureau loans.

    Both inputs are aggregated per loan before the join to avoid fan-out from monthly rows or duplicate bureau rows.
    """
    catalog = Catalog(spark, data_dir)
    counts = {
        f"status_{status.lower()}": f"count_if(status = '{status}')"
        for status in REPAYMENT_STATUSES
    }
    counts = {
        "n_rows": "count(*)",
        **counts,
        "status_other": " - ".join(["count(*)", *counts.values()]),
    }
    per_loan = rollups.aggregate_by_key(
        catalog.table("bureau_balance"), "sk_id_bureau", counts
    )
    loan_to_applicant = (
        catalog.table("bureau")
        .groupBy("sk_id_bureau")
        .agg(F.max(APPLICANT_ID).alias(APPLICANT_ID))
    )
    sums = {name: f"sum({name})" for name in counts}
    per_applicant = rollups.aggregate_by_key(
        per_loan.join(loan_to_applicant, "sk_id_bureau"), APPLICANT_ID, sums
    )
    return join_features(
        catalog.train().select(APPLICANT_ID), [per_applicant], APPLICANT_ID
    )


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether applicant and loan keys are one-to-one in each history table, and the maximum fan-out each way."""
    tables = Catalog(spark, data_dir).tables(spec.table for spec in HISTORIES)
    fan_outs = union_all(
        rollups.key_fan_out(tables[spec.table], APPLICANT_ID, spec.loan_id).select(
            F.lit(spec.table).alias("table_name"), "*"
        )
        for spec in HISTORIES
    )
    return fan_outs.withColumnsRenamed(
        {
            "max_per_left": "max_loans_per_applicant",
            "max_per_right": "max_applicants_per_loan",
        }
    )
