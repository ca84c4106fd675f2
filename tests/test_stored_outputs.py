"""Tests for the side outputs and physical plans of the batch jobs."""

import re

from riskframe.plans import dashboard, mart, profiles, scoring, serving
from riskframe.plans.shared_sql import NUMERIC_COLUMNS
from riskframe.sources.catalog import Catalog
from tests.support import get_physical_plan, read_pandas, collect_sorted_rows


def test_mart_encodes_categorical_levels_as_columns(spark, rough_dir, outputs):
    mart.applicant_feature_mart(spark, rough_dir, outputs.root)
    mart_pdf = (
        outputs.read("mart")
        .toPandas()
        .set_index("sk_id_curr")
        .rename(columns=outputs.read_report("mart_levels"))
    )
    train = read_pandas(rough_dir).set_index("sk_id_curr")
    bureau = read_pandas(rough_dir, "bureau")
    assert (
        mart_pdf.index.is_unique
        and set(NUMERIC_COLUMNS) < set(mart_pdf)
        and list(mart_pdf.select_dtypes(object)) == ["side"]
    )
    for level in bureau.credit_active.dropna().unique():
        proportions = (
            (bureau.credit_active == level)
            .groupby(bureau.sk_id_curr)
            .mean()
            .reindex(mart_pdf.index, fill_value=0)
        )
        assert (
            mart_pdf[f"bureau_credit_active_{level}"].tolist() == proportions.tolist()
        )
    reference_level, *encoded_levels = sorted(train.organization_type.dropna().unique())
    assert f"organization_type_{reference_level}" not in mart_pdf
    for level in encoded_levels:
        assert (
            mart_pdf.loc[train.index, f"organization_type_{level}"]
            == (train.organization_type == level)
        ).all()


def test_each_history_table_is_scanned_and_shuffled_once(spark, tiny_dir, no_broadcast):
    catalog = Catalog(spark, tiny_dir)
    plan = get_physical_plan(
        mart.join_history_features(
            catalog.train(), mart.aggregate_histories(catalog)
        ).table
    )
    assert (
        len(re.findall(r"\) Scan parquet", plan))
        == len(re.findall(r"\) Exchange", plan))
        == 1 + len(mart.HISTORIES)
    )


def test_scoring_prunes_unused_columns(spark, tiny_dir):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(scoring.confusion_matrix(spark, tiny_dir)),
    )[1]
    features = set(read_pandas(tiny_dir, "served_model").feature) - {"intercept"}
    assert {field.split(":")[0] for field in read_schema.split(",")} == {
        "target",
        *features,
    }


def test_duplicates_output_has_one_row_per_extra_occurrence(spark, rough_dir, outputs):
    profiles.duplicate_rows(spark, rough_dir, outputs.root)
    payments_df = Catalog(spark, rough_dir).table("installments_payments")
    assert collect_sorted_rows(
        outputs.read("installments_payments_repeats")
    ) == collect_sorted_rows(payments_df.exceptAll(payments_df.distinct()))


def test_republishing_overwrites_serving_tables(spark, rough_dir, outputs):
    first_run, second_run = (
        collect_sorted_rows(
            serving.publish_serving_tables(spark, rough_dir, outputs.root)
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert collect_sorted_rows(outputs.read("attributions")) == collect_sorted_rows(
        Catalog(spark, rough_dir).table("attribution_values")
    )
    assert (
        "target"
        not in outputs.read("features").columns + outputs.read("applications").columns
    )


def test_dashboard_reports_client_counts_by_gender(spark, rough_dir, outputs):
    dashboard.dashboard_decision_report(spark, rough_dir, outputs.root)
    is_male = read_pandas(rough_dir).code_gender == "M"
    assert outputs.read_report("client_overview") == {
        "clients": len(is_male),
        "male": is_male.sum(),
        "female": (~is_male).sum(),
    }
