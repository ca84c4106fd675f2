"""Serving tables and client lookups for the scoring service and the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.lending import is_male
from riskframe.operators.columns import numeric_columns, columns_except, project
from riskframe.operators.joins import join_features, keep_ids
from riskframe.operators.ranking import with_row_numbers
from riskframe.operators.reshape import unpivot_mixed
from riskframe.operators.rollups import aggregate_by_key, level_share_expr
from riskframe.plans.mart import CLOSED_LOAN, CLOSED_SHARE
from riskframe.session import map_concurrently
from riskframe.sources.catalog import APPLICANT_ID, CLIENT_ID, TARGET, Catalog
from riskframe.sources.csv_files import ROW_LABEL, read_indexed_csv, write_indexed_csv
from riskframe.sources.outputs import Outputs

# Features that the dashboard uses for filtering and for explaining refusals.
DASHBOARD_FEATURES = (
    "code_gender_m",
    "days_birth",
    "own_car_age",
    CLOSED_SHARE,
    "amt_goods_price",
    "flag_document_3",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
)
EXPORTED_AS_CSV = ("features", "attributions")


def publish_serving_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish `features`, `labels`, raw `applications` and `attributions`, each keyed by client ID.

    Features and attributions are also exported as CSV. The result joins the outputs as read back from storage,
    including the CSV exports, so it reflects what consumers will see.
    """
    catalog = Catalog(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    train_df = catalog.train(spread=True)
    closed_share_df = aggregate_by_key(
        catalog.table("bureau"),
        APPLICANT_ID,
        {CLOSED_SHARE: level_share_expr(CLOSED_LOAN)},
    )
    enriched_df = join_features(
        train_df.withColumn("code_gender_m", is_male().cast("int")),
        [closed_share_df],
        APPLICANT_ID,
    )
    tables = {
        "features": project(enriched_df, numeric_columns(enriched_df, [TARGET])),
        "labels": catalog.train().select(APPLICANT_ID, TARGET),
        "applications": train_df.drop(TARGET),
        "attributions": catalog.table("attribution_values"),
    }

    def publish(name: str) -> DataFrame:
        # Sort by client ID so that point lookups can skip Parquet pages.
        stored_df = outputs.write(
            name,
            tables[name]
            .withColumnRenamed(APPLICANT_ID, CLIENT_ID)
            .sortWithinPartitions(CLIENT_ID),
        )
        if name not in EXPORTED_AS_CSV:
            return stored_df
        with outputs.folder(f"{name}_csv").new_version() as path:
            write_indexed_csv(stored_df, path)
        return read_indexed_csv(spark, path, stored_df.schema).drop(ROW_LABEL)

    features_df, labels_df, applications_df, attributions_df = map_concurrently(
        publish, tables
    )
    return (
        labels_df.join(features_df.select(CLIENT_ID, *DASHBOARD_FEATURES), CLIENT_ID)
        .join(applications_df.select(CLIENT_ID, "organization_type"), CLIENT_ID, "left")
        .join(
            attributions_df.select(CLIENT_ID, F.lit(True).alias("has_attributions")),
            CLIENT_ID,
            "left",
        )
        .fillna(False, ["has_attributions"])
    )


def assign_client_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the labelled applicants from 0 in ascending ID order, for consumers that access clients by row position."""
    numbered_df = with_row_numbers(
        Catalog(spark, data_dir).train().select(APPLICANT_ID), [], [APPLICANT_ID]
    )
    return numbered_df.selectExpr(APPLICANT_ID, "place - 1 AS client_position")


def client_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested client's application in long format, excluding the label."""
    catalog = Catalog(spark, data_dir)
    clients_df = keep_ids(
        catalog.train().drop(TARGET).withColumnRenamed(APPLICANT_ID, CLIENT_ID),
        catalog.requests(),
        CLIENT_ID,
    )
    return unpivot_mixed(
        clients_df, columns_except(clients_df, [CLIENT_ID]), [CLIENT_ID]
    )
