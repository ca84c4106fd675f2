"""Ingest a delivery of CSV files, each named `<table>.csv`, into typed Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.columns import cast_columns
from riskframe.operators.reshape import aggregate_columns, map_and_union_tables
from riskframe.session import map_concurrently
from riskframe.sources.catalog import CREDIT_TABLES, SOURCE_TABLES
from riskframe.sources.csv_files import infer_types, read_csv, read_csv_text
from riskframe.sources.outputs import Outputs
from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.storage import materialize


def get_source_encoding(table_name: str) -> str:
    """Return the source file encoding: Latin-1 for the data dictionary, UTF-8 otherwise."""
    return "ISO-8859-1" if table_name == "column_descriptions" else "UTF-8"


def read_source_table(
    spark: SparkSession, delivery_dir: str, table_name: str
) -> DataFrame:
    """Read a source CSV file with its declared schema and encoding."""
    return read_csv(
        spark,
        f"{delivery_dir}/{table_name}.csv",
        SCHEMAS[table_name],
        get_source_encoding(table_name),
    )


def ingest_delivery(
    spark: SparkSession,
    delivery_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = SOURCE_TABLES,
) -> DataFrame:
    """Write each source file as a typed table, and return control totals for the written tables.

    A rerun overwrites the tables. A missing file fails the job before anything is written.
    """
    source_dfs = dict(
        zip(
            tables,
            map_concurrently(
                lambda name: read_source_table(spark, delivery_dir, name), tables
            ),
        )
    )
    return control_totals(Outputs(spark, out_dir).write_all(source_dfs))


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute per-column control totals for reconciliation with the source.

    The totals are the row count, the null count, and the sum of absolute values or string lengths.
    """

    def build_size_expr(name: str, data_type: str) -> dict[str, str]:
        return {
            "size": (
                f"double(length({name}))"
                if data_type == "string"
                else f"abs(double({name}))"
            )
        }

    agg_exprs = (
        "count(*) AS n_rows",
        "count(*) - count(size) AS n_nulls",
        "sum(size) AS total",
    )
    totals = aggregate_columns(tables, build_size_expr, agg_exprs)
    return totals.fillna(0).selectExpr(
        "table_name",
        "column_name",
        "n_rows",
        "n_nulls",
        "IF(data_type = 'string', NULL, total) AS abs_sum",
        "IF(data_type = 'string', bigint(total), NULL) AS n_chars",
    )


def read_data_dictionary(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Read and decode the data dictionary, adding each description's character count."""
    return read_source_table(spark, delivery_dir, "column_descriptions").withColumn(
        "n_chars", F.length("description")
    )


def ingest_untyped_delivery(
    spark: SparkSession,
    delivery_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = CREDIT_TABLES,
) -> DataFrame:
    """Ingest files with no declared schema using schema inference, and return the inferred column types."""
    outputs = Outputs(spark, out_dir)

    def ingest_table(name: str) -> DataFrame:
        raw_df = read_csv_text(
            spark, f"{delivery_dir}/{name}.csv", get_source_encoding(name)
        )
        types_df = materialize(infer_types(raw_df))
        outputs.write(
            name,
            cast_columns(
                raw_df, dict(types_df.select("column_name", "spark_type").collect())
            ),
        )
        return types_df

    return map_and_union_tables(
        dict(zip(tables, map_concurrently(ingest_table, tables))),
        lambda df: df.drop("spark_type"),
    )
