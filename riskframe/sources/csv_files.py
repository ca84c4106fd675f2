"""Read and write RFC 4180 CSV files with headers. Empty fields are null, and whitespace is preserved."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskframe.operators.columns import nan_to_null
from riskframe.operators.reshape import create_metadata_df, unpivot_text

ROW_LABEL = "row_label"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INTEGER_PATTERN = r"\A[ \t]*[+-]?[0-9]+[ \t]*\z"
_DECIMAL_PATTERN = (
    r"\A[ \t]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*\z"
)


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write a directory of CSV files with headers. Unencodable characters are replaced with '?'."""
    df.write.options(**_DIALECT, encoding=encoding, emptyValue="").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    encoding: str = "UTF-8",
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory with `schema`. Fail on a missing file, header mismatch or malformed record.

    Set `line_breaks` if fields span multiple lines, which makes the files unsplittable. By default, this is
    detected by scanning the input.
    """
    reader = _build_reader(spark, path, encoding, line_breaks).option(
        "enforceSchema", False
    )
    return nan_to_null(reader.schema(schema).csv(path))


def read_csv_text(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read every field as a string, with column names from the header."""
    return _build_reader(spark, path, encoding, line_breaks).csv(path)


def _build_reader(
    spark: SparkSession, path: str, encoding: str, line_breaks: bool | None
) -> DataFrameReader:
    if line_breaks is None:
        line_breaks = '"\n'.encode(encoding) != b'"\n' or _has_multiline_fields(
            spark, path
        )
    return spark.read.options(
        **_DIALECT, encoding=encoding, multiLine=line_breaks, mode="FAILFAST"
    )


def _has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field (has an odd quote count). This scan is splittable."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return not spark.read.text(path).where(quote_count % 2 == 1).isEmpty()


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the type of each string column from all of its values, without sampling.

    `inferred_type` is 'integer' for integers with no nulls, 'decimal' if all non-null values are numeric, and
    otherwise 'text'. `spark_type` is the type to load it as; integer columns that overflow bigint stay strings.
    """
    value = F.col("level")
    is_empty = value.isNull()
    type_rank = (
        F.when(value.rlike(_INTEGER_PATTERN), 0)
        .when(is_empty | value.rlike(_DECIMAL_PATTERN), 1)
        .otherwise(2)
    )
    overflows = (F.octet_length(value) > 18) & value.try_cast("bigint").isNull()
    aggs = (
        F.max(type_rank).alias("kind"),
        F.max(overflows).alias("overflows"),
        F.count_if(is_empty).alias("n_empty"),
    )
    stats_df = unpivot_text(df, df.columns).groupBy("column_name").agg(*aggs)
    columns_df = create_metadata_df(
        df.sparkSession, enumerate(df.columns, 1), "column_no int, column_name string"
    )
    return columns_df.join(stats_df, "column_name", "left").selectExpr(
        "column_name",
        "column_no",
        "CASE kind WHEN 2 THEN 'text' WHEN 1 THEN 'decimal' ELSE 'integer' END AS inferred_type",
        "coalesce(n_empty, 0) AS n_empty",
        "CASE WHEN kind = 1 THEN 'double' WHEN kind = 2 OR overflows THEN 'string' ELSE 'bigint' END AS spark_type",
    )


def write_indexed_csv(df: DataFrame, path: str) -> None:
    """Write a pandas-style CSV with a unique row index in an unnamed first column."""
    write_csv(
        df.select(F.monotonically_increasing_id(), "*").toDF("", *df.columns), path
    )


def read_indexed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a pandas-style CSV, returning the unnamed index as `row_label` followed by the columns of `schema`."""
    reader = _build_reader(spark, path, "UTF-8", line_breaks=None)
    header = reader.csv(path).columns[1:]
    if header != schema.names:
        raise ValueError(f"{path} has columns {header}, not {schema.names}")
    indexed_schema = StructType([StructField(ROW_LABEL, LongType()), *schema])
    return nan_to_null(reader.schema(indexed_schema).csv(path))
