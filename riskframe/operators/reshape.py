"""Unpivoting of wide tables to long format, with one row per cell.

In long format, a statistic for every column is a single grouped aggregation, so the number of scans and the size
of the generated code do not grow with the number of columns.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.sql_text import sql_array, literal, quote
from riskframe.operators.columns import split_by_type

_COLUMN_METADATA_SCHEMA = (
    "_id int, table_name string, column_name string, column_no int, data_type string"
)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def map_and_union_tables(
    tables: Mapping[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    name_col: str = "table_name",
) -> DataFrame:
    """Apply `transform` to each table and union the results, with the table's name as the first column."""
    return union_all(
        transform(table).select(F.lit(name).alias(name_col), "*")
        for name, table in tables.items()
    )


def explode_columns(
    df: DataFrame,
    names: Sequence[str | int],
    value_exprs: Mapping[str, Sequence[str]],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode each input row into one row per name, with `id_cols`, `column_name` and the value columns.

    `value_exprs` maps each value column to a list of SQL expressions, one per name.
    """
    quoted_id_cols = [quote(name) for name in id_cols]
    first_col, *other_cols = value_exprs
    arrays = (
        f"{sql_array(expressions)} AS _{value_col}"
        for value_col, expressions in value_exprs.items()
    )
    return (
        df.selectExpr(*quoted_id_cols, *arrays)
        # posexplode_outer avoids the optimizer's inferred non-empty filter, which would build the array twice.
        .selectExpr(
            *quoted_id_cols,
            *(f"_{value_col}" for value_col in other_cols),
            f"posexplode_outer(_{first_col}) AS (_no, {first_col})",
        ).selectExpr(
            *quoted_id_cols,
            f"{sql_array(map(literal, names))}[_no] AS column_name",
            first_col,
            *(f"_{value_col}[_no] AS {value_col}" for value_col in other_cols),
        )
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to rows of `id_cols`, `column_name` and `value` (double), keeping nulls."""
    return _unpivot_as_type(df, columns, "value", "double", id_cols)


def unpivot_text(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to rows of `id_cols`, `column_name` and `level` (string), keeping nulls."""
    return _unpivot_as_type(df, columns, "level", "string", id_cols)


def _unpivot_as_type(
    df: DataFrame,
    columns: Sequence[str],
    value_col: str,
    data_type: str,
    id_cols: Sequence[str],
) -> DataFrame:
    if not columns:
        return explode_columns(
            df.limit(0), [""], {value_col: [f"{data_type}(NULL)"]}, id_cols
        )
    return explode_columns(
        df,
        columns,
        {value_col: [f"{data_type}({quote(name)})" for name in columns]},
        id_cols,
    )


def unpivot_mixed(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to rows of `id_cols`, `column_name`, `number_value` and `text_value`.

    The value column that does not match the source column's type is null.
    """
    numeric_cols, text_cols = split_by_type(df, columns)
    unpivoted = union_all(
        [
            unpivot_numeric(df, numeric_cols, id_cols),
            unpivot_text(df, text_cols, id_cols),
        ]
    )
    return unpivoted.withColumnsRenamed(
        {"value": "number_value", "level": "text_value"}
    )


def aggregate_columns(
    tables: Mapping[str, DataFrame],
    build_exprs: Callable[[str, str], Mapping[str, str] | None],
    aggregates: Sequence[str],
) -> DataFrame:
    """Aggregate each column of several tables, with one scan per table and a single shuffle overall.

    `build_exprs` takes a column's quoted name and type, and returns the named SQL expressions that `aggregates`
    refer to, or None to skip the column. Each output row also has `table_name`, `column_name`, a 1-based
    `column_no` and `data_type`. The aggregates of an empty table are null.
    """
    metadata_rows, unpivoted_dfs = [], []
    for table_name, table in tables.items():
        column_ids, value_exprs = [], defaultdict(list)
        for column_no, (name, data_type) in enumerate(table.dtypes, 1):
            if column_exprs := build_exprs(quote(name), data_type):
                column_ids.append(len(metadata_rows))
                metadata_rows.append(
                    (column_ids[-1], table_name, name, column_no, data_type)
                )
                for value_col, expression in column_exprs.items():
                    value_exprs[value_col].append(expression)
        if column_ids:
            # Grouping by one integer id is faster than grouping by table name and column name.
            unpivoted_dfs.append(
                explode_columns(table, column_ids, value_exprs).withColumnRenamed(
                    "column_name", "_id"
                )
            )
    spark = next(iter(tables.values())).sparkSession
    result = create_metadata_df(spark, metadata_rows, _COLUMN_METADATA_SCHEMA)
    if unpivoted_dfs:
        result = result.join(
            union_all(unpivoted_dfs).groupBy("_id").agg(*map(F.expr, aggregates)),
            "_id",
            "left",
        )
    return result.drop("_id")


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted metadata. It is built from Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_column_names_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one `column_name` per row.

    Use it as the left side of a left join to retain columns for which an aggregation returned no rows.
    """
    return create_metadata_df(spark, ([name] for name in names), "column_name string")
