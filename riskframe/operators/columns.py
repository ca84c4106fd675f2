"""Select, rename and transform columns. These helpers only inspect schemas and never trigger a Spark job."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.sql_text import quote

_NUMERIC_TYPES = (
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "decimal",
)


def is_numeric_type(data_type: str) -> bool:
    """Return whether a `DataFrame.dtypes` type string is numeric. Booleans are treated as 0 and 1."""
    return data_type.partition("(")[0] in _NUMERIC_TYPES


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric and boolean column names in schema order."""
    return [
        name
        for name, data_type in df.dtypes
        if is_numeric_type(data_type) and name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in exclude
    ]


def split_by_type(df: DataFrame, columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split `columns` into non-string and string columns."""
    string_cols = set(text_columns(df))
    return [name for name in columns if name not in string_cols], [
        name for name in columns if name in string_cols
    ]


def columns_except(df: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the column names not in `exclude`, in schema order."""
    return [name for name in df.columns if name not in exclude]


def project(df: DataFrame, columns: Iterable[str | int]) -> DataFrame:
    """Select columns by name or 0-based index. Names may contain dots and other special characters."""
    names = df.columns
    return df.selectExpr(
        *(
            quote(names[column] if isinstance(column, int) else column)
            for column in columns
        )
    )


def rewrite_columns(
    df: DataFrame, expressions: Mapping[str, str], drop: Collection[str] = ()
) -> DataFrame:
    """Replace or append columns from SQL expressions, and drop those in `drop`, in a single projection."""
    names = dict.fromkeys([*columns_except(df, drop), *expressions])
    return df.selectExpr(
        *(f"{expressions.get(name, quote(name))} AS {quote(name)}" for name in names)
    )


def prefix_columns(df: DataFrame, prefix: str, keep: Collection[str] = ()) -> DataFrame:
    """Prefix every column name except those in `keep`."""
    return df.toDF(*(name if name in keep else prefix + name for name in df.columns))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns without reordering them, for example IDs to 'bigint' or ratios to the narrower 'float'."""
    return rewrite_columns(
        df,
        {
            name: f"CAST({quote(name)} AS {data_type})"
            for name, data_type in types.items()
        },
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it through averages, but skips nulls."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return rewrite_columns(
        df,
        {name: f"IF(isnan({quote(name)}), NULL, {quote(name)})" for name in float_cols},
    )


def align_schemas(
    left: DataFrame, right: DataFrame, keep_left: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Select both DataFrames' common columns in the same order. `left` also keeps `keep_left`, usually the label."""
    right_cols = set(right.columns)
    common_cols = [
        name for name in columns_except(left, keep_left) if name in right_cols
    ]
    return project(left, [*common_cols, *keep_left]), project(right, common_cols)
