"""Column selection, casting and reshaping."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, MapType, NumericType, StructType

from tablewright.functions.expressions import ColumnOrName, column, quoted
from tablewright.functions.numeric import parse_integer_sql

ERRORS_COLUMN = "errors"


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the requested columns that exist in ``df``, in schema order."""
    requested = set(names)
    return df.selectExpr(*[quoted(name) for name in df.columns if name in requested])


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *[
            (
                f"nanvl({quoted(name)}, CAST(NULL AS {dtype})) AS {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        ]
    )


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings, for formats without nested types."""
    nested = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    return df.withColumns({name: F.to_json(quoted(name)) for name in nested})


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Predicate pushdown inlines a regular column's expression into each filter. Spark cannot push
    those filters below the generator used here.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def stack_measures(
    df: DataFrame,
    label_col: str,
    measures: Mapping[str, Mapping[str, ColumnOrName]],
    *id_cols: ColumnOrName,
) -> DataFrame:
    """Unpivot each row into one row per measure, so that all measures share one scan and aggregation.

    ``measures`` maps each measure's name, which is stored in ``label_col``, to its named values.
    """
    structs = [
        F.struct(
            F.lit(measure).alias(label_col),
            *[column(value).alias(name) for name, value in values.items()],
        )
        for measure, values in measures.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``. Integers may be written like ``6.0`` or ``5E5``.

    Values that fail the cast become null. ``errors`` lists their columns alphabetically, or is null if none failed.
    """
    cast_exprs = []
    for field in schema:
        quoted_name = quoted(field.name)
        dtype = field.dataType.simpleString()
        cast_expr = f"try_cast({quoted_name} AS {dtype})"
        if isinstance(field.dataType, IntegralType):
            cast_expr = f"coalesce({cast_expr}, try_cast({parse_integer_sql(quoted_name)} AS {dtype}))"
        cast_exprs.append(f"{cast_expr} AS {quoted_name}")
    failures = [
        F.when((F.col(quoted(c)) != "") & F.col("_typed")[c].isNull(), c)
        for c in sorted(schema.names)
    ]
    typed = with_column_once(df, "_typed", F.expr(f"struct({', '.join(cast_exprs)})"))
    return typed.select(
        "_typed.*",
        F.nullif(F.concat_ws(",", *failures), F.lit("")).alias(ERRORS_COLUMN),
    )
