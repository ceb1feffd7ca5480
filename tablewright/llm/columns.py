"""Column expressions and input column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import quoted

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing null with an empty string."""
    return F.coalesce(F.col(quoted(name)).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def count_leading(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading elements that match ``predicate`` using binary search. All matches must come first."""
    top_bit = F.log2(F.size(values) + 1).cast("int")

    def advance(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return (
            F.when(candidate > F.size(values), acc)
            .when(predicate(values[candidate - 1]), candidate)
            .otherwise(acc)
        )

    return F.aggregate(F.sequence(top_bit, F.lit(0), F.lit(-1)), F.lit(0), advance)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, using a generator so that later filters and projections cannot recompute it."""
    return df.select("*", F.inline(F.array(struct_col)))


def nest_columns(
    df: DataFrame, without: str | None = None, **working_cols: Column
) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    row = F.struct(*[quoted(name) for name in df.columns if name != without])
    return df.select(
        row.alias("row"), *[value.alias(name) for name, value in working_cols.items()]
    )


def unnest_columns(df: DataFrame, *names: str, **computed_cols: Column) -> DataFrame:
    """Restore the columns nested in ``row`` and add result columns, overwriting input columns of the same name."""
    result_cols = {name: F.col(quoted(name)) for name in names} | computed_cols
    # Project the results first. In a single projection, a restored column would shadow a same-named working column.
    projected_df = df.select(
        "row",
        *[value.alias(f"result_{i}") for i, value in enumerate(result_cols.values())],
    )
    output_cols = [
        (name, F.col("row").getField(name)) for name in df.schema["row"].dataType.names
    ]
    output_cols += [(name, F.col(f"result_{i}")) for i, name in enumerate(result_cols)]
    return projected_df.select(
        *{name.lower(): value.alias(name) for name, value in output_cols}.values()
    )
