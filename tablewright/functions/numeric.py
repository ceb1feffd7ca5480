"""Numeric helpers for missing values. Spark sorts NaN above every number, so NaN becomes null before comparisons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.expressions import ColumnOrName, column

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(column(value).cast("double")) < math.inf


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return F.try_divide(column(part) * 100.0, total)


def parse_decimal(text: ColumnOrName, padded: bool = False) -> Column:
    """Parse digits with an optional sign and decimal point. Return null for other input, such as ``8,4`` or ``1e3``.

    If ``padded`` is true, leading and trailing whitespace is allowed.
    """
    padding_pattern = r"\s*+" if padded else ""
    return F.regexp_extract(
        text, rf"(?U)\A{padding_pattern}({DECIMAL_PATTERN}){padding_pattern}\z", 1
    ).try_cast("double")


def whole_number(value: ColumnOrName) -> Column:
    """Cast a number such as 6.0 to a 32-bit integer. Return null if it has a fractional part or overflows."""
    truncated = column(value).try_cast("int")
    return F.when(truncated == column(value), truncated)


def floor_text(value: ColumnOrName) -> Column:
    """Format the floor of a number of any size without scientific notation. Return null if it is not finite."""
    value = column(value)
    return F.when(F.abs(value) < 1e18, F.floor(value).cast("string")).when(
        is_finite(value), F.format_string("%.0f", value)
    )


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null_values = F.array_compact(values)
    return F.try_divide(
        F.aggregate(non_null_values, F.lit(0.0), lambda acc, x: acc + x),
        F.size(non_null_values),
    )


def equal_width_bin(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, num_bins: int
) -> Column:
    """Return the zero-based bin index. Bins include their lower edge, and the last bin also includes ``high``."""
    value = column(value)
    low = column(low)
    high = column(high)
    bin_index = F.coalesce(
        F.floor(F.try_divide((value - low) * num_bins, high - low)), F.lit(0)
    )
    return F.least(bin_index, F.lit(num_bins - 1)).cast("int")


def sign_label(
    value: ColumnOrName,
    positive_label: str,
    other_label: str,
    label_missing: bool = True,
) -> Column:
    """Label values above 0 as ``positive_label`` and the rest as ``other_label``.

    Null and NaN map to ``other_label``, or to null if ``label_missing`` is false.
    """
    value = nan_to_null(value)
    label = F.when(value > 0, positive_label)
    return (
        label.otherwise(other_label)
        if label_missing
        else label.when(value <= 0, other_label)
    )


def parse_integer_sql(text: str) -> str:
    """Build SQL that parses a string expression such as ``110.0`` or ``5E5`` to an exact bigint, or else null.

    The digits are checked directly because a cast to double would underflow ``1e-400`` to 0.
    """
    pattern = r"\A\s*[+-]?(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\s*\z"
    int_part, frac_part, exponent = (
        f"regexp_extract({text}, r'{pattern}', {group})" for group in (1, 2, 3)
    )
    scale = f"length(trim(TRAILING '0' FROM {int_part} || {frac_part})) - length({int_part})"
    return f"""CASE
        WHEN {int_part} || {frac_part} RLIKE '^0+$' THEN 0L
        WHEN try_cast(ifnull(nullif({exponent}, ''), '0') AS smallint) >= {scale}
            THEN try_cast(try_cast({text} AS decimal(38, 0)) AS bigint) END"""
