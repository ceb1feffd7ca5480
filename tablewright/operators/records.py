"""Validation of JSON records against a schema of typed fields with defaults."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import nested_literal, quoted
from tablewright.functions.json import parse_object
from tablewright.functions.numeric import parse_integer_sql
from tablewright.operators.columns import with_column_once

# Accepted string values for boolean fields (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")


def conform_records(
    df: DataFrame,
    json_col: str,
    defaults: Mapping[str, str | int | bool],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``is_valid``, ``errors`` and one typed column per field of the JSON object in ``json_col``.

    Each field's type is inferred from its default, which is used when the key is missing. ``aliases`` maps
    alternative keys to fields; a field's own key takes precedence. String fields must be JSON strings;
    integers and booleans may also be given as strings. Anything else is invalid, including an explicit null.
    ``errors`` lists the invalid fields alphabetically, or names ``json_col`` if it is not a single JSON
    object. All fields of an invalid record are null.
    """
    fields_by_key = {name: name for name in defaults}
    fields_by_key |= {
        key: name
        for key, name in (aliases or {}).items()
        if name in defaults and key not in defaults
    }
    parsed = with_column_once(
        df, "_record", parse_object(json_col, dict.fromkeys(fields_by_key, "string"))
    )
    for key, name in fields_by_key.items():
        if key != name:
            record = F.col("_record")
            parsed = parsed.withColumn(
                "_record",
                record.withField(quoted(name), F.coalesce(record[name], record[key])),
            )
    converted, value_exprs = _convert_fields(parsed, defaults)
    failures = [
        F.when(F.expr(f"{value_exprs[name]} IS NULL"), name)
        for name in sorted(defaults)
    ]
    errors = F.when(F.isnull("_record"), json_col).otherwise(
        F.nullif(F.concat_ws(",", *failures), F.lit(""))
    )
    fields = ", ".join(
        f"if(errors IS NULL, {value_exprs[name]}, NULL) AS {quoted(name)}"
        for name in defaults
    )
    result_expr = f"inline(transform(array(_errors), errors -> struct(errors IS NULL AS is_valid, errors, {fields})))"
    return converted.withColumn("_errors", errors).selectExpr(
        *map(quoted, df.columns), result_expr
    )


def _convert_fields(
    parsed: DataFrame, defaults: Mapping[str, str | int | bool]
) -> tuple[DataFrame, dict[str, str]]:
    """Convert the fields of ``_record``; return the DataFrame and a SQL expression per field (null on failure).

    All fields of the same type share one lambda. Per-field generated code would be too large for
    the JVM to compile, and would run at half the speed.
    """
    arrays, value_exprs = [], {}
    for py_type, sql_type, to_sql in (
        (str, "string", _text),
        (int, "bigint", _to_integer_sql),
        (bool, "boolean", _to_boolean_sql),
    ):
        names = [name for name, default in defaults.items() if type(default) is py_type]
        raw_values = f"CAST(array({', '.join(f'_record.{quoted(name)}' for name in names)}) AS array<string>)"
        default_values = nested_literal(
            [defaults[name] for name in names], f"array<{sql_type}>"
        )
        parsed = parsed.withColumn(f"_{sql_type}_defaults", default_values)
        convert_lambda = (
            f"(given, fallback) -> if(given IS NULL, fallback, {to_sql('given')})"
        )
        arrays.append(
            F.expr(
                f"zip_with({raw_values}, _{sql_type}_defaults, {convert_lambda}) AS {sql_type}s"
            )
        )
        value_exprs |= {
            name: f"get(_values.{sql_type}s, {index})"
            for index, name in enumerate(names)
        }
    return with_column_once(parsed, "_values", F.struct(*arrays)), value_exprs


def _text(tagged: str) -> str:
    return f"if(startswith({tagged}, '_'), substring({tagged}, 2), NULL)"


def _to_integer_sql(tagged: str) -> str:
    """Build SQL that parses optionally signed digits, quoted or not, or any whole JSON number, such as 7.0."""
    return rf"""CASE
        WHEN {tagged} RLIKE r'\A(_[+-]?[0-9]+|-?[0-9]+_)\z' THEN try_cast(replace({tagged}, '_') AS bigint)
        ELSE {parse_integer_sql(f"substring_index({tagged}, '_', 1)")} END"""


def _to_boolean_sql(tagged: str) -> str:
    """Build SQL that parses a JSON boolean, an accepted boolean string, or the number 0 or 1."""
    return rf"""CASE
        WHEN {tagged} IN ('true_', 'false_') THEN {tagged} = 'true_'
        WHEN {tagged} RLIKE r'(?i)\A_({"|".join(TRUE_VALUES)})\z' THEN true
        WHEN {tagged} RLIKE r'(?i)\A_({"|".join(FALSE_VALUES)})\z' THEN false
        ELSE try_element_at(map(1L, true, 0L, false), {parse_integer_sql(f"substring_index({tagged}, '_', 1)")}) END"""
