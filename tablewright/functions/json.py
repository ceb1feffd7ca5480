"""Strict JSON parsing that preserves each value's JSON type and original text.

By itself, ``from_json`` ignores text after the first value, cannot distinguish ``7`` from ``"7"`` or an
explicit null from a missing key, and reformats numbers. To avoid this, every scalar is first *tagged* as
the string ``<bare token>_<string content>``, turning ``7.10`` into ``"7.10_"`` and ``"7"`` into ``"_7"``.
Tagging does not change whether a document is valid. The document is then parsed as the first element
of an array that ends with an untagged sentinel, which no input can forge.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.expressions import ColumnOrName, quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR_PATTERN = (
    rf'(?s)"((?:[^"\\]++|\\.)*+)"?+|({_NUMBER_PATTERN}|true|false|null)(?!\s*+:)'
)


def parse_object(text: ColumnOrName, fields: Mapping[str, str]) -> Column:
    """Parse exactly one JSON object into a struct of tagged values. Return null for any other input.

    ``fields`` maps each key to extract to its type: ``string`` for any value, or ``array<string>`` for an
    array. Missing keys are null, and duplicate keys keep their last value.
    """

    def build_schema(prefix: str) -> str:
        return f"struct<{''.join(f'{quoted(prefix + key)}: {sql_type}, ' for key, sql_type in fields.items())}`#`: boolean>"

    parsed = _parse_with_sentinel(
        text, build_schema("_"), '{"#":true}', lambda last: last["#"]
    )
    return parsed.cast(build_schema(""))


def parse_list(text: ColumnOrName) -> Column:
    """Parse exactly one JSON list into an array of tagged values; null if the text is anything else."""
    return _parse_with_sentinel(
        text, "array<string>", '["#"]', lambda last: F.get(last, 0) == "#"
    )


def member(tagged: ColumnOrName, path: str) -> Column:
    """Extract the tagged value at a path such as ``weather[0].description`` from a tagged object."""
    return F.get_json_object(tagged, f"$.{path}".replace(".", "._"))


def as_string(tagged: ColumnOrName) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.get(F.split(tagged, r"\A_", 2), 1)


def as_number(tagged: ColumnOrName) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return F.substring_index(tagged, "_", 1).try_cast("double")


def as_written(tagged: ColumnOrName) -> Column:
    """Return the content of a string, or the original text of any other scalar."""
    return F.coalesce(as_string(tagged), F.substring_index(tagged, "_", 1))


def _parse_with_sentinel(
    text: ColumnOrName,
    sql_type: str,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    tagged = F.regexp_replace(text, _SCALAR_PATTERN, '"$2_$1"')
    pair = F.from_json(
        F.concat(F.lit("["), tagged, F.lit(f",{sentinel}]")),
        f"array<{sql_type}>",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the pair to a lambda variable so that it can be validated and used without parsing twice.
    valid_pairs = F.filter(
        F.array(pair),
        lambda parsed: (F.size(parsed) == 2) & is_sentinel(F.get(parsed, 1)),
    )
    return F.get(F.get(valid_pairs, 0), 0)
