"""Helpers for safely using column names and literals with special characters in expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nested_literal(value: list | dict, sql_type: str) -> Column:
    """Build a constant array or struct that is a single literal in the query plan, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)
