"""Column expressions for text statistics and text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.expressions import ColumnOrName, column


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by Unicode whitespace."""
    return F.regexp_count(text, F.lit(r"(?U)\S+"))


def mean_word_length(text: ColumnOrName) -> Column:
    """Return the mean word length in code points, or null if the text has no words."""
    return F.try_divide(
        F.length(F.regexp_replace(text, r"(?U)\s+", "")), word_count(text)
    )


def keep_alphanumeric(text: ColumnOrName) -> Column:
    """Remove all characters except Unicode letters, Unicode numbers and the ASCII space."""
    return F.regexp_replace(text, r"[^\p{L}\p{N} ]+", "")


def truncate_at_url(text: ColumnOrName) -> Column:
    """Remove everything from the first ``http`` onwards."""
    return F.substring_index(text, "http", 1)


def clean_text(text: ColumnOrName) -> Column:
    """Remove punctuation, lowercase, trim spaces and truncate at the first URL, in that order."""
    return truncate_at_url(F.trim(F.lower(keep_alphanumeric(text))))


def join_with_spaces(values: ColumnOrName) -> Column:
    """Join the non-null elements of an array of any type with single spaces."""
    return F.array_join(column(values).cast("array<string>"), " ")
