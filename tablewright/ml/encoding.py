"""Feature encoding: standard scaling and one-hot encoding.

MLlib's own encoders scale by the sample standard deviation, sort levels as strings and drop the last one. The
models here use the population standard deviation, sort levels by their native type, add a level for missing
values, and drop the first level. Everything is fitted in one scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import nested_literal, quoted
from tablewright.sources.tables import create_literal_table

_LEVELS_TO_SCAN = 256

Level = str | bool | int | float | None
_LEVEL_READERS = {
    "string": str,
    "boolean": lambda text: text == "true",
    "double": float,
    "float": float,
}


class Feature(NamedTuple):
    """One element of the feature vector: a scaled numeric value, or the indicator of a categorical level."""

    slot: int
    column: str
    is_indicator: bool
    level: Level = None

    @property
    def level_text(self) -> str | None:
        """The level as a string: booleans in lower case, whole numbers without a decimal point."""
        if isinstance(self.level, bool):
            return str(self.level).lower()
        if isinstance(self.level, float) and self.level.is_integer():
            return str(int(self.level))
        return None if self.level is None else str(self.level)

    @property
    def name(self) -> str:
        """The feature name, such as ``cpi``, ``store_6`` or ``store_missing``."""
        if not self.is_indicator:
            return self.column
        return f"{self.column}_{'missing' if self.level is None else self.level_text}"


@dataclass(frozen=True)
class ColumnEncoding:
    """The fitted encoding of one input column: its ``levels`` if it is categorical, else its mean and scale."""

    name: str
    sql_type: str
    levels: Sequence[Level] | None = None
    mean: float = 0.0
    scale: float = 1.0

    @property
    def width(self) -> int:
        """Number of slots that the column occupies in the feature vector."""
        return 1 if self.levels is None else len(self.levels[1:])


@dataclass(frozen=True)
class Encoder:
    """A fitted encoding of input columns, in the order of the feature vector."""

    columns: Sequence[ColumnEncoding]
    label: ColumnEncoding
    training_rows: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        input_cols: Sequence[str],
        categorical_cols: Sequence[str],
        label_col: str,
        max_levels: int = 100_000,
    ) -> "Encoder":
        """Fit levels and scales on training rows, whose numeric inputs and label must be non-null.

        Levels are stored in the model, so more than ``max_levels`` in total raises a ``ValueError``.
        """
        names = [*input_cols, label_col]
        dtypes = dict(train_df.dtypes)
        struct_exprs = [
            (
                f"struct({index} AS input, string({quoted(name)}) AS level, 0D AS x)"
                if name in categorical_cols
                else f"struct({index} AS input, string(NULL) AS level, double({quoted(name)}) AS x)"
            )
            for index, name in enumerate(names)
        ]
        summary = (
            train_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
            .groupBy("input", "level")
            .agg(
                F.expr("count(*) AS n"),
                F.expr("if(min(x) = max(x), min(x), avg(x)) AS mean"),
                F.expr("if(min(x) = max(x), 1D, stddev_pop(x)) AS scale"),
            )
            .limit(max_levels + 1)
            .collect()
        )
        if len(summary) > max_levels:
            raise ValueError(
                f"{list(categorical_cols)} have over {max_levels} levels; one of them is probably an id."
            )
        encodings = []
        for index, name in enumerate(names):
            rows = [row for row in summary if row.input == index]
            if name in categorical_cols:
                encodings.append(
                    ColumnEncoding(
                        name,
                        dtypes[name],
                        _parse_sorted_levels([row.level for row in rows], dtypes[name]),
                    )
                )
            else:
                encodings.append(
                    ColumnEncoding(
                        name,
                        dtypes[name],
                        None,
                        *((rows[0].mean, rows[0].scale) if rows else ()),
                    )
                )
        return cls(
            encodings[:-1],
            encodings[-1],
            sum(row.n for row in summary if row.input == len(input_cols)),
        )

    @property
    def width(self) -> int:
        """Length of the feature vector."""
        return sum(encoding.width for encoding in self.columns)

    @property
    def features(self) -> list[Feature]:
        """Metadata for each slot of the feature vector."""
        features = []
        for encoding, offset in self._placed():
            if encoding.levels is None:
                features.append(Feature(offset, encoding.name, False))
            else:
                features += [
                    Feature(slot, encoding.name, True, level)
                    for slot, level in enumerate(encoding.levels[1:], offset)
                ]
        return features

    @property
    def scaled_columns(self) -> dict[str, int]:
        """The ``*_scaled`` columns that ``transform`` adds, with their indices in the vector."""
        return {
            f"{encoding.name}_scaled": offset
            for encoding, offset in self._placed()
            if encoding.levels is None
        }

    @property
    def slot_columns(self) -> list[str]:
        """The ``*_slot`` columns that ``transform`` adds."""
        return [
            f"{encoding.name}_slot"
            for encoding in self.columns
            if encoding.levels is not None
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature vector in sparse form, as one column per input.

        A numeric input produces ``<name>_scaled``. A categorical input produces ``<name>_slot``, the index of its
        indicator, which is null for the dropped first level and for a level unseen in training;
        ``unseen_fields`` counts the latter.
        """
        categoricals = [
            encoding for encoding in self.columns if encoding.levels is not None
        ]
        known_levels = {
            encoding.name: [level for level in encoding.levels if level is not None]
            for encoding in categoricals
        }
        levels_schema = f"struct<{', '.join(f'{quoted(encoding.name)}: array<{encoding.sql_type}>' for encoding in categoricals)}>"
        with_levels = df.withColumn(
            "_levels", nested_literal(known_levels, levels_schema)
        )
        indexed_df = with_levels.selectExpr("*", *map(_level_index_sql, categoricals))
        feature_exprs = []
        for encoding, offset in self._placed():
            if encoding.levels is None:
                scaled_expr = f"({quoted(encoding.name)} - {encoding.mean!r}D) / {encoding.scale!r}D"
                feature_exprs.append(
                    f"{scaled_expr} AS {quoted(encoding.name + '_scaled')}"
                )
            else:
                rank_col = quoted(f"_{encoding.name}_rank")
                feature_exprs.append(
                    f"if({rank_col} > 1, int({rank_col}) + {offset - 2}, NULL) AS {quoted(encoding.name + '_slot')}"
                )
        unseen_expr = " + ".join(
            [
                "0",
                *[
                    f"int({quoted(f'_{encoding.name}_rank')} = 0)"
                    for encoding in categoricals
                ],
            ]
        )
        return indexed_df.selectExpr(
            *map(quoted, df.columns), *feature_exprs, f"{unseen_expr} AS unseen_fields"
        )

    def vector(self) -> Column:
        """Return a transformed row's sparse feature vector as a struct of ``size``, ``indices`` and ``values``."""
        indices, values = [], []
        for encoding, offset in self._placed():
            slot_col = quoted(f"{encoding.name}_slot")
            indices.append(str(offset) if encoding.levels is None else slot_col)
            values.append(
                quoted(f"{encoding.name}_scaled")
                if encoding.levels is None
                else f"if({slot_col} IS NULL, NULL, 1D)"
            )
        arrays = [
            f"array_compact(array({', '.join(entries)}))"
            for entries in (indices, values)
        ]
        return F.expr(
            f"named_struct('size', {self.width}, 'indices', {arrays[0]}, 'values', {arrays[1]})"
        )

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return the feature name, input column and level for each slot of the feature vector."""
        rows = [
            (feature.slot, feature.name, feature.column, feature.level_text)
            for feature in self.features
        ]
        return create_literal_table(
            spark, rows, "slot int, feature string, field string, level string"
        )

    def _placed(self) -> list[tuple[ColumnEncoding, int]]:
        return list(
            zip(
                self.columns,
                accumulate((encoding.width for encoding in self.columns), initial=0),
            )
        )


def to_mllib_vector(sparse_col: str) -> Column:
    """Convert a column produced by ``Encoder.vector`` to the vector type that MLlib's estimators expect."""
    entries = F.map_from_arrays(f"{sparse_col}.indices", f"{sparse_col}.values")
    indices = F.sequence(F.lit(0), F.col(f"{sparse_col}.size") - 1)
    return array_to_vector(
        F.transform(indices, lambda index: F.coalesce(entries[index], F.lit(0.0)))
    )


def _parse_sorted_levels(
    raw_levels: Sequence[str | None], sql_type: str
) -> list[Level]:
    parse = _LEVEL_READERS.get(sql_type, int)
    return sorted({parse(text) for text in raw_levels if text is not None}) + [None] * (
        None in raw_levels
    )


def _level_index_sql(code: ColumnEncoding) -> str:
    """Build SQL for a value's 1-based index among the levels, or 0 if it is unseen."""
    name = quoted(code.name)
    null_index = len(code.levels) if None in code.levels else 0
    levels = f"_levels.{name}"
    index_expr = f"array_position(_levels.{name}, {name})"
    if len(code.levels) > _LEVELS_TO_SCAN:
        strides = ", ".join(
            str(2**bit) for bit in reversed(range(len(code.levels).bit_length()))
        )
        merge_expr = f"(_n, _step) -> if(get({levels}, _n + _step - 1) <= {name}, _n + _step, _n)"
        finish_expr = f"_n -> CASE WHEN get({levels}, _n - 1) = {name} THEN _n WHEN {name} IS NOT NULL THEN 0 END"
        index_expr = f"aggregate(array({strides}), 0, {merge_expr}, {finish_expr})"
    return f"ifnull({index_expr}, {null_index}) AS {quoted(f'_{code.name}_rank')}"
