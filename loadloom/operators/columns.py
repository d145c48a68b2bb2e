"""Schema-based column selection, renaming and reshaping."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from loadloom.functions.names import column


@dataclass(frozen=True)
class Selector:
    """A predicate that selects columns. Combine selectors with ``&``, ``|``, ``-`` and ``~``."""

    accepts: Callable[[StructField], bool]

    def names(self, df: DataFrame) -> list[str]:
        """Return the matching column names in schema order. The list may be empty."""
        return [field.name for field in df.schema if self.accepts(field)]

    def __and__(self, other: Selector) -> Selector:
        return Selector(lambda field: self.accepts(field) and other.accepts(field))

    def __or__(self, other: Selector) -> Selector:
        return Selector(lambda field: self.accepts(field) or other.accepts(field))

    def __invert__(self) -> Selector:
        return Selector(lambda field: not self.accepts(field))

    def __sub__(self, other: Selector) -> Selector:
        return self & ~other


def by_name(*names: str) -> Selector:
    """Match columns by exact name."""
    return Selector(lambda field: field.name in names)


def glob(pattern: str) -> Selector:
    """Match column names against a case-sensitive glob pattern."""
    return Selector(lambda field: fnmatchcase(field.name, pattern))


def by_type(*types: type[DataType]) -> Selector:
    """Match columns of any of the given data types."""
    return Selector(lambda field: isinstance(field.dataType, types))


NUMBERS = by_type(NumericType)
TEXTS = by_type(StringType)


def select_columns(df: DataFrame, selector: Selector) -> DataFrame:
    """Select the columns that match ``selector``."""
    return df.select(*map(column, selector.names(df)))


def drop_columns(df: DataFrame, selector: Selector) -> DataFrame:
    """Drop the columns that match ``selector``."""
    return select_columns(df, ~selector)


def rename_columns(
    df: DataFrame, rename_fn: Callable[[str], str], spare: Iterable[str] = ()
) -> DataFrame:
    """Rename every column with ``rename_fn``, except those listed in ``spare``."""
    excluded = set(spare)
    return df.toDF(
        *[name if name in excluded else rename_fn(name) for name in df.columns]
    )


def stack(
    df: DataFrame,
    id_cols: Sequence[str | Column],
    label_col: str,
    variants: Mapping[str | int, Mapping[str, Column]],
) -> DataFrame:
    """Explode each row into one row per variant, with its label and named expressions."""
    structs = [
        F.struct(F.lit(label).alias(label_col), *alias_columns(expressions))
        for label, expressions in variants.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def cells(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    value_type: str,
    value_col: str = "value",
) -> DataFrame:
    """Unpivot ``values`` into ``(column_name, value)`` rows. Empty ``values`` yields no rows."""
    id_exprs = [column(name) for name in id_cols]
    if not values:
        null_value = F.lit(None).cast(value_type).alias(value_col)
        return df.select(*id_exprs, F.lit("").alias("column_name"), null_value).where(
            F.lit(False)
        )
    value_exprs = [value.cast(value_type).alias(name) for name, value in values.items()]
    return df.select(*id_exprs, *value_exprs).unpivot(
        id_exprs, None, "column_name", value_col
    )


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]
