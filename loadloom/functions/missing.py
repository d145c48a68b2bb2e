"""Normalize missing values to SQL null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from loadloom.functions.names import column

# Placeholders that source exports use for missing values.
NULL_PLACEHOLDERS = ("N/A", "-", "")


def is_finite(number: Column) -> Column:
    """Return whether a number is finite, or null for null. Spark orders NaN above infinity."""
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, preserving the data type."""
    return F.when(is_finite(number), number)


def text_or_null(text: Column) -> Column:
    """Return null if the trimmed text is a null placeholder, otherwise the original text."""
    return F.when(~F.trim(text).isin(*NULL_PLACEHOLDERS), text)


def missing_to_null(field: StructField) -> Column:
    """Return the field's column with type-specific missing values replaced by null."""
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return finite_or_null(column(field.name))
    if isinstance(field.dataType, StringType):
        return text_or_null(column(field.name))
    return column(field.name)
