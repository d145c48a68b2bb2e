"""Feature vectors as plain ``array<double>`` columns, with null for missing values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions.names import quoted


def array_literal(
    values: Sequence | np.ndarray, element_type: str = "double"
) -> Column:
    """Build an array literal with NaN as null. Unlike ``lit``, it is one expression at any size."""
    items = values.tolist() if isinstance(values, np.ndarray) else values
    elements = [
        None if isinstance(value, float) and np.isnan(value) else value
        for value in items
    ]
    return F.from_json(F.lit(json.dumps(elements)), f"array<{element_type}>")


def assemble_vector(column_names: Iterable[str]) -> Column:
    """Assemble numeric or boolean columns into a feature vector."""
    elements = ", ".join(f"double({quoted(name)})" for name in column_names)
    return F.expr(f"CAST(array({elements}) AS array<double>)")


def apply_mask(vector: Column, mask: Sequence[bool] | np.ndarray) -> Column:
    """Select the vector elements where ``mask`` is true."""
    if np.all(mask):
        return vector
    mask_col = array_literal(mask, "boolean")
    return F.filter(vector, lambda _, idx: mask_col[idx])
