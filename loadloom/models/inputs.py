"""Validation of the input tables passed to a saved model for scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def require_inputs(
    tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]
) -> None:
    """Raise ``ValueError`` if a required table or column is missing."""
    for name, columns in required.items():
        if name not in tables:
            raise ValueError(
                f"The input {name!r} is missing; expected {sorted(required)}"
            )
        if missing_cols := [
            column for column in columns if column not in tables[name].columns
        ]:
            raise ValueError(f"The input {name!r} lacks the columns {missing_cols}")
