"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.functions.time import HOUR, utc
from loadloom.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after 2024-01-01 00:00 UTC."""
    return utc(2024, 1, 1) + offset * HOUR


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(
    folder: Path, name: str, rows: list[tuple], schema: str | None = None
) -> None:
    pq.write_table(make_arrow_table(schema or name, rows), folder / f"{name}.parquet")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_matrix(
    df: DataFrame, order_col: str, vector_col: str = "features"
) -> np.ndarray:
    table = df.select(order_col, vector_col).toArrow().sort_by(order_col)
    return np.array(table[vector_col].to_pylist(), dtype=float)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floating-point values are compared within ``tolerance``.
    """
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name
