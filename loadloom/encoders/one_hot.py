"""One-hot encoding for string columns of any cardinality."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.names import column
from loadloom.operators.columns import cells
from loadloom.operators.joins import MAX_BROADCAST_BYTES, join_lookup, join_null_safe
from loadloom.operators.ordering import with_position
from loadloom.stages import FittedStage, Stage
from loadloom.storage import materialize

_BYTES_PER_ENTRY = 64


@dataclass(eq=False)
class OneHotEncoderModel(FittedStage):
    """Replaces each categorical value with its index in the one-hot vector.

    The vector has ``widths[column]`` elements. Categories not seen in training get a null index,
    which represents the all-zero vector.
    """

    categories: DataFrame
    widths: dict[str, int]
    n_bytes: int

    def _transform(self, df: DataFrame) -> DataFrame:
        join_keys = ["_column", "_category"]
        lookup = self.categories.toDF(*join_keys, "_position")
        for name in self.widths:
            keyed = df.withColumns({"_column": F.lit(name), "_category": column(name)})
            column_lookup = lookup.where(F.col("_column") == name)
            if self.n_bytes <= MAX_BROADCAST_BYTES:
                joined = join_null_safe(
                    keyed, F.broadcast(column_lookup), join_keys, "left"
                )
            else:
                joined = join_lookup(keyed, column_lookup, join_keys, "left")
            df = joined.withColumn(name, F.col("_position")).drop(*lookup.columns)
        return df


@dataclass(eq=False)
class OneHotEncoder(Stage):
    """Learns each column's categories: its distinct values in code point order, nulls last.

    Categories stay in a DataFrame and indexing is distributed, so they need not fit on one machine.
    """

    columns: tuple[str, ...]

    def _fit(self, df: DataFrame) -> OneHotEncoderModel:
        values = cells(df, [], {name: column(name) for name in self.columns}, "string")
        distinct = materialize(values.distinct(), "distinct-values")
        flagged = distinct.withColumn("_is_null", F.isnull("value"))
        indexed = with_position(
            flagged, ["column_name"], ["_is_null", "value"], "hot_idx"
        )
        categories = indexed.select(
            "column_name", "value", F.col("hot_idx").cast("int")
        )
        entry_bytes = F.zeroifnull(F.octet_length("value")) + _BYTES_PER_ENTRY
        sizes = (
            distinct.groupBy("column_name")
            .agg(F.count("*"), F.sum(entry_bytes))
            .collect()
        )
        widths = dict.fromkeys(self.columns, 0) | {
            name: width for name, width, _ in sizes
        }
        n_bytes = sum(size for _, _, size in sizes)
        return OneHotEncoderModel(
            materialize(categories, "categories"), widths, n_bytes
        )
