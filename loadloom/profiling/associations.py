"""Pairwise correlations between numeric columns and associations between string columns."""

from __future__ import annotations

from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.missing import missing_to_null
from loadloom.operators.columns import NUMBERS, TEXTS, Selector
from loadloom.operators.joins import with_group_sums
from loadloom.operators.rows import spread


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute Pearson's r for each pair of numeric columns over pairwise-complete rows."""
    pairs, values = _build_column_pairs(df, NUMBERS, "double")
    both_vary = (F.min("left") < F.max("left")) & (F.min("right") < F.max("right"))
    r = F.try_divide(
        F.covar_pop("left", "right"), F.stddev_pop("left") * F.stddev_pop("right")
    )
    clipped_r = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    pair_stats = values.groupBy("pair").agg(
        F.count("*").alias("n_rows"), F.when(both_vary, clipped_r).alias("pearson_r")
    )
    return pairs.join(pair_stats, "pair", "left").fillna({"n_rows": 0}).drop("pair")


def compute_associations(df: DataFrame) -> DataFrame:
    """Compute Cramer's V for each pair of string columns over pairwise-complete rows.

    Pearson's chi-squared is computed as ``n * (sum(count**2 / (left_total * right_total)) - 1)``.
    Empty cells contribute nothing, so only nonzero contingency table cells are materialized.
    """
    pairs, values = _build_column_pairs(df, TEXTS, "string")
    count = F.col("count")
    contingency = cell_counts = values.groupBy("pair", "left", "right").count()
    for side, other_side in (("left", "right"), ("right", "left")):
        marginals = {f"{side}_total": count, f"{side}_cells": F.lit(1)}
        contingency = contingency.transform(
            with_group_sums(
                cell_counts, ["pair", side], marginals, salt_by=[other_side]
            )
        )
    marginal_product = F.col("left_total").cast("double") * F.col("right_total")
    pair_stats = contingency.groupBy("pair").agg(
        F.sum(count).alias("n_rows"),
        F.round(F.sum(1 / F.col("left_cells"))).cast("long").alias("n_left"),
        F.round(F.sum(1 / F.col("right_cells"))).cast("long").alias("n_right"),
        (F.sum(count / marginal_product * count) - 1).alias("chi2_per_row"),
    )
    min_dof = F.least("n_left", "n_right") - 1
    v_squared = F.least(
        F.greatest(F.col("chi2_per_row") / min_dof, F.lit(0.0)), F.lit(1.0)
    )
    pair_stats = pair_stats.withColumn(
        "cramers_v", F.when(min_dof > 0, F.sqrt(v_squared))
    )
    count_cols = ["n_rows", "n_left", "n_right"]
    return (
        pairs.join(pair_stats, "pair", "left")
        .fillna(0, count_cols)
        .drop("pair", "chi2_per_row")
    )


def _build_column_pairs(
    df: DataFrame, selector: Selector, value_type: str
) -> tuple[DataFrame, DataFrame]:
    """Return indexed column pairs and their ``left``/``right`` values where neither is missing."""
    col_names = sorted(selector.names(df))
    index_pairs = list(combinations(range(len(col_names)), 2))
    pair_data = {
        "pair": list(range(len(index_pairs))),
        "left_column": [col_names[left] for left, _ in index_pairs],
        "right_column": [col_names[right] for _, right in index_pairs],
    }
    schema = "pair int, left_column string, right_column string"
    pairs = df.sparkSession.createDataFrame(pa.table(pair_data), schema)

    value_array = F.array(
        *[missing_to_null(df.schema[name]).cast(value_type) for name in col_names]
    )
    pair_structs = ", ".join(f"struct({left}, {right})" for left, right in index_pairs)
    pair_structs = F.expr(
        f"CAST(array({pair_structs}) AS array<struct<left: int, right: int>>)"
    )
    cells = spread(df).select(value_array.cast(f"array<{value_type}>").alias("cells"))
    values = cells.select(
        "cells", F.posexplode(pair_structs).alias("pair", "sides")
    ).select(
        "pair",
        *[
            F.col("cells")[F.col("sides")[side]].alias(side)
            for side in ("left", "right")
        ],
    )
    return pairs, values.dropna()
