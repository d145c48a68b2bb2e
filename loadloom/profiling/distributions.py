"""Per-column value distributions: histograms, most frequent values and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.operators.joins import join_lookup
from loadloom.operators.quantiles import group_quantiles
from loadloom.profiling.summary import number_cells, text_counts


def compute_histograms(df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram for each numeric column.

    Empty bins are included. A constant column gets a single bin.
    """
    values = number_cells(df).where(F.col("value").isNotNull())
    ranges = values.groupBy("column_name").agg(
        F.min("value").alias("_low"), (F.max("value") - F.min("value")).alias("_span")
    )
    low = F.col("_low")
    span = F.col("_span")
    bin_idx = F.col("bin_idx")
    raw_bin_idx = F.zeroifnull(
        F.floor(F.try_divide(n_bins * (F.col("value") - low), span))
    )
    counts = (
        join_lookup(values, ranges, ["column_name"])
        .groupBy(
            *ranges.columns,
            F.least(raw_bin_idx, F.lit(n_bins - 1)).cast("int").alias("bin_idx"),
        )
        .count()
    )
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("bin_idx", "count")))
    bin_indices = F.explode(
        F.sequence(F.lit(0), F.when(span > 0, n_bins - 1).otherwise(0))
    )
    histograms = counts.groupBy(*ranges.columns).agg(counts_by_bin.alias("_counts"))
    return histograms.withColumn("bin_idx", bin_indices).select(
        "column_name",
        "bin_idx",
        (low + bin_idx * span / n_bins).alias("bin_left"),
        (low + (bin_idx + 1) * span / n_bins).alias("bin_right"),
        F.zeroifnull(F.try_element_at("_counts", bin_idx)).alias("n_values"),
    )


def get_top_values(df: DataFrame, count: int = 10) -> DataFrame:
    """Return each string column's most frequent values and their share of non-missing values.

    Spark applies the top-N limit within each task before shuffling for the final ranking.
    """
    counts = text_counts(df)
    rank_window = Window.partitionBy("column_name").orderBy(F.desc("count"), "value")
    top_values = counts.withColumn("rank_no", F.row_number().over(rank_window))
    top_values = top_values.where(F.col("rank_no") <= count)
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    return top_values.join(totals, "column_name").select(
        "column_name",
        "rank_no",
        F.col("value").alias("text_value"),
        F.col("count").alias("n_values"),
        (F.col("count") / F.col("_total")).alias("share"),
    )


def find_outliers(
    df: DataFrame, id_cols: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return numeric values more than ``iqr_multiplier`` IQRs below Q1 or above Q3, per column."""
    values = number_cells(df, id_cols)
    quartiles = group_quantiles(
        values, ["column_name"], "value", {"q1": 0.25, "q3": 0.75}
    )
    q1, q3 = F.col("q1"), F.col("q3")
    fences = quartiles.select(
        "column_name",
        (q1 - iqr_multiplier * (q3 - q1)).alias("low_fence"),
        (q3 + iqr_multiplier * (q3 - q1)).alias("high_fence"),
    )
    is_outlier = ~F.col("value").between(F.col("low_fence"), F.col("high_fence"))
    outliers = join_lookup(values, fences, ["column_name"]).where(is_outlier)
    return outliers.withColumnRenamed("value", "number_value")
