"""Shuffle helpers: materialization, size-checked broadcasts and salting for skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.storage import materialize

MIN_SALT_VALUES = 256
MAX_BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_free_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` is within the limit, otherwise return ``df`` unchanged."""
    return F.broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df


def with_group_minimum(
    df: DataFrame, key: str, value: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value`` per ``key`` as ``output_col``. Keys must not be null.

    Groups are salted by ``value``, so the final per-key step sees only one partial minimum per salt.
    """
    salted = df.withColumn("_salt", _compute_salt(df, value))
    minima = salted.groupBy(key, "_salt").agg(F.min(value).alias(output_col))
    minima = minima.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted.join(minima, [key, "_salt"]).drop("_salt")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join to a lookup table with one row per ``key``, salting to spread hot keys across tasks.

    Lookup rows are replicated only for salts present in ``df``, so rare keys cost nothing extra.
    """
    salted = df.withColumn("_salt", _compute_salt(df, salt_by))
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(replicated_lookup, [key, "_salt"]).drop("_salt")


def _compute_salt(df: DataFrame, column: str) -> Column:
    """Hash ``column`` into enough salts for one key to span all partitions at any cluster size."""
    return F.pmod(
        F.xxhash64(column), F.lit(max(MIN_SALT_VALUES, shuffle_partitions(df)))
    )
