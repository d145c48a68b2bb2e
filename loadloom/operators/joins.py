"""Join operators that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.arrays import array_literal
from loadloom.functions.names import column, quoted
from loadloom.functions.time import HOUR, shift_timestamp
from loadloom.operators.columns import rename_columns
from loadloom.operators.rows import SeriesSpec
from loadloom.storage import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 << 20
SALT_VALUES = 256


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    key_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = reduce(
        and_,
        [F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()],
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def materialize_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Materialize ``df`` if it is small enough to broadcast; otherwise return None."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows or table.nbytes > MAX_BROADCAST_BYTES:
        return None
    return df.sparkSession.createDataFrame(table, df.schema)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, such as per-group statistics.

    The lookup is evaluated eagerly. If it is small, it is broadcast and ``df`` is not shuffled.
    Otherwise only the entries for hot keys are broadcast. The remaining keys, each of which
    accounts for a small fraction of the rows, use a shuffle join.
    """
    if not keys:
        return _join_single_row(df, lookup_df)
    small_lookup_df = materialize_if_small(lookup_df, max_broadcast_rows)
    if small_lookup_df is not None:
        return join_null_safe(df, F.broadcast(small_lookup_df), keys, how)

    lookup_df = materialize(lookup_df, "lookup")
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    n_hot_keys = max(1, max_broadcast_rows // 100)
    hot_keys_df = key_counts_df.orderBy(F.desc("_size")).limit(n_hot_keys).select(*keys)
    hot_keys_df = F.broadcast(materialize(hot_keys_df, "hot-keys"))
    hot_lookup_df = F.broadcast(
        join_null_safe(lookup_df, hot_keys_df, keys, "left_semi")
    )
    hot_df = join_null_safe(
        join_null_safe(df, hot_keys_df, keys, "left_semi"), hot_lookup_df, keys, how
    )
    remaining_df = join_null_safe(
        join_null_safe(df, hot_keys_df, keys, "left_anti"), lookup_df, keys, how
    )
    return hot_df.unionByName(remaining_df)


def _join_single_row(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    record = lookup_df.select(F.struct("*")).scalar()
    return df.withColumn("_record", record).select("*", "_record.*").drop("_record")


def with_group_sums(
    df: DataFrame,
    keys: Sequence[str],
    terms: Mapping[str, Column],
    salt_by: Sequence[str],
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds per-group sums. Apply it to the same rows as ``df``.

    To support any number and size of groups, each group is salted by the ``salt_by`` columns. The
    window then runs over one subtotal per salt value, and the join back uses the salted keys.
    """
    salt = F.pmod(F.xxhash64(*salt_by), SALT_VALUES).alias("_salt")
    subtotals_df = df.groupBy(*keys, salt).agg(
        *[F.sum(terms[name]).alias(name) for name in terms]
    )
    group_window = Window.partitionBy(*keys)
    totals_df = subtotals_df.withColumns(
        {name: F.sum(name).over(group_window) for name in terms}
    )

    def add_sums(target_df: DataFrame) -> DataFrame:
        return join_null_safe(
            target_df.select("*", salt), totals_df, [*keys, "_salt"]
        ).drop("_salt")

    return add_sums


def join_tables(
    dfs: Sequence[DataFrame], keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join DataFrames that each have one row per key, matching on ``keys`` and not row order."""
    return reduce(lambda left, right: left.join(right, list(keys), how), dfs)


def pivot_wide(
    panel_df: DataFrame,
    entity_col: str,
    entities: Sequence[str],
    time_col: str,
    prefix: str = "",
    complete_only: bool = False,
) -> DataFrame:
    """Pivot to one row per timestamp, with columns named ``{prefix}{variable}_{entity}``.

    Rows with the same entity and timestamp must be exact duplicates. With ``complete_only``, a
    timestamp is kept only if every entity has a row for it, even if that row's values are null.
    """
    value_cols = [
        name for name in panel_df.columns if name not in (entity_col, time_col)
    ]
    entities_by_index = dict(enumerate(entities, start=1))
    entity_index = F.array_position(
        array_literal(entities, "string"), column(entity_col)
    )
    indexed_df = panel_df.where(column(entity_col).isin(*entities)).withColumn(
        "_slot", entity_index
    )
    agg_exprs = [
        f"max({quoted(name)}) FILTER (WHERE _slot = {index}) AS {quoted(f'{prefix}{name}_{entity}')}"
        for index, entity in entities_by_index.items()
        for name in value_cols
    ]
    is_complete = (
        " AND ".join(f"any(_slot = {index})" for index in entities_by_index)
        + " AS _is_complete"
    )
    wide_df = indexed_df.groupBy(time_col).agg(*map(F.expr, [*agg_exprs, is_complete]))
    return (wide_df.where("_is_complete") if complete_only else wide_df).drop(
        "_is_complete"
    )


def future_column_name(name: str, hours: int) -> str:
    """Return the column name for a covariate ``hours`` after the forecast origin."""
    return f"{name}_future_{hours}h"


def future_column_names(
    names: Sequence[str], horizons: Sequence[int]
) -> tuple[str, ...]:
    """Return the names of the columns added by ``join_future``, in order."""
    return tuple(
        future_column_name(name, hours) for hours in horizons for name in names
    )


def join_future(
    origins_df: DataFrame,
    covariates_df: DataFrame,
    series: SeriesSpec,
    horizons: Sequence[int],
) -> DataFrame:
    """Add each covariate's value at each horizon (in hours), or null if no row matches exactly.

    Use only covariates that are known in advance; any others cause data leakage. Covariates are
    packed into one struct for the joins, so Spark copies them together instead of column by column.
    """
    covariate_cols = [
        name for name in covariates_df.columns if name not in series.columns
    ]
    packed_df = covariates_df.select(
        *series.columns, F.struct(*map(quoted, covariate_cols)).alias("_ahead")
    )
    for hours in horizons:
        future_df = rename_columns(
            packed_df,
            lambda name, hours=hours: future_column_name(name, hours),
            spare=series.columns,
        )
        origins_df = _join_at_offset(origins_df, future_df, series, hours * HOUR)
    struct_cols = future_column_names(["_ahead"], horizons)
    select_exprs = [
        f"{quoted(struct_col)}.{quoted(name)} AS {quoted(future_column_name(name, hours))}"
        for hours, struct_col in zip(horizons, struct_cols)
        for name in covariate_cols
    ]
    return origins_df.selectExpr("*", *select_exprs).drop(*struct_cols)


def _join_at_offset(
    origins_df: DataFrame, future_df: DataFrame, series: SeriesSpec, offset: timedelta
) -> DataFrame:
    # Shift the origins so the right side is the same for every horizon and Spark can reuse it.
    shifted_df = origins_df.withColumn(
        "_later", shift_timestamp(F.col(series.time), offset)
    )
    future_df = future_df.withColumnRenamed(series.time, "_later")
    return shifted_df.join(future_df, [*series.keys, "_later"], "left").drop("_later")
