"""Pair each document with the next one in descending id order, without a global window."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.llm.documents import document_key, text_or_empty
from loadloom.llm.shuffles import materialize_and_free_shuffles
from loadloom.operators.ordering import SLICE_COL, RangeSlices

DOCUMENTS_PER_SLICE = 50_000


def with_next_document(
    docs: DataFrame, derived_cols: Mapping[str, Column]
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``derived_cols``, with next-row values as ``next_{name}``.

    Rows are ordered by descending ``document_key`` and the last wraps around to the first, so a
    single row is paired with itself. Null texts are treated as empty. Texts are shuffled once into
    range slices, and each slice also gets a lookahead row: a copy of the row after its last.
    """
    keyed = docs.select(
        "doc_id", text_or_empty().alias("text"), document_key().alias("key")
    )
    keys = materialize_and_free_shuffles(keyed.select("key"), "document-keys")
    slices = RangeSlices.of(keys, [], ["key"], DOCUMENTS_PER_SLICE)

    # One row per slice, so the unpartitioned window sees at most MAX_SLICES rows.
    max_keys = slices.assign(keys).groupBy(SLICE_COL).agg(F.max("key").alias("key"))
    slice_window = Window.orderBy(SLICE_COL)
    target_slice = F.coalesce(
        F.lead(SLICE_COL).over(slice_window), F.first(SLICE_COL).over(slice_window)
    )
    lookahead_keys = F.broadcast(max_keys.select("key", target_slice.alias(SLICE_COL)))
    lookahead_rows = keyed.join(lookahead_keys, "key").dropDuplicates([SLICE_COL])

    slice_rows = slices.assign(keyed).withColumn("is_guest", F.lit(False))
    combined = slice_rows.unionByName(
        lookahead_rows.withColumn("is_guest", F.lit(True))
    )
    partitioned = combined.repartitionById(len(slices.cuts) + 1, SLICE_COL).withColumns(
        dict(derived_cols)
    )
    lead_window = Window.partitionBy(SLICE_COL).orderBy("is_guest", F.desc("key"))
    next_cols = {
        f"next_{name}": F.lead(name).over(lead_window)
        for name in ("text", *derived_cols)
    }
    return (
        partitioned.withColumns(next_cols)
        .where("NOT is_guest")
        .drop("key", "is_guest", SLICE_COL)
    )
