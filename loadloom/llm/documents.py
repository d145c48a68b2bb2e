"""Shared helpers for corpus operators: word splitting, document keys, and passthrough columns.

A document table has an integer ``doc_id`` and a ``text`` column. Both are nullable and may contain
duplicates. A column added by an operator replaces any input column of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

PASSTHROUGH_COL = "carried"

Columns = Sequence[str | Column]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def split_words(text: Column) -> Column:
    """Split text into an ordered array of words, without normalization."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a non-null key that sorts documents by id (nulls last), then by text hash.

    Rows with the same id and text get the same key.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def extract_doc_id(key: Column) -> Column:
    """Extract the ``doc_id`` from a ``document_key``."""
    return F.when(~key["lacks_id"], key["id"])


def pack_passthrough(columns: Columns = ("*",)) -> Column:
    """Pack the caller's columns into a struct to avoid name collisions with internal columns."""
    return F.struct(*columns).alias(PASSTHROUGH_COL)


def unpack_passthrough(df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the unpacked passthrough columns, followed by ``added_cols``."""
    names = df.schema[PASSTHROUGH_COL].dataType.names
    passthrough_cols = [
        F.col(PASSTHROUGH_COL)[name].alias(name)
        for name in names
        if name.lower() not in added_cols
    ]
    return df.select(*passthrough_cols, *added_cols)
