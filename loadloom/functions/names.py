"""Helpers for safely using arbitrary strings as column or directory names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return F.col(quoted(name))


def folder_name(text: Column) -> Column:
    """Build a short ASCII directory name: a slug of ``text`` plus a hash to avoid collisions."""
    slug = F.left(F.regexp_replace(text, "[^A-Za-z0-9]+", "-"), F.lit(40))
    return F.concat_ws("-", slug, F.md5(text))


def url_decode_path(path: Column) -> Column:
    """Decode a percent-encoded file name or path, returning null if an escape is malformed."""
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
