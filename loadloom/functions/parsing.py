"""Strict parsing of dates, time spans and numbers. Malformed input returns null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_FIELDS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
_SPAN_START = r"\A.{10} ([01][0-9]|2[0-3]):[0-5][0-9](\z| - )"
_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_date(text: Column, date_format: str) -> Column:
    """Parse a valid date that exactly matches a format built from yyyy, MM and dd.

    Casting the rearranged digits is much cheaper than Spark's pattern parser, which throws and
    catches an exception for every malformed value.
    """
    if any(date_format.count(field) != 1 for field in _DATE_FIELDS):
        raise ValueError(
            f"A date format needs yyyy, MM and dd once each, not {date_format!r}"
        )
    pattern = re.escape(date_format)
    for field, field_pattern in _DATE_FIELDS.items():
        pattern = pattern.replace(field, field_pattern)
    fields = [
        F.substring(text, date_format.index(field) + 1, len(field))
        for field in _DATE_FIELDS
    ]
    return F.when(
        text.rlike(rf"\A{pattern}\z"), F.concat_ws("-", *fields).try_cast("date")
    )


def parse_span_start(span: Column) -> Column:
    """Parse the UTC start timestamp of a span such as ``05.04.2023 06:00 - 05.04.2023 07:00``."""
    epoch_days = F.unix_date(parse_date(F.substring(span, 1, 10), "dd.MM.yyyy")).cast(
        "long"
    )
    hour = F.substring(span, 12, 2).try_cast("int")
    minute = F.substring(span, 15, 2).try_cast("int")
    epoch_seconds = epoch_days * 86400 + hour * 3600 + minute * 60
    return F.when(span.rlike(_SPAN_START), F.timestamp_seconds(epoch_seconds))


def parse_plain_number(text: Column) -> Column:
    """Parse an integer or decimal string as a double. Reject exponents, plus signs and spaces."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))
