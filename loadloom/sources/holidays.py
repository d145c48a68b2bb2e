"""Generate the French public holiday calendar and flag dates using any holiday table."""

from __future__ import annotations

from datetime import date, timedelta

from dateutil.easter import easter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.sources.tables import SCHEMAS

# French public holidays: (month, day) for the fixed ones, days after Easter Sunday for the others.
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1),
    "Labour Day": (5, 1),
    "Victory Day": (5, 8),
    "National Day": (7, 14),
    "Assumption Day": (8, 15),
    "All Saints' Day": (11, 1),
    "Armistice Day": (11, 11),
    "Christmas Day": (12, 25),
}
EASTER_HOLIDAYS = {"Easter Monday": 1, "Ascension Day": 39, "Whit Monday": 50}


def french_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Build a ``public_holidays`` table using the current rules. Two holidays can share a date."""
    holidays = []
    for year in range(first_year, last_year + 1):
        holidays += [
            (date(year, *month_day), name) for name, month_day in FIXED_HOLIDAYS.items()
        ]
        holidays += [
            (easter(year) + timedelta(days), name)
            for name, days in EASTER_HOLIDAYS.items()
        ]
    return spark.createDataFrame(holidays, SCHEMAS["public_holidays"])


def with_holiday_flag(
    df: DataFrame, date_expr: Column, holidays_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``date_expr`` is a holiday.

    There are at most 366 distinct dates per year, so they are broadcast for any size of ``df``.
    """
    dates_df = holidays_df.select(F.col("holiday_date").alias("_holiday")).distinct()
    joined_df = df.join(F.broadcast(dates_df), date_expr == F.col("_holiday"), "left")
    return joined_df.withColumn(flag_col, F.col("_holiday").isNotNull()).drop(
        "_holiday"
    )
