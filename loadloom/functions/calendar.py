"""Calendar features derived from a local timestamp or date."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period of each cyclical date part.
CYCLE_LENGTHS = {"month": 12, "day": 30, "hour": 24, "weekday": 7}


def date_parts(local_time: Column, prefix: str = "") -> dict[str, Column]:
    """Return year, month, day, hour, weekday (Monday = 1) and day of year, keyed by column name."""
    return {
        f"{prefix}year": F.year(local_time),
        f"{prefix}month": F.month(local_time),
        f"{prefix}day": F.dayofmonth(local_time),
        f"{prefix}hour": F.hour(local_time),
        f"{prefix}weekday": F.weekday(local_time) + 1,
        f"{prefix}day_of_year": F.dayofyear(local_time),
    }


def encode_cyclical_parts(local_time: Column, decimals: int = 9) -> dict[str, Column]:
    """Encode cyclical date parts as sine and cosine, so December is adjacent to January."""
    parts = date_parts(local_time)
    scale = 10.0**decimals
    encoded = {}
    for part, period in CYCLE_LENGTHS.items():
        angle = 2 * math.pi * parts[part] / period
        for name, trig_fn in (("sin", F.sin), ("cos", F.cos)):
            # Adding 0.0 normalizes -0.0 to 0.0.
            encoded[f"{part}_{name}"] = F.rint(trig_fn(angle) * scale) / scale + 0.0
    return encoded
