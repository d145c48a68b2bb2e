"""DuckDB SQL for the final output tables of the streaming jobs."""

from loadloom.features.load import LOAD_LAGS
from loadloom.plans.assessment_sql import MATCHED_PAIRS
from loadloom.plans.ingest_sql import CURRENT_READINGS, DECODED_RESPONSES, VARIABLES

STREAM_LOAD_UPSERT = f"WITH {CURRENT_READINGS} SELECT * FROM readings"

STREAM_FEED_HEALTH = """
SELECT zone_id, timezone('UTC', time_utc)::DATE AS day_utc, count(*) AS n_readings,
       count(*) FILTER (load_mw IS NULL OR NOT isfinite(load_mw)) AS n_missing,
       count(*) FILTER (received_at > time_utc + to_hours(24)) AS n_late,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM load_readings)
GROUP BY ALL"""

_LAGS_BY_TIME = ", ".join(
    f"max(past.load_mw) FILTER (back = {hours}) AS {name}"
    for name, hours in LOAD_LAGS.items()
)
STREAM_LAG_FEATURES = f"""
WITH {CURRENT_READINGS},
hourly AS (SELECT * FROM readings WHERE epoch_us(time_utc) % 3600000000 = 0),
wanted AS (SELECT *, unnest(list_append(range(25), 168)) AS back FROM hourly)
SELECT wanted.zone_id, wanted.time_utc, wanted.load_mw, {_LAGS_BY_TIME},
       CASE WHEN count(past.load_mw) FILTER (back < 24) = 24
            THEN median(past.load_mw) FILTER (back < 24) END AS load_mw_rolling_median_24h
FROM wanted LEFT JOIN hourly AS past
  ON past.zone_id = wanted.zone_id AND epoch(past.time_utc) = epoch(wanted.time_utc) - back * 3600
GROUP BY wanted.zone_id, wanted.time_utc, wanted.load_mw"""

STREAM_WEATHER_DECODE = f"""
WITH {DECODED_RESPONSES} SELECT response_id, time_utc, city, {VARIABLES} FROM decoded"""

STREAM_FORECAST_ERRORS = f"""
WITH {MATCHED_PAIRS}
SELECT zone_id, timezone('UTC', time_utc)::DATE AS day_utc, count(*) AS n_pairs,
       avg(abs(y - p) / y) AS mape, avg(p - y) AS mean_residual
FROM pairs GROUP BY ALL"""
