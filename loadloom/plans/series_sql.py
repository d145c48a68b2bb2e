"""DuckDB SQL equivalents of the jobs on the live load feed."""

from loadloom.plans.ingest_sql import CURRENT_READINGS, ON_GRID

BY_ZONE = "PARTITION BY zone_id ORDER BY time_utc"

# Densify the grid-aligned ``known(zone_id, time_utc, load_mw)`` into the gap-free ``hours`` CTE.
DENSE_HOURS = """
extents AS (
    SELECT zone_id, epoch(min(time_utc))::BIGINT AS first_second,
           epoch(max(time_utc))::BIGINT AS last_second
    FROM known GROUP BY zone_id
),
every_hour AS (
    SELECT zone_id, first_second, last_second,
           to_timestamp(unnest(generate_series(first_second, last_second, 3600))) AS time_utc
    FROM extents
),
hours AS (
    SELECT every_hour.zone_id, every_hour.time_utc, known.zone_id IS NOT NULL AS has_reading,
           epoch(every_hour.time_utc)
               BETWEEN first_second + 168 * 3600 AND last_second - 24 * 3600 AS is_origin,
           load_mw AS raw_load_mw
    FROM every_hour LEFT JOIN known
      ON known.zone_id = every_hour.zone_id AND known.time_utc = every_hour.time_utc
)"""

# Build the ``filled`` CTE from ``hours``, with ``load_mw`` interpolated from ``raw_load_mw``.
INTERPOLATED = f"""
numbered AS (SELECT *, row_number() OVER ({BY_ZONE}) AS i FROM hours),
neighbours AS (
    SELECT *,
           max(if(raw_load_mw IS NULL, NULL, i)) OVER behind AS j,
           min(if(raw_load_mw IS NULL, NULL, i)) OVER ahead AS k,
           last_value(raw_load_mw IGNORE NULLS) OVER behind AS a,
           first_value(raw_load_mw IGNORE NULLS) OVER ahead AS b
    FROM numbered
    WINDOW behind AS ({BY_ZONE} ROWS UNBOUNDED PRECEDING),
           ahead AS ({BY_ZONE} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
    SELECT *, coalesce(raw_load_mw, a + (b - a) * (i - j) / (k - j)) AS load_mw,
           raw_load_mw IS NULL AND a IS NOT NULL AND b IS NOT NULL AS is_filled
    FROM neighbours
)"""

FEED_HOURS = f"{CURRENT_READINGS}, known AS (SELECT * FROM readings WHERE {ON_GRID}), {DENSE_HOURS}"
FILLED_FEED = f"{FEED_HOURS}, {INTERPOLATED}"

HOURLY_FEED_TABLE = f"""
WITH {CURRENT_READINGS} SELECT zone_id, time_utc, load_mw FROM readings WHERE {ON_GRID}"""

HOURLY_GAP_FILL = f"""
WITH {FILLED_FEED}
SELECT zone_id, time_utc, has_reading, raw_load_mw, load_mw, is_filled FROM filled"""

MISSING_LOAD_RUNS = f"""
WITH {FILLED_FEED}
SELECT zone_id, min(time_utc) AS first_hour, max(time_utc) AS last_hour, count(*) AS n_hours,
       count(*) FILTER (NOT has_reading) AS n_absent, a AS load_before, b AS load_after
FROM filled
WHERE raw_load_mw IS NULL
GROUP BY zone_id, j, a, b"""

HOURLY_LOAD_RESAMPLE = f"""
WITH {CURRENT_READINGS}
SELECT zone_id, to_timestamp(floor(epoch(time_utc) / 3600) * 3600) AS hour_start,
       count(*) AS n_readings, count(load_mw) AS n_known, avg(load_mw) AS mean_load_mw,
       min(load_mw) AS min_load_mw, max(load_mw) AS max_load_mw
FROM readings
GROUP BY ALL"""

READING_LAGS = f"""
WITH {CURRENT_READINGS}
SELECT zone_id, time_utc, row_number() OVER w - 1 AS row_idx, load_mw,
       {", ".join(f"lag(load_mw, {k}) OVER w AS lag_{k}" for k in (1, 2, 3, 24, 168))},
       lead(load_mw, 24) OVER w AS lead_24
FROM readings
WINDOW w AS ({BY_ZONE})"""

# Sorted loads in the trailing 24- and 168-row windows; null if a window is incomplete or has nulls.
SORTED_FRAMES = ", ".join(
    f"""CASE WHEN count(load_mw) OVER ({BY_ZONE} ROWS {n - 1} PRECEDING) = {n}
             THEN list_sort(list(load_mw) OVER ({BY_ZONE} ROWS {n - 1} PRECEDING)) END AS s{n}"""
    for n in (24, 168)
)

READING_ROLLING_QUANTILES = f"""
WITH {CURRENT_READINGS}, frames AS (SELECT zone_id, time_utc, {SORTED_FRAMES} FROM readings)
SELECT zone_id, time_utc,
       (s24[12] + s24[13]) / 2 AS median_24, s24[7] AS q25_24, s24[18] AS q75_24,
       s24[18] - s24[7] AS iqr_24,
       (s168[84] + s168[85]) / 2 AS median_168, s168[43] AS q25_168, s168[126] AS q75_168,
       s168[126] - s168[43] AS iqr_168
FROM frames"""

READING_INTERPOLATION = f"""
WITH {CURRENT_READINGS},
hours AS (SELECT zone_id, time_utc, load_mw AS raw_load_mw FROM readings),
{INTERPOLATED}
SELECT zone_id, time_utc, load_mw, is_filled FROM filled"""

ARRIVAL_DELAY_PROFILE = """
WITH delays AS (
    SELECT zone_id, floor((epoch_us(min(received_at)) - epoch_us(time_utc)) / 1e6)::BIGINT AS delay
    FROM load_readings
    WHERE isfinite(load_mw)
    GROUP BY zone_id, time_utc
),
zones AS (SELECT zone_id, count(*) AS n, list_sort(list(delay)) AS d FROM delays GROUP BY zone_id)
SELECT zone_id, n AS n_times, d[((n - 1) * 50 + 50) // 100 + 1] AS delay_q50,
       d[((n - 1) * 95 + 50) // 100 + 1] AS delay_q95,
       d[((n - 1) * 99 + 50) // 100 + 1] AS delay_q99, d[n] AS delay_max,
       greatest(1, ceil(delay_q95 / 3600))::BIGINT AS min_safe_lag_hours
FROM zones"""
