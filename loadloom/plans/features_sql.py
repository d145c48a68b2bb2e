"""DuckDB reference queries for the feature, target and fold jobs."""

from loadloom.features.load import LOAD_FEATURES, LOAD_LAGS
from loadloom.features.settings import MODEL_CITIES
from loadloom.plans.ingest_sql import LOAD_CSV_INGEST, ON_GRID, WEATHER_INGEST
from loadloom.plans.series_sql import (
    BY_ZONE,
    DENSE_HOURS,
    FEED_HOURS,
    FILLED_FEED,
    INTERPOLATED,
    SORTED_FRAMES,
)
from loadloom.sources.tables import WEATHER_VARIABLES

# Hours from the start of the first backtest fold's test period.
FOLD_HOUR_OFFSET = (
    "((epoch(time_utc) - epoch(TIMESTAMPTZ '2023-02-11 00:00:00+00')) / 3600)"
)

_DATE_PARTS = {
    "cal_year": "year",
    "cal_month": "month",
    "cal_day": "day",
    "cal_hour": "hour",
    "cal_weekday": "isodow",
    "cal_day_of_year": "dayofyear",
}
_CALENDAR = f"""
    {", ".join(f"{part}(clock)::INT AS {name}" for name, part in _DATE_PARTS.items())},
    timezone('Europe/Paris', time_utc)::DATE IN (SELECT holiday_date FROM public_holidays)
        AS cal_is_holiday"""

CALENDAR_TABLE = f"""
WITH grid AS (
    SELECT to_timestamp(epoch(TIMESTAMPTZ '2021-03-23 00:00:00+00') + 3600 * i) AS time_utc
    FROM range(36744) AS steps(i)
)
SELECT time_utc, {_CALENDAR} FROM (SELECT *, timezone('UTC', time_utc) AS clock FROM grid)"""

LOCAL_CALENDAR_FEATURES = f"""
SELECT zone_id, time_utc, clock AS local_time, {_CALENDAR}
FROM (
    SELECT DISTINCT zone_id, time_utc, timezone('Europe/Paris', time_utc) AS clock
    FROM load_readings
)"""

_CYCLICAL_FEATURES = ", ".join(
    f"round({trig_func}(2 * pi() * {part}(clock) / {period}), 9) + 0.0 AS {name}_{trig_func}"
    for name, part, period in [
        ("month", "month", 12),
        ("day", "day", 30),
        ("hour", "hour", 24),
        ("weekday", "isodow", 7),
    ]
    for trig_func in ("sin", "cos")
)
CIRCULAR_TIME_FEATURES = f"""
SELECT zone_id, time_utc, year(clock)::INT AS cal_year,
       floor(epoch(time_utc))::BIGINT AS total_seconds, {_CYCLICAL_FEATURES}
FROM (SELECT DISTINCT zone_id, time_utc, timezone('UTC', time_utc) AS clock FROM load_readings)"""

_WIDE_WEATHER = {
    f"weather_{name}_{city}": f"max({name}) FILTER (city = '{city}' AND isfinite({name}))"
    for city in MODEL_CITIES
    for name in WEATHER_VARIABLES
}
_WEATHER_BY_HOUR = f"""
SELECT time_utc, {", ".join(f"{expr} AS {name}" for name, expr in _WIDE_WEATHER.items())}
FROM city_weather
WHERE city IN {MODEL_CITIES} AND {ON_GRID}
GROUP BY time_utc"""

WIDE_WEATHER_TABLE = (
    f"{_WEATHER_BY_HOUR} HAVING count(DISTINCT city) = {len(MODEL_CITIES)}"
)

_WEATHER_LEADS = ", ".join(
    f"in_{hours}h.{name} AS {name}_future_{hours}h"
    for name in WEATHER_VARIABLES
    for hours in (1, 24)
)
FUTURE_WEATHER_COVARIATES = f"""
WITH weather AS ({WEATHER_INGEST})
SELECT base.city, base.time_utc, {_WEATHER_LEADS}
FROM weather AS base
LEFT JOIN weather AS in_1h
  ON in_1h.city = base.city AND epoch(in_1h.time_utc) = epoch(base.time_utc) + 3600
LEFT JOIN weather AS in_24h
  ON in_24h.city = base.city AND epoch(in_24h.time_utc) = epoch(base.time_utc) + 86400"""

TARGETS = ", ".join(
    f"lead(load_mw, {hours}) OVER ({BY_ZONE}) AS load_mw_horizon_{hours}h"
    for hours in range(1, 25)
)
MULTI_HORIZON_TARGETS = f"""
WITH {FILLED_FEED}
SELECT zone_id, time_utc AS prediction_time, load_mw, {TARGETS} FROM filled QUALIFY is_origin"""

_AS_OF_LAGS = ", ".join(
    f"max(load_mw) FILTER (lag_hours = {hours} AND isfinite(load_mw)) AS {name}"
    for name, hours in LOAD_LAGS.items()
)
POINT_IN_TIME_LAGS = f"""
WITH {FEED_HOURS},
wanted AS (
    SELECT zone_id, time_utc AS prediction_time, unnest([1, 2, 3, 24, 168]) AS lag_hours
    FROM hours WHERE is_origin
),
arrived AS (
    SELECT wanted.*, load_mw
    FROM wanted LEFT JOIN load_readings AS r
      ON r.zone_id = wanted.zone_id AND r.received_at <= prediction_time
     AND epoch_us(r.time_utc) = epoch_us(prediction_time) - lag_hours * 3600000000
    QUALIFY row_number() OVER (
        PARTITION BY wanted.zone_id, prediction_time, lag_hours
        ORDER BY received_at DESC, reading_id DESC) = 1
)
SELECT zone_id, prediction_time, {_AS_OF_LAGS} FROM arrived GROUP BY ALL"""

ORIGIN_PREVIEW = f"""
WITH {FEED_HOURS},
led AS (SELECT *, lead(raw_load_mw, 24) OVER ({BY_ZONE}) AS target FROM hours)
SELECT zone_id, time_utc AS prediction_time, (row_number() OVER ({BY_ZONE}))::INT AS origin_no,
       raw_load_mw AS load_mw, target AS load_mw_horizon_24h
FROM led
WHERE is_origin
QUALIFY origin_no <= 1000"""

LAGS = ", ".join(
    f"lag(load_mw, {k}) OVER ({BY_ZONE}) AS {name}" for name, k in LOAD_LAGS.items()
)
_LOAD_FEATURES = f"""
frames AS (
    SELECT zone_id, time_utc, is_origin, load_mw, {LAGS}, {SORTED_FRAMES},
           lead(load_mw, 24) OVER ({BY_ZONE}) AS load_mw_horizon_24h
    FROM filled
),
described AS (
    SELECT * EXCLUDE (s24, s168), (s24[12] + s24[13]) / 2 AS load_mw_rolling_median_24h,
           (s168[84] + s168[85]) / 2 AS load_mw_rolling_median_7d,
           s24[18] - s24[7] AS load_mw_iqr_24h, s168[126] - s168[43] AS load_mw_iqr_7d
    FROM frames
)"""

HOURLY_LOAD_FEATURES = f"""
WITH {FILLED_FEED}, {_LOAD_FEATURES}
SELECT zone_id, time_utc, {", ".join(LOAD_FEATURES)} FROM described"""

RECENT_FEATURES_LONG = f"""
SELECT zone_id, time_utc, unnest({list(LOAD_FEATURES)}) AS feature_name,
       unnest([{", ".join(LOAD_FEATURES)}]) AS feature_value
FROM (
    {HOURLY_LOAD_FEATURES}
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY time_utc DESC) <= 100
)"""

_COVARIATE_LEADS = {
    f"{name}_future_{hours}h": f"in_{hours}h.{name}"
    for hours in (1, 24)
    for name in [*_WIDE_WEATHER, *_DATE_PARTS, "cal_is_holiday"]
}
_FEATURES = [*LOAD_FEATURES, *_COVARIATE_LEADS]

FEATURE_TABLE_BUILD = f"""
WITH known AS ({LOAD_CSV_INGEST}), {DENSE_HOURS}, {INTERPOLATED}, {_LOAD_FEATURES},
covariates AS MATERIALIZED (
    SELECT * FROM ({CALENDAR_TABLE}) LEFT JOIN ({_WEATHER_BY_HOUR}) USING (time_utc)
)
SELECT zone_id, described.time_utc AS prediction_time, {", ".join(LOAD_FEATURES)},
       {", ".join(f"{expr} AS {name}" for name, expr in _COVARIATE_LEADS.items())},
       load_mw_horizon_24h
FROM described
JOIN covariates AS in_1h ON epoch(in_1h.time_utc) = epoch(described.time_utc) + 3600
JOIN covariates AS in_24h ON epoch(in_24h.time_utc) = epoch(described.time_utc) + 86400
WHERE is_origin"""

_FEATURE_CELLS = f"""
cells AS (
    SELECT load_mw_horizon_24h AS y, unnest({_FEATURES}) AS feature_name,
           unnest([{", ".join(f"{name}::DOUBLE" for name in _FEATURES)}]) AS x
    FROM ({FEATURE_TABLE_BUILD})
)"""

FEATURE_GROUP_DROP = f"""
WITH {_FEATURE_CELLS},
counts AS (
    SELECT feature_name, count(x) AS n_known
    FROM (SELECT unnest({_FEATURES}) AS feature_name) LEFT JOIN cells USING (feature_name)
    GROUP BY feature_name
),
patterns(dropped_cols, dropped, spared) AS (
    VALUES ('none', '', ''), ('load', 'load_*', ''), ('rolling_load', 'load_mw_rolling_*', ''),
           ('weather', 'weather_*', ''), ('temperature', 'weather_temperature_*', ''),
           ('moisture', 'weather_soil_moisture_*', ''),
           ('cloud_cover', 'weather_cloud_cover_*', ''), ('calendar', 'cal_*', ''),
           ('holiday', 'cal_is_holiday*', ''), ('future_1h', '*_future_1h', ''),
           ('future_24h', '*_future_24h', ''),
           ('other_cities_weather', 'weather_*', 'weather_*_aubrelle_*')
)
SELECT dropped_cols, feature_name, n_known
FROM patterns JOIN counts ON NOT (feature_name GLOB dropped) OR feature_name GLOB spared"""

SELECT_FORECAST_FEATURES = f"""
WITH {_FEATURE_CELLS},
imputed AS (
    SELECT feature_name, y, coalesce(x, avg(x) OVER (PARTITION BY feature_name), 0) AS x
    FROM cells WHERE y > 0
),
scores AS (
    SELECT feature_name, var_pop(x) AS pop_variance, var_pop(x) > 1e-6 AS is_varying,
           CASE WHEN var_pop(x) > 1e-6 AND min(y) < max(y)
                THEN corr(x, y) ** 2 * (count(*) - 2) / (1 - corr(x, y) ** 2) END AS f_score
    FROM imputed GROUP BY feature_name HAVING count(*) >= 3
)
SELECT *, f_score IS NOT NULL
          AND row_number() OVER (
              ORDER BY round(ln(1 + f_score), 9) DESC NULLS LAST, feature_name) <= 20 AS is_selected
FROM scores"""

# Assigns ``fold_idx`` and ``fold_role`` to each row; the role is null for rows outside the fold.
FOLD_ASSIGNMENTS = f"""
    unnest([0, 1, 2, 3, 4]) AS fold_idx,
    unnest([
        CASE WHEN {FOLD_HOUR_OFFSET} - 4032 * i BETWEEN 0 AND 4031 THEN 'test'
             WHEN {FOLD_HOUR_OFFSET} - 4032 * i BETWEEN -17640 AND -169 THEN 'train' END
        FOR i IN [0, 1, 2, 3, 4]
    ]) AS fold_role"""

PREDICTION_GRID = f"""
WITH {FEED_HOURS} SELECT zone_id, time_utc AS prediction_time FROM hours WHERE is_origin"""

FOLD_SUMMARY = f"""
WITH {FEED_HOURS}
SELECT fold_idx, fold_role, zone_id, count(*) AS n_origins, min(time_utc) AS first_origin,
       max(time_utc) AS last_origin
FROM (SELECT zone_id, time_utc, {FOLD_ASSIGNMENTS} FROM hours WHERE is_origin)
WHERE fold_role IS NOT NULL
GROUP BY ALL"""

YEARLY_FOLD_ASSIGNMENT = f"""
WITH {FEED_HOURS},
origins AS (
    SELECT unnest([2022, 2023, 2024, 2025]) AS test_year, zone_id, time_utc,
           timezone('UTC', time_utc) AS clock
    FROM hours WHERE is_origin
)
SELECT test_year, zone_id, time_utc AS prediction_time,
       if(year(clock) = test_year, 'test', 'train') AS fold_role
FROM origins
WHERE year(clock) = test_year OR clock < make_date(test_year, 1, 1) - INTERVAL 168 HOUR"""
