"""DuckDB SQL equivalents of the ingest jobs."""

from loadloom.sources.tables import WEATHER_VARIABLES

ON_GRID = """
    epoch_us(time_utc) % 3600000000 = 0
    AND time_utc BETWEEN TIMESTAMPTZ '2021-03-23 00:00:00+00'
                     AND TIMESTAMPTZ '2025-05-31 23:00:00+00'"""

_ARRAY_LENGTHS_MATCH = " AND ".join(
    f"len({name}) = ceil((end_epoch::HUGEINT - start_epoch) / interval_seconds)"
    for name in WEATHER_VARIABLES
)
_FINITE_ELEMENTS = ", ".join(
    f"CASE WHEN isfinite({name}[step + 1]) THEN {name}[step + 1] END AS {name}"
    for name in WEATHER_VARIABLES
)
VARIABLES = ", ".join(WEATHER_VARIABLES)

DECODED_RESPONSES = f"""
steps AS (
    SELECT *, unnest(range(len(temperature_2m))) AS step
    FROM weather_responses
    WHERE 0 <= start_epoch AND start_epoch < end_epoch AND end_epoch < 4294967296
      AND interval_seconds > 0 AND {_ARRAY_LENGTHS_MATCH}
),
decoded AS (
    SELECT DISTINCT response_id, fetched_at, lower(city_name) AS city,
           to_timestamp(start_epoch + step * interval_seconds) AS time_utc, {_FINITE_ELEMENTS}
    FROM steps
)"""

_IS_LISTED_CITY = "city IN (SELECT lower(city_name) FROM cities)"

WEATHER_INGEST = f"""
WITH {DECODED_RESPONSES}
SELECT city, time_utc, {VARIABLES}
FROM decoded
WHERE {_IS_LISTED_CITY}
QUALIFY row_number() OVER (
    PARTITION BY city, time_utc ORDER BY fetched_at DESC, response_id DESC) = 1"""

WEATHER_INGEST_RESUME = f"""
WITH {DECODED_RESPONSES},
runs AS (
    SELECT city, time_utc, if(fetched_at < TIMESTAMPTZ '2025-06-08 00:00:00+00', 1, 2) AS run
    FROM decoded
    WHERE {_IS_LISTED_CITY}
),
written AS (SELECT * FROM runs QUALIFY run = min(run) OVER (PARTITION BY city))
SELECT city, run AS written_in_run, count(DISTINCT time_utc) AS n_rows,
       min(time_utc) AS first_time, max(time_utc) AS last_time
FROM written
GROUP BY city, run"""

_CLASSIFIED_LINES = rf"""
fields AS (
    SELECT *, regexp_full_match(line_text, '"[^"]*","[^"]*","[^"]*"') AS is_shaped,
           split_part(split_part(line_text, '"', 2), ' - ', 1) AS start_text,
           split_part(line_text, '"', 6) AS load_text
    FROM load_export_lines
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(start_text, '\d\d\.\d\d\.\d{{4}} ([01]\d|2[0-3]):\d\d')
                THEN timezone('UTC', try_strptime(start_text, '%d.%m.%Y %H:%M')) END AS time_utc,
           CASE WHEN regexp_full_match(load_text, '-?\d+(\.\d+)?')
                THEN TRY_CAST(load_text AS DOUBLE) END AS load_mw
    FROM fields
),
reasons AS (
    SELECT *,
           CASE WHEN file_name NOT LIKE 'Total Load - Day Ahead%.csv' THEN 'ignored_file'
                WHEN line_no = 1 THEN 'header'
                WHEN NOT is_shaped THEN 'bad_shape'
                WHEN time_utc IS NULL THEN 'bad_time'
                WHEN load_mw IS NULL AND load_text NOT IN ('N/A', '-', '') THEN 'bad_number'
                WHEN NOT ({ON_GRID}) THEN 'off_grid' END AS reason
    FROM parsed
),
judged AS (
    SELECT *,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN row_number() OVER (
                    PARTITION BY zone_id, time_utc, reason
                    ORDER BY exported_at DESC, file_id DESC, line_no DESC) > 1 THEN 'superseded'
                WHEN load_mw IS NULL THEN 'no_value'
                ELSE 'kept' END AS status
    FROM reasons
)"""

LOAD_CSV_INGEST = f"""
WITH {_CLASSIFIED_LINES}
SELECT zone_id, time_utc, load_mw FROM judged WHERE status IN ('kept', 'no_value')"""

LOAD_CSV_AUDIT = f"""
WITH {_CLASSIFIED_LINES}
SELECT file_id, status, count(*) AS n_lines, min(line_no) AS first_line_no
FROM judged
GROUP BY file_id, status"""

_FINITE_VALUES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name in WEATHER_VARIABLES
)

CITY_WEATHER_FILES_INGEST = f"""
SELECT DISTINCT city, time_utc, {_FINITE_VALUES}
FROM city_weather
WHERE year(timezone('UTC', time_utc)) BETWEEN 1678 AND 2261"""

CURRENT_READINGS = """
readings AS (
    SELECT zone_id, time_utc, reading_id, CASE WHEN isfinite(load_mw) THEN load_mw END AS load_mw,
           received_at
    FROM load_readings
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, time_utc ORDER BY received_at DESC, reading_id DESC) = 1
)"""

LOAD_HISTORY_UPSERT = f"""
WITH {_CLASSIFIED_LINES}, {CURRENT_READINGS},
exports AS (SELECT * FROM judged WHERE status IN ('kept', 'no_value')),
feed AS (SELECT * FROM readings WHERE {ON_GRID}),
met AS (
    SELECT zone_id, time_utc, exports.load_mw AS exported, feed.load_mw AS fed, exported_at,
           received_at, coalesce(received_at > exported_at, exported_at IS NULL) AS feed_wins
    FROM exports FULL JOIN feed USING (zone_id, time_utc)
)
SELECT zone_id, time_utc, if(feed_wins, fed, exported) AS load_mw,
       if(feed_wins, 'feed', 'export') AS origin_kind,
       if(feed_wins, received_at, exported_at) AS as_of
FROM met"""
