"""DuckDB reference queries for the encoding jobs that do not require linear algebra."""

from loadloom.plans.profiling_sql import STAFF_CELLS

_TRAINING_STATS = f"""
{STAFF_CELLS},
statistics AS (
    SELECT column_name, avg(x) AS mean, stddev_pop(x) AS sd, min(x) AS lo, max(x) AS hi,
           count(*) > count(x) AS has_gaps
    FROM numbers WHERE trains GROUP BY column_name
),
learned AS (
    SELECT * FROM numbers LEFT JOIN statistics USING (column_name) WHERE column_name <> 'salary'
)"""

ONE_HOT_ENCODE = f"""
WITH {STAFF_CELLS},
chosen AS (
    SELECT * FROM texts
    WHERE column_name IN ('department', 'division', 'job_title', 'contract_type')
),
categories AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY raw NULLS LAST) - 1 AS hot_idx
    FROM (SELECT DISTINCT column_name, raw FROM chosen WHERE trains)
),
widths AS (SELECT column_name, count(*) AS width FROM categories GROUP BY ALL)
SELECT employee_id, chosen.column_name, coalesce(width, 0)::INT AS n_categories,
       hot_idx::INT AS hot_idx
FROM chosen LEFT JOIN widths USING (column_name)
LEFT JOIN categories
  ON categories.column_name = chosen.column_name
 AND categories.raw IS NOT DISTINCT FROM chosen.raw"""

STANDARD_SCALE = f"""
WITH {_TRAINING_STATS}
SELECT employee_id, column_name, (x - mean) / if(lo = hi, 1, sd) AS scaled_value FROM learned"""

IMPUTE_MEAN = f"""
WITH {_TRAINING_STATS}
SELECT employee_id, column_name, coalesce(x, mean) AS imputed_value,
       CASE WHEN has_gaps THEN x IS NULL END AS was_missing
FROM learned WHERE mean IS NOT NULL"""

_CUBIC_PIECES = ", ".join(f"""round(CASE WHEN u IS NULL THEN NULL
                   WHEN {j} = piece THEN (1 - u) ** 3
                   WHEN {j} = piece + 1 THEN 3 * u ** 3 - 6 * u ** 2 + 4
                   WHEN {j} = piece + 2 THEN 1 + 3 * u + 3 * u ** 2 - 3 * u ** 3
                   WHEN {j} = piece + 3 THEN u ** 3
                   ELSE 0 END / 6, 9) AS basis_{j}""" for j in range(7))
SPLINE_BASIS = f"""
WITH {_TRAINING_STATS},
placed AS (
    SELECT employee_id, column_name,
           4 * (CASE WHEN x < lo THEN lo WHEN x > hi THEN hi ELSE x END - lo) / (hi - lo) AS z,
           least(floor(z), 3) AS piece, z - piece AS u
    FROM learned WHERE lo < hi
)
SELECT employee_id, column_name, {_CUBIC_PIECES} FROM placed"""
