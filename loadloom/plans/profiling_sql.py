"""DuckDB SQL equivalents of the profiling and cleaning jobs for the employees table."""

_NUMBER_COLUMNS = [
    "grade",
    "weekly_hours",
    "years_experience",
    "overtime_hours",
    "form_version",
    "bonus_rate",
    "salary",
]
_TEXT_COLUMNS = [
    "department",
    "division",
    "job_title",
    "contract_type",
    "hired_on",
    "reviewed_on",
    "badge_issued_on",
    "employer",
    "remarks",
]

# Unpivot numeric columns into ``x`` and string columns into ``t``, with missing values as null.
STAFF_CELLS = f"""
numbers AS (
    SELECT *, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (
        SELECT employee_id, coalesce(isfinite(salary), false) AS trains,
               unnest({_NUMBER_COLUMNS}) AS column_name,
               unnest([{", ".join(f"{name}::DOUBLE" for name in _NUMBER_COLUMNS)}]) AS raw
        FROM employees
    )
),
texts AS (
    SELECT *, CASE WHEN trim(raw, ' ') NOT IN ('', 'N/A', '-') THEN raw END AS t
    FROM (
        SELECT employee_id, coalesce(isfinite(salary), false) AS trains,
               unnest({_TEXT_COLUMNS}) AS column_name, unnest([{", ".join(_TEXT_COLUMNS)}]) AS raw
        FROM employees
    )
)"""

_QUARTILES = """
    list_sort(list(x))[(count(x) + 1) // 4 + 1] AS q25,
    list_sort(list(x))[count(x) // 2 + 1] AS q50,
    list_sort(list(x))[(3 * count(x) - 1) // 4 + 1] AS q75"""

TABLE_PROFILE_REPORT = f"""
WITH {STAFF_CELLS}
SELECT column_name, 'number' AS kind, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       count(DISTINCT x) AS n_distinct, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, {_QUARTILES}, max(x) AS max_value
FROM numbers GROUP BY column_name
UNION ALL
SELECT column_name, 'text', count(*), count(*) - count(t), count(DISTINCT t),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM texts GROUP BY column_name"""

COLUMN_HISTOGRAMS = f"""
WITH {STAFF_CELLS},
ranges AS (
    SELECT column_name, min(x) AS lo, max(x) AS hi FROM numbers WHERE x IS NOT NULL GROUP BY ALL
),
bins AS (SELECT *, unnest(range(if(lo < hi, 10, 1)))::INT AS bin_idx FROM ranges),
placed AS (
    SELECT column_name, x, if(lo < hi, least(9, floor(10 * (x - lo) / (hi - lo))), 0) AS bin_idx
    FROM numbers JOIN ranges USING (column_name) WHERE x IS NOT NULL
)
SELECT column_name, bin_idx, lo + bin_idx * (hi - lo) / 10 AS bin_left,
       lo + (bin_idx + 1) * (hi - lo) / 10 AS bin_right, count(x) AS n_values
FROM bins LEFT JOIN placed USING (column_name, bin_idx)
GROUP BY ALL"""

COLUMN_TOP_VALUES = f"""
WITH {STAFF_CELLS}
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, t))::INT AS rank_no,
       t AS text_value, count(*) AS n_values,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM texts WHERE t IS NOT NULL GROUP BY column_name, t
QUALIFY rank_no <= 10"""

COLUMN_OUTLIERS = f"""
WITH {STAFF_CELLS},
fences AS (
    SELECT column_name, q25 - 1.5 * (q75 - q25) AS low_fence, q75 + 1.5 * (q75 - q25) AS high_fence
    FROM (SELECT column_name, {_QUARTILES} FROM numbers GROUP BY column_name)
)
SELECT employee_id, column_name, x AS number_value, low_fence, high_fence
FROM numbers JOIN fences USING (column_name)
WHERE x < low_fence OR x > high_fence"""

COLUMN_CORRELATIONS = f"""
WITH {STAFF_CELLS},
pairs AS (
    SELECT l.column_name AS left_column, r.column_name AS right_column,
           if(r.x IS NULL, NULL, l.x) AS a, if(l.x IS NULL, NULL, r.x) AS b
    FROM numbers AS l JOIN numbers AS r
      ON l.employee_id = r.employee_id AND l.column_name < r.column_name
)
SELECT left_column, right_column, count(a) AS n_rows,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS pearson_r
FROM pairs GROUP BY left_column, right_column"""

COLUMN_ASSOCIATIONS = f"""
WITH {STAFF_CELLS},
pairs AS (
    SELECT l.column_name AS left_column, r.column_name AS right_column,
           if(r.t IS NULL, NULL, l.t) AS a, if(l.t IS NULL, NULL, r.t) AS b
    FROM texts AS l JOIN texts AS r
      ON l.employee_id = r.employee_id AND l.column_name < r.column_name
),
cells AS (SELECT left_column, right_column, a, b, count(a) AS observed FROM pairs GROUP BY ALL),
expectations AS (
    SELECT *, sum(observed) OVER (PARTITION BY left_column, right_column, a)
              * sum(observed) OVER (PARTITION BY left_column, right_column, b)
              / sum(observed) OVER (PARTITION BY left_column, right_column) AS expected
    FROM cells
),
totals AS (
    SELECT left_column, right_column, sum(observed)::BIGINT AS n_rows,
           count(DISTINCT a) AS n_left, count(DISTINCT b) AS n_right,
           sum((observed - expected) ** 2 / expected + observed - expected) FILTER (observed > 0)
               AS chi2
    FROM expectations GROUP BY left_column, right_column
)
SELECT * EXCLUDE (chi2),
       CASE WHEN least(n_left, n_right) > 1
            THEN sqrt(greatest(chi2, 0) / (n_rows * (least(n_left, n_right) - 1))) END AS cramers_v
FROM totals"""

_PATTERNS = {
    "yyyy-MM-dd": "%Y-%m-%d",
    "MM/dd/yyyy": "%m/%d/%Y",
    "dd/MM/yyyy": "%d/%m/%Y",
    "dd.MM.yyyy": "%d.%m.%Y",
}
_EXACT_DATES = ", ".join(
    f"CASE WHEN strftime(try_strptime(t, '{p}'), '{p}') = t THEN try_strptime(t, '{p}')::DATE END"
    for p in _PATTERNS.values()
)
_DATE_CANDIDATES = f"""
dates AS (
    SELECT *, unnest([1, 2, 3, 4]) AS preference, unnest({list(_PATTERNS)}) AS date_format,
           unnest([{_EXACT_DATES}]) AS d
    FROM texts
)"""

INFER_DATE_FORMATS = f"""
WITH {STAFF_CELLS}, {_DATE_CANDIDATES},
fitting AS (
    SELECT column_name, date_format, min(d) AS min_date, max(d) AS max_date
    FROM dates GROUP BY column_name, date_format, preference
    HAVING count(d) = count(t) AND count(t) > 0
    QUALIFY preference = min(preference) OVER (PARTITION BY column_name)
)
SELECT * FROM (SELECT column_name, count(t) AS n_values FROM texts GROUP BY ALL)
LEFT JOIN fitting USING (column_name)"""

CLEAN_TABLE = f"""
WITH {STAFF_CELLS}, {_DATE_CANDIDATES},
kept_texts AS (
    SELECT *, count(d) OVER w = count(t) OVER w AS is_date
    FROM dates WHERE date_format = 'dd/MM/yyyy'
    WINDOW w AS (PARTITION BY column_name)
    QUALIFY min(t) OVER w < max(t) OVER w OR count(t) OVER w BETWEEN 1 AND count(*) OVER w - 1
)
SELECT employee_id, column_name, 'number' AS kind, x AS number_value, NULL::DATE AS date_value,
       NULL::VARCHAR AS text_value
FROM numbers
WINDOW w AS (PARTITION BY column_name)
QUALIFY min(x) OVER w < max(x) OVER w OR count(x) OVER w BETWEEN 1 AND count(*) OVER w - 1
UNION ALL
SELECT employee_id, column_name, if(is_date, 'date', 'text'), NULL, if(is_date, d, NULL),
       if(is_date, NULL, t)
FROM kept_texts"""
