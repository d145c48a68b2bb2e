"""DuckDB reference queries for the forecast evaluation jobs."""

from loadloom.plans.ingest_sql import CURRENT_READINGS
from loadloom.sources.tables import HORIZON_COLUMNS

_SCORABLE = """
scorable AS (
    SELECT *, load_mw AS y, predicted_load_mw AS p, timezone('UTC', prediction_time) AS clock
    FROM backtest_forecasts
    WHERE isfinite(load_mw) AND isfinite(predicted_load_mw)
),
spans AS (
    SELECT model_name, fold_idx, ' - ' || min(clock)::DATE || ' to ' || max(clock)::DATE AS span
    FROM scorable GROUP BY ALL
)"""
_MAPE = "avg(abs(y - p) / greatest(abs(y), pow(2, -52)))"
_R2 = "CASE WHEN min(y) < max(y) THEN 1 - avg((y - p) ** 2) / var_pop(y) END"
_TIE_BREAK_COLUMNS = "zone_id, prediction_time, forecast_id"

BACKTEST_LAST_WEEK = f"""
WITH {_SCORABLE},
recent AS (
    SELECT * FROM scorable
    QUALIFY clock > max(clock) OVER (PARTITION BY model_name, fold_idx) - INTERVAL 168 HOUR
)
SELECT forecast_id, model_name, fold_idx, zone_id, prediction_time,
       unnest(['load_mw', 'predicted_load_mw']) AS line_kind, unnest([y, p]) AS line_mw
FROM recent"""

ZONE_ERROR_METRICS = f"""
WITH {_SCORABLE}
SELECT model_name, zone_id, count(*) AS n_rows, {_MAPE} AS mape, avg((y - p) ** 2) AS mse,
       {_R2} AS r2
FROM scorable GROUP BY model_name, zone_id"""

MODEL_LEADERBOARD = f"""
WITH {_SCORABLE},
folds AS (SELECT model_name, {_R2} AS r2 FROM scorable GROUP BY model_name, fold_idx)
SELECT model_name, count(*) AS n_folds, avg(r2) AS mean_r2, min(r2) AS min_r2, max(r2) AS max_r2,
       (row_number() OVER (ORDER BY avg(r2) DESC, model_name))::INT AS rank_no
FROM folds WHERE r2 IS NOT NULL GROUP BY model_name"""

DEVIANCE_SCORES = f"""
WITH {_SCORABLE},
positive AS (
    SELECT *, avg(y) OVER (PARTITION BY model_name, fold_idx) AS m
    FROM scorable WHERE y > 0 AND p > 0
),
families AS (
    SELECT *, unnest(['poisson', 'gamma']) AS family,
           unnest([y * ln(y / p) - y + p, ln(p / y) + y / p - 1]) AS of_forecast,
           unnest([y * ln(y / m) - y + m, ln(m / y) + y / m - 1]) AS of_mean
    FROM positive
)
SELECT model_name, fold_idx, family, count(*) AS n_rows, 2 * avg(of_forecast) AS mean_deviance,
       CASE WHEN min(y) < max(y) THEN 1 - avg(of_forecast) / avg(of_mean) END AS d2
FROM families GROUP BY model_name, fold_idx, family"""

CUMULATIVE_LOAD_SHARE = f"""
WITH {_SCORABLE}
SELECT forecast_id, model_name, row_number() OVER w AS rank_no,
       row_number() OVER w / count(*) OVER whole AS cum_population,
       sum(y) OVER w / nullif(sum(y) OVER whole, 0) AS cum_observed
FROM scorable
WINDOW whole AS (PARTITION BY model_name), w AS (PARTITION BY model_name ORDER BY p, {_TIE_BREAK_COLUMNS})"""


def _build_lorenz_ctes(keys: str, n_steps: int) -> str:
    """Build the ``ginis`` and ``n_steps``-step ``curves`` CTEs, ordering by ``ranked.score``."""
    return f"""
points AS (
    SELECT {keys}, row_number() OVER w AS k, count(*) OVER whole AS n,
           sum(y) OVER w / sum(y) OVER whole AS height
    FROM ranked
    WINDOW whole AS (PARTITION BY {keys}), w AS (PARTITION BY {keys} ORDER BY score, {_TIE_BREAK_COLUMNS})
    QUALIFY sum(y) OVER whole <> 0
),
segments AS (
    SELECT *, lead(height) OVER (PARTITION BY {keys} ORDER BY k) AS next_height FROM points
),
ginis AS (
    SELECT {keys}, n, 1 - coalesce(sum(height + next_height), 0) / n AS gini_index
    FROM segments GROUP BY {keys}, n
),
wanted AS (
    SELECT *, greatest(1, j * n // {n_steps}) AS k
    FROM (SELECT *, unnest(range({n_steps} + 1)) AS j FROM ginis)
),
curves AS (
    SELECT {keys}, j::INT AS point_idx, j / {n_steps} AS cum_population,
           height + coalesce(next_height - height, 0) * greatest(j * n / {n_steps} - k, 0)
               AS cum_observed,
           gini_index
    FROM wanted JOIN segments USING ({keys}, k, n)
)"""


LORENZ_CURVE = f"""
WITH {_SCORABLE}, ranked AS (SELECT *, p AS score FROM scorable), {_build_lorenz_ctes("model_name", 999)}
SELECT * FROM curves"""

_FOLD_CURVES = f"""
ranked AS (
    SELECT *, unnest(['Model', 'Oracle']) AS curve_kind, unnest([p, y]) AS score FROM scorable
),
{_build_lorenz_ctes("model_name, fold_idx, curve_kind", 499)}"""

LORENZ_BY_FOLD = f"""
WITH {_SCORABLE}, {_FOLD_CURVES}
SELECT *, printf('%s (Gini: %.4f +/- %.4f)', curve_kind, avg(gini_index) OVER w,
                 stddev_samp(gini_index) OVER w) AS model_label
FROM curves
WINDOW w AS (PARTITION BY model_name, curve_kind)"""

BACKTEST_DIAGNOSTICS_REPORT = f"""
WITH {_SCORABLE}, {_FOLD_CURVES},
scores AS (
    SELECT model_name, fold_idx, count(*) AS n_rows, '#' || fold_idx || span AS fold_label,
           min(least(y, p)) AS min_load_mw, max(greatest(y, p)) AS max_load_mw, {_MAPE} AS mape,
           {_R2} AS r2
    FROM scorable JOIN spans USING (model_name, fold_idx) GROUP BY model_name, fold_idx, span
),
both_ginis AS (
    SELECT model_name, fold_idx, max(gini_index) FILTER (curve_kind = 'Model') AS gini_model,
           max(gini_index) FILTER (curve_kind = 'Oracle') AS gini_oracle
    FROM ginis GROUP BY ALL
)
SELECT * FROM scores LEFT JOIN both_ginis USING (model_name, fold_idx)"""

_FORECAST_BINS = f"""
{_SCORABLE},
sorted AS (SELECT model_name, fold_idx, list_sort(list(p)) AS ps FROM scorable GROUP BY ALL),
cuts AS (
    SELECT model_name, fold_idx, [ps[(len(ps) - 1) * j // 9 + 1] FOR j IN range(10)] AS edges
    FROM sorted
),
binned AS (
    SELECT *, (dense_rank() OVER (
        PARTITION BY model_name, fold_idx ORDER BY len([e FOR e IN edges IF e < p])) - 1)::INT
        AS bin_idx
    FROM scorable JOIN cuts USING (model_name, fold_idx) JOIN spans USING (model_name, fold_idx)
)"""

RELIABILITY_MEAN = f"""
WITH {_FORECAST_BINS}
SELECT model_name, fold_idx, bin_idx, count(*) AS n_rows, avg(y) AS mean_load_mw,
       avg(p) AS mean_predicted_load_mw, '#' || fold_idx || span AS fold_label
FROM binned GROUP BY ALL"""

RELIABILITY_QUANTILE = f"""
WITH {_FORECAST_BINS}
SELECT model_name, fold_idx, bin_idx, count(*) AS n_rows,
       list_sort(list(y))[count(*) // 2 + 1] AS quantile_of_load_mw,
       avg(p) AS mean_predicted_load_mw
FROM binned GROUP BY ALL"""

RESIDUALS_VS_PREDICTED = f"""
WITH {_SCORABLE}
SELECT forecast_id, model_name, predicted_load_mw, p - y AS residual,
       '#' || (fold_idx + 1) || span AS fold_label, min(p) OVER w AS min_predicted,
       max(p) OVER w AS max_predicted
FROM scorable JOIN spans USING (model_name, fold_idx)
WINDOW w AS (PARTITION BY model_name)"""

BINNED_RESIDUALS = f"""
WITH {_SCORABLE},
periods AS (
    SELECT *, unnest(['hour', 'month']) AS period_kind,
           unnest([hour(clock), month(clock)])::INT AS period_no
    FROM scorable
),
grouped AS (
    SELECT model_name, fold_idx, period_kind, period_no, count(*) AS n, sum(p - y) AS total,
           list_sort(list(p - y)) AS sorted
    FROM periods GROUP BY ALL
)
SELECT model_name, fold_idx, period_kind, period_no, n AS n_rows,
       round(10 * total / n) / 10 + 0.0 AS mean_residual,
       round(sorted[(n + 1) // 4 + 1], 1) AS q25_residual,
       round(sorted[(3 * n - 1) // 4 + 1], 1) AS q75_residual,
       '#' || (fold_idx + 1) || span AS fold_label
FROM grouped JOIN spans USING (model_name, fold_idx)"""

_INTERVAL_BOUNDS = """
bounded AS (
    SELECT *, load_mw AS y, predicted_low_mw AS lo, predicted_high_mw AS hi,
           isfinite(predicted_low_mw) AND isfinite(predicted_high_mw) AS has_bounds
    FROM backtest_forecasts
)"""
_COVERAGE_AND_WIDTH = """
    round_even(10000 * count(*) FILTER (has_bounds AND y BETWEEN lo AND hi) / count(*), 0) / 10000
        AS coverage,
    round_even(10 * sum(abs(hi - lo)) FILTER (has_bounds) / count(*) FILTER (has_bounds), 0) / 10
        AS mean_width"""

INTERVAL_COVERAGE_WIDTH = f"""
WITH {_INTERVAL_BOUNDS}
SELECT model_name, fold_idx, count(*) AS n_rows, {_COVERAGE_AND_WIDTH}
FROM bounded GROUP BY model_name, fold_idx"""

BINNED_COVERAGE = f"""
WITH {_INTERVAL_BOUNDS},
observed AS (SELECT * FROM bounded WHERE isfinite(y)),
sorted AS (SELECT model_name, list_sort(list(y)) AS ys FROM observed GROUP BY ALL),
positions AS (SELECT *, (len(ys) - 1) * unnest(range(11)) AS tenths FROM sorted),
quantiles AS (
    SELECT model_name, ys[tenths // 10 + 1] AS below,
           below + coalesce(ys[tenths // 10 + 2] - below, 0) * (tenths % 10) / 10 AS edge
    FROM positions
),
cuts AS (SELECT model_name, list(DISTINCT edge) AS edges FROM quantiles GROUP BY ALL),
binned AS (
    SELECT *, greatest(len([e FOR e IN edges IF e < y]), 1) AS bin
    FROM observed JOIN cuts USING (model_name)
),
limited AS (
    SELECT *, min(y) OVER w AS bin_left, max(y) OVER w AS bin_right
    FROM binned WINDOW w AS (PARTITION BY model_name, bin)
)
SELECT model_name, fold_idx, bin_left, bin_right, (bin_left + bin_right) / 2 AS bin_center,
       {_COVERAGE_AND_WIDTH}, count(*) AS n_samples
FROM limited GROUP BY model_name, fold_idx, bin_left, bin_right"""

PINBALL_LOSS = """
WITH quantiles AS (
    SELECT model_name, fold_idx, load_mw AS y, unnest([5, 50, 95]) AS quantile_pct,
           unnest([predicted_low_mw, predicted_load_mw, predicted_high_mw]) AS f
    FROM backtest_forecasts
)
SELECT model_name, fold_idx, quantile_pct, count(*) AS n_rows,
       avg(greatest(quantile_pct / 100 * (y - f), (quantile_pct / 100 - 1) * (y - f))) AS mean_loss,
       avg((y <= f)::INT) AS share_below
FROM quantiles WHERE isfinite(y) AND isfinite(f) GROUP BY ALL"""

CONFORMAL_INTERVALS = f"""
WITH {_INTERVAL_BOUNDS},
scored AS (
    SELECT *, greatest(lo - y, y - hi) AS score FROM bounded WHERE has_bounds AND isfinite(y)
),
margins AS (
    SELECT model_name, fold_idx + 1 AS fold_idx,
           list_sort(list(score))[(9 * (count(*) + 1) + 9) // 10] AS margin
    FROM scored GROUP BY model_name, scored.fold_idx
)
SELECT forecast_id, model_name, fold_idx, margin, lo - margin AS low_mw, hi + margin AS high_mw,
       score <= margin AS is_covered
FROM scored JOIN margins USING (model_name, fold_idx)
WHERE margin IS NOT NULL"""

_EXPECTED_LOADS = f"""
{CURRENT_READINGS},
forecasts AS (
    SELECT * FROM horizon_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, prediction_time ORDER BY issued_at DESC, issue_id DESC) = 1
),
expected AS (
    SELECT *, prediction_time + to_hours(horizon_hours) AS time_utc
    FROM (
        SELECT zone_id, prediction_time, unnest(range(1, 25))::INT AS horizon_hours,
               unnest([{", ".join(HORIZON_COLUMNS.values())}]) AS p
        FROM forecasts
    )
)"""

HORIZON_FORECAST_VIEW = f"""
WITH {_EXPECTED_LOADS},
shown AS (SELECT zone_id, max(prediction_time) AS prediction_time FROM forecasts GROUP BY zone_id)
SELECT zone_id, if(time_utc <= prediction_time, 'past', 'future') AS line_kind, time_utc,
       prediction_time, load_mw
FROM readings JOIN shown USING (zone_id)
WHERE epoch_us(time_utc) % 3600000000 = 0
  AND time_utc BETWEEN prediction_time - to_hours(168) AND prediction_time + to_hours(24)
UNION ALL
SELECT zone_id, 'forecast', time_utc, prediction_time, CASE WHEN isfinite(p) THEN p END
FROM expected JOIN shown USING (zone_id, prediction_time)"""

CHOSEN_ORIGIN_REVIEW = f"""
WITH {_EXPECTED_LOADS},
weekly AS (
    SELECT zone_id,
           unnest(generate_series(min(prediction_time), max(prediction_time), to_hours(168)))
           AS prediction_time
    FROM horizon_forecasts GROUP BY zone_id
),
chosen AS (
    SELECT zone_id, prediction_time, count(issue_id) AS n_found
    FROM weekly LEFT JOIN horizon_forecasts USING (zone_id, prediction_time) GROUP BY ALL
)
SELECT zone_id, prediction_time, if(time_utc <= prediction_time, 'past', 'future') AS line_kind,
       time_utc, load_mw
FROM readings JOIN chosen USING (zone_id)
WHERE n_found = 1 AND epoch_us(time_utc) % 3600000000 = 0
  AND time_utc BETWEEN prediction_time - to_hours(168) AND prediction_time + to_hours(24)
UNION ALL
SELECT zone_id, prediction_time, 'forecast', time_utc, CASE WHEN isfinite(p) THEN p END
FROM expected JOIN chosen USING (zone_id, prediction_time) WHERE n_found = 1
UNION ALL
SELECT zone_id, prediction_time, if(n_found = 0, 'no_forecast', 'several_forecasts'),
       prediction_time, NULL
FROM chosen WHERE n_found != 1"""

MATCHED_PAIRS = f"""
{_EXPECTED_LOADS},
pairs AS (
    SELECT zone_id, time_utc, horizon_hours, p, load_mw AS y
    FROM expected JOIN readings USING (zone_id, time_utc)
    WHERE isfinite(p) AND load_mw > 0
)"""

HORIZON_ERROR_METRICS = f"""
WITH {MATCHED_PAIRS}
SELECT horizon AS horizon_hours, count(*) AS n_pairs, avg(abs(y - p) / y) AS mape, {_R2} AS r2
FROM (SELECT y, p, unnest([0, horizon_hours]) AS horizon FROM pairs)
GROUP BY horizon"""
