"""DuckDB SQL equivalent of the naive backtest."""

from loadloom.plans.features_sql import FOLD_ASSIGNMENTS
from loadloom.plans.series_sql import BY_ZONE, FILLED_FEED

NAIVE_BACKTEST_RESIDUALS = f"""
WITH {FILLED_FEED},
residuals AS (
    SELECT time_utc, load_mw - lead(load_mw, 24) OVER ({BY_ZONE}) AS residual
    FROM filled QUALIFY is_origin AND residual IS NOT NULL
),
grouped AS (
    SELECT fold_idx, hour(timezone('UTC', time_utc))::INT AS hour_of_day, count(*) AS n,
           avg(residual) AS mean_residual, list_sort(list(residual)) AS sorted
    FROM (SELECT *, {FOLD_ASSIGNMENTS} FROM residuals)
    WHERE fold_role = 'test'
    GROUP BY ALL
)
SELECT fold_idx, hour_of_day, n AS n_rows, mean_residual,
       sorted[(n + 1) // 4 + 1] AS q25_residual, sorted[(3 * n - 1) // 4 + 1] AS q75_residual
FROM grouped"""
