"""DuckDB SQL equivalents of the basket jobs that do not train a model."""

BASKET_MEAN_FEATURES = """
WITH whole AS (
    SELECT basket_id, count(*) AS n_products,
           avg(cash_price) FILTER (isfinite(cash_price)) AS mean_cash_price,
           avg(quantity) AS mean_quantity
    FROM basket_products GROUP BY basket_id
),
categories AS (
    SELECT basket_id, coalesce(category, '(missing)') AS category, count(*) AS n
    FROM basket_products GROUP BY 1, 2
)
SELECT basket_id, category, n / n_products AS category_share, fraud_flag, n_products,
       mean_cash_price, mean_quantity
FROM categories JOIN whole USING (basket_id) JOIN baskets USING (basket_id)"""

BASKET_ROC_AUC = """
WITH scored AS (
    SELECT fraud_flag, max(cash_price) AS score
    FROM baskets JOIN basket_products USING (basket_id)
    WHERE isfinite(cash_price) AND fraud_flag IN (0, 1)
    GROUP BY basket_id, fraud_flag
),
ranked AS (
    SELECT *,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT count(*) FILTER (fraud_flag = 1) AS n_fraud, count(*) FILTER (fraud_flag = 0) AS n_honest,
       (sum(mid_rank) FILTER (fraud_flag = 1) - n_fraud * (n_fraud + 1) / 2)
           / nullif(n_fraud * n_honest, 0) AS roc_auc
FROM ranked"""
