WITH steps AS (
    SELECT composite_risk_score AS threshold, count(*) FILTER (is_fraud = 1) AS n_fraud,
           count(*) - n_fraud AS n_clean
    FROM {{score_ledger}} WHERE composite_risk_score IS NOT NULL GROUP BY 1
), points AS (
    SELECT threshold,
           (sum(n_fraud) OVER (ORDER BY threshold DESC))::BIGINT AS tp,
           (sum(n_clean) OVER (ORDER BY threshold DESC))::BIGINT AS fp,
           tp / nullif(sum(n_fraud) OVER (), 0) AS tpr, fp / nullif(sum(n_clean) OVER (), 0) AS fpr
    FROM steps
), trapezoids AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER falling) * (tpr + lag(tpr, 1, 0) OVER falling) / 2 AS area
    FROM points WINDOW falling AS (ORDER BY threshold DESC)
)
SELECT * EXCLUDE (area), sum(area) OVER () AS roc_auc FROM trapezoids
