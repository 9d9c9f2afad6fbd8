WITH features AS (
    SELECT transaction_id AS id, true AS fitted,
           volume_mt AS a, unit_price_usd AS b, total_value_usd AS c, 0e0 AS d, 0e0 AS e, 0e0 AS f
    FROM ledger
)
SELECT id AS transaction_id, distance,
       round(least(100, distance / sqrt(9.348) * 100), 4) AS mahalanobis_risk_score,
       distance > sqrt(9.348) AS is_outlier
FROM {{feature_distances}}
