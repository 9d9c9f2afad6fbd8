WITH features AS (
    SELECT transaction_id AS id, true AS fitted,
           volume_mt AS a, unit_price_usd AS b, total_value_usd AS c, price_dev_pct AS d,
           ln(1 + if(total_value_usd < 0, 0, total_value_usd)) AS e,
           ln(1 + greatest(volume_mt, 0)) AS f
    FROM {{priced_ledger}}
)
SELECT id AS transaction_id, distance,
       round(least(100, distance / sqrt(14.449375) * 100), 4) AS mahalanobis_risk_score,
       distance > sqrt(14.449375) AS is_outlier
FROM {{feature_distances}}
