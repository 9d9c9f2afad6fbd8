WITH featured AS (SELECT * FROM ledger WHERE commodity IN ('Gold_Bullion', 'Copper_Cathode'))
SELECT * FROM (
    WITH ledger AS (SELECT * FROM featured)
    SELECT transaction_id, distance,
           ln(1 + if(total_value_usd < 0, 0, total_value_usd)) AS log_value,
           least(coalesce(price_dev_pct, 0), 150) AS price_dev_capped,
           CASE WHEN is_fraud = 1 THEN 'fraud' WHEN is_outlier THEN 'outlier'
                ELSE 'normal' END AS point_class
    FROM {{priced_ledger}} JOIN {{mahalanobis_score}} USING (transaction_id)
)
