WITH measured AS (
    SELECT *, min(distance) OVER () AS low, max(distance) OVER () AS high
    FROM {{mahalanobis_six_features}}
)
SELECT transaction_id, distance, is_outlier,
       if(low = high, 41, least(floor((distance - low) / (high - low) * 80) + 1, 80)) AS bin_no,
       ln(1 + greatest(total_value_usd, 0)) AS log_value,
       least(coalesce(price_dev_pct, 0), 200) AS price_dev_capped,
       CASE WHEN is_fraud = 1 THEN 'fraud' WHEN is_outlier THEN 'outlier'
            ELSE 'normal' END AS point_class
FROM {{priced_ledger}} JOIN measured USING (transaction_id)
