WITH compared AS (
    SELECT *, avg(daily_txns) OVER vendor AS mean_txns, avg(volume) OVER vendor AS mean_volume,
           daily_txns * count(*) OVER vendor / sum(daily_txns) OVER vendor AS ratio
    FROM {{vendor_days}}
    WINDOW vendor AS (PARTITION BY vendor_id)
)
SELECT vendor_id, txn_date, daily_txns, round(volume, 2) AS daily_volume_usd,
       round(mean_txns, 2) AS mean_daily_txns,
       round(mean_volume::DECIMAL(28, 8), 2)::DOUBLE AS mean_daily_vol_usd,
       round(ratio, 2) AS txn_ratio
FROM compared WHERE ratio > 3 ORDER BY ratio DESC, vendor_id, txn_date LIMIT 100
