SELECT vendor_id, txn_date, daily_txns,
       (sum(daily_txns) OVER last_seven)::BIGINT AS week_txns,
       sum(volume) OVER last_seven AS week_volume_usd
FROM {{vendor_days}}
WINDOW last_seven AS (PARTITION BY vendor_id ORDER BY txn_date
                      RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
