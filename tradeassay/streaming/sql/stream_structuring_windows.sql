WITH placed AS (
    SELECT vendor_id, total_value_usd, txn_date - unnest(range(7))::INTEGER AS window_start
    FROM {{priced_ledger}} WHERE is_near
)
SELECT vendor_id, window_start, window_start + 6 AS window_end,
       count(*) AS near_ctr_txns, sum(total_value_usd) AS window_value_usd
FROM placed GROUP BY vendor_id, window_start HAVING near_ctr_txns >= 2
