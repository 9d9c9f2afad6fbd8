WITH gaps AS (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY vendor_id ORDER BY txn_date) AS gap
    FROM {{priced_ledger}} WHERE is_near
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY vendor_id ORDER BY txn_date) AS burst
    FROM gaps
)
SELECT vendor_id, min(txn_date) AS first_date, max(txn_date) AS last_date,
       count(*) AS n_txns, sum(total_value_usd) AS burst_value_usd
FROM numbered GROUP BY vendor_id, burst HAVING n_txns >= 2
