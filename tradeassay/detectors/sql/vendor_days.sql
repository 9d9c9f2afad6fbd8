-- Each vendor's count and volume per active day.
SELECT vendor_id, txn_date, count(*) AS daily_txns, sum(total_value_usd) AS volume
FROM ledger GROUP BY vendor_id, txn_date
