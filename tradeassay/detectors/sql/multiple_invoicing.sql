SELECT txn_date, commodity, volume_mt, total_value_usd,
       count(*) AS n_invoices, count(DISTINCT vendor_id) AS n_vendors,
       first(transaction_id ORDER BY booked_at, transaction_id) AS first_transaction_id,
       (n_invoices - 1) * total_value_usd AS excess_value_usd
FROM ledger WHERE total_value_usd > 0
GROUP BY txn_date, commodity, volume_mt, total_value_usd HAVING n_invoices >= 2
