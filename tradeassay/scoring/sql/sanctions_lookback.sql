SELECT vendor_id, country_norm, matched_token, count(*) AS n_txns,
       sum(total_value_usd) AS total_value_usd,
       min(txn_date) AS first_date, max(txn_date) AS last_date
FROM ledger JOIN {{screened_countries}} USING (vendor_country)
WHERE flagged AND NOT flagged_built_in
GROUP BY vendor_id, country_norm, matched_token
