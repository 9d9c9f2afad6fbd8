SELECT vendor_country, commodity, risk_tier, count(*) AS n_txns,
       count(DISTINCT vendor_id) AS n_vendors, count(*) FILTER (is_fraud = 1) AS n_fraud,
       coalesce(sum(total_value_usd), 0) AS total_value_usd, avg(composite_risk_score) AS avg_composite
FROM {{score_ledger}} GROUP BY CUBE (vendor_country, commodity, risk_tier) HAVING n_txns > 0
