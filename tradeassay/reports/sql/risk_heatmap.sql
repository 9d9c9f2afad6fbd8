SELECT vendor_country, commodity, count(*) AS n_txns,
       round(avg(composite_risk_score)::DECIMAL(28, 11), 2)::DOUBLE AS mean_composite
FROM {{score_ledger}} GROUP BY vendor_country, commodity
