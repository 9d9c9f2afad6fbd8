SELECT count(*) AS n_txns, round(coalesce(sum(total_value_usd), 0) / 1e9, 2) AS total_volume_busd,
       count(*) FILTER (is_fraud = 1) AS n_fraud,
       round(100 * n_fraud / nullif(count(is_fraud), 0), 1) AS fraud_rate_pct,
       count(*) FILTER (risk_tier = 'CRITICAL') AS n_critical,
       round(avg(composite_risk_score), 1) AS avg_composite
FROM {{score_ledger}}
