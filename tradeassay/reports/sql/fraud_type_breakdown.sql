SELECT fraud_type, count(*) AS n_txns, 100 * n_txns / sum(n_txns) OVER () AS share_pct
FROM ledger WHERE is_fraud = 1 AND fraud_type IS NOT NULL GROUP BY fraud_type
