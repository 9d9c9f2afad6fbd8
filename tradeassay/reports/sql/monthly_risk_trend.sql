SELECT strftime(txn_date, '%Y-%m') AS month, count(*) AS txn_count,
       round(avg(composite_risk_score)::DECIMAL(28, 11), 2)::DOUBLE AS avg_risk
FROM {{score_ledger}} GROUP BY 1
