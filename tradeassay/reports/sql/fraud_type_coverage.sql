SELECT fraud_type, score_name, count(*) AS n_txns,
       count(*) FILTER (WHERE score >= 50) AS n_caught,
       100 * n_caught / n_txns AS caught_pct, avg(score) AS mean_score
FROM (SELECT fraud_type, COLUMNS('_risk_score$') FROM {{score_ledger}}
      WHERE is_fraud = 1 AND fraud_type IS NOT NULL)
UNPIVOT INCLUDE NULLS (score FOR score_name IN (COLUMNS('_risk_score$')))
GROUP BY fraud_type, score_name
