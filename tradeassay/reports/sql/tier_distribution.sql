SELECT risk_tier, count(*) AS n_txns, round_even(100 * n_txns / sum(n_txns) OVER (), 1) AS share_pct,
       count(*) - count(composite_risk_score) AS n_unscored
FROM {{score_ledger}} GROUP BY risk_tier
