SELECT count(*) AS n_txns, count(DISTINCT vendor_id) AS n_vendors,
       (SELECT count(*) FROM {{sanction_tokens}}) AS n_tokens,
       count(*) FILTER (ofac_risk_score = 100) AS n_sanctioned,
       round_even(100 * n_sanctioned / nullif(n_txns, 0), 1) AS sanctioned_pct,
       count(*) FILTER (is_outlier) AS n_outliers,
       round_even(100 * n_outliers / nullif(n_txns, 0), 2) AS outlier_pct,
       count(*) - count(composite_risk_score) AS n_unscored
FROM {{score_ledger}} JOIN {{mahalanobis_score}} USING (transaction_id)
