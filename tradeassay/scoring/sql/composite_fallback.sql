WITH partly AS (
    SELECT transaction_id, [ofac_risk_score, price_delta_risk_score, mahalanobis_risk_score] AS scores
    FROM {{sanctions_score}}
    JOIN {{price_delta_score}} USING (transaction_id)
    JOIN {{mahalanobis_score}} USING (transaction_id)
)
SELECT transaction_id, list_count(scores)::INTEGER AS n_scores,
       round(list_sum(scores) / n_scores, 4) AS composite_risk_score,
       CASE WHEN composite_risk_score >= 75 THEN 'CRITICAL' WHEN composite_risk_score >= 50 THEN 'HIGH'
            WHEN composite_risk_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
FROM partly
