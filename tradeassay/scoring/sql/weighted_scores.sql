-- The rows of six_scores with their weighted composite and its tier.
SELECT *,
       round(0.30 * ofac_risk_score + 0.20 * price_delta_risk_score + 0.15 * smurfing_risk_score
             + 0.10 * benfords_law_risk_score + 0.15 * geopolitical_risk_score
             + 0.10 * mahalanobis_risk_score, 4) AS composite_risk_score,
       CASE WHEN composite_risk_score >= 75 THEN 'CRITICAL' WHEN composite_risk_score >= 50 THEN 'HIGH'
            WHEN composite_risk_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
FROM six_scores
