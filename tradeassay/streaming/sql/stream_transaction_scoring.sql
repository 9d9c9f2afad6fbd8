WITH arrived AS (SELECT *, line_id::VARCHAR AS id FROM {{checked_lines}} WHERE reason IS NULL),
own_scores AS (
    WITH ledger AS (SELECT * REPLACE (id AS transaction_id) FROM arrived)
    SELECT transaction_id AS id, ofac_risk_score, price_delta_risk_score
    FROM {{sanctions_score}} JOIN {{price_delta_score}} USING (transaction_id)
), features (id, fitted, a, b, c, d, e, f) AS (
    SELECT id, false, volume_mt, unit_price_usd, total_value_usd, 0e0, 0e0, 0e0 FROM arrived
    UNION ALL
    SELECT NULL, true, volume_mt, unit_price_usd, total_value_usd, 0e0, 0e0, 0e0 FROM ledger
), six_scores AS (
    SELECT line_id, transaction_id, ofac_risk_score, price_delta_risk_score,
           coalesce(smurfing_risk_score, 0) AS smurfing_risk_score,
           coalesce(benfords_law_risk_score, 50) AS benfords_law_risk_score,
           geopolitical_risk_score,
           round(least(100, distance / sqrt(9.348) * 100), 4) AS mahalanobis_risk_score
    FROM arrived
    JOIN own_scores USING (id)
    JOIN {{feature_distances}} USING (id)
    LEFT JOIN {{smurfing_score}} USING (vendor_id)
    LEFT JOIN {{benford_score}} USING (vendor_id)
    LEFT JOIN {{geopolitical_score}} ON country = vendor_country
)
SELECT * FROM {{weighted_scores}}
