SELECT transaction_id, vendor_id, vendor_country,
       concat_ws(',', if(unit_price_usd IS NULL, 'missing_unit_price', NULL),
                 if(market_spot_price IS NULL, 'missing_spot_price', NULL),
                 if(market_spot_price = 0, 'zero_spot_price', NULL),
                 if(country IS NULL, 'unknown_country', NULL)) AS reasons,
       ofac_risk_score,
       0.30 * ofac_risk_score + 0.20 * coalesce(price_delta_risk_score, 0)
           + 0.15 * smurfing_risk_score + 0.10 * benfords_law_risk_score
           + 0.15 * coalesce(geopolitical_risk_score, 0)
           + 0.10 * mahalanobis_risk_score AS partial_composite,
       CASE WHEN partial_composite >= 75 THEN 'CRITICAL' WHEN partial_composite >= 50 THEN 'HIGH'
            WHEN partial_composite >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS partial_tier
FROM {{score_ledger}} LEFT JOIN countries ON country = vendor_country
WHERE composite_risk_score IS NULL
