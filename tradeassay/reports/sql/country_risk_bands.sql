SELECT vendor_country, round(avg(composite_risk_score)::DECIMAL(28, 11), 2)::DOUBLE AS mean_composite,
       avg(geopolitical_risk_score) AS mean_geopolitical,
       CASE WHEN avg(composite_risk_score) > 50 THEN 'HIGH'
            WHEN avg(composite_risk_score) > 25 THEN 'MEDIUM' ELSE 'LOW' END AS band
FROM {{score_ledger}} GROUP BY vendor_country
