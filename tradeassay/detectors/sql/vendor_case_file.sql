WITH verdicts AS (
    SELECT vendor_id, count(*) FILTER (risk_tier = 'CRITICAL') AS n_critical,
           count(*) FILTER (risk_tier = 'HIGH') AS n_high,
           count(*) - count(composite_risk_score) AS n_unscored,
           max(composite_risk_score) AS max_composite
    FROM {{score_ledger}} GROUP BY vendor_id
),
structured AS (SELECT vendor_id, count(*) AS n FROM {{structuring_alerts}} GROUP BY vendor_id),
mispriced AS (SELECT vendor_id, count(*) AS n FROM {{commodity_price_anomalies}} GROUP BY vendor_id),
ghosts AS (SELECT vendor_id, count(*) AS n FROM {{ghost_shipment_volumes}} GROUP BY vendor_id)
SELECT vendor_id, n_txns, tbml_risk_tier, coalesce(structured.n, 0) AS n_structuring,
       coalesce(mispriced.n, 0) AS n_price_anomalies, coalesce(ghosts.n, 0) AS n_volume_anomalies,
       n_critical, n_high, n_unscored, max_composite
FROM {{tbml_vendor_tiers}}
JOIN verdicts USING (vendor_id)
LEFT JOIN structured USING (vendor_id)
LEFT JOIN mispriced USING (vendor_id)
LEFT JOIN ghosts USING (vendor_id)
WHERE tbml_risk_tier IN ('HIGH', 'MEDIUM') OR n_critical > 0 OR n_high > 0
