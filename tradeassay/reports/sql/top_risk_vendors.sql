WITH means AS (
    SELECT vendor_id, vendor_country, count(*) AS txn_count,
           round(coalesce(sum(total_value_usd), 0)) AS total_value_usd,
           round(avg(COLUMNS('_risk_score$'))::DECIMAL(28, 11), 2)::DOUBLE
    FROM {{score_ledger}} GROUP BY vendor_id, vendor_country
)
SELECT *,
       CASE WHEN composite_risk_score >= 75 THEN 'CRITICAL' WHEN composite_risk_score >= 50 THEN 'HIGH'
            WHEN composite_risk_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
FROM means ORDER BY composite_risk_score DESC NULLS LAST, vendor_id, vendor_country LIMIT 50
