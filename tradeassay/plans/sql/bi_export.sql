WITH exported AS (
    SELECT 'score_ledger' AS dataset, transaction_id AS id, composite_risk_score AS control
    FROM {{score_ledger}}
    UNION ALL
    SELECT 'tbml_vendor_tiers', vendor_id, total_volume_usd FROM {{tbml_vendor_tiers}}
    UNION ALL
    SELECT 'country_risk_summary', vendor_country, total_txns FROM {{country_risk_summary}}
    UNION ALL
    SELECT 'commodity_price_anomalies', transaction_id, z_score FROM {{commodity_price_anomalies}}
), shapes (dataset, n_columns) AS (
    VALUES ('score_ledger', 20), ('tbml_vendor_tiers', 8), ('country_risk_summary', 10),
           ('commodity_price_anomalies', 11)
)
SELECT dataset, count(id) AS n_rows, n_columns, count(DISTINCT id) AS n_keys,
       coalesce(sum(control), 0) AS control_total, count(id) - count(control) AS n_null
FROM shapes LEFT JOIN exported USING (dataset) GROUP BY dataset, n_columns
