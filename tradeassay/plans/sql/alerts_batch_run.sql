WITH ledger AS {{ledger_csv_load}}
SELECT 'tbml_vendor_tiers' AS report, vendor_id AS subject, tbml_risk_tier AS label,
       total_volume_usd AS figure
FROM {{tbml_vendor_tiers}}
UNION ALL
SELECT 'structuring_alerts', transaction_id, vendor_id, near_ctr_count FROM {{structuring_alerts}}
UNION ALL
SELECT 'country_risk_summary', vendor_country, NULL, total_txns FROM {{country_risk_summary}}
UNION ALL
SELECT 'commodity_price_anomalies', transaction_id, commodity, z_score
FROM {{commodity_price_anomalies}}
