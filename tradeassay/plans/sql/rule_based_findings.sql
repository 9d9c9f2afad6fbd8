-- The findings of the monitoring run that do not come from a trained model.
WITH ledger AS {{ledger_csv_load}}
SELECT transaction_id, vendor_id, composite_risk_score, risk_tier, tbml_risk_tier,
       transaction_id IN (SELECT transaction_id FROM {{structuring_alerts}}) AS structuring_alert,
       transaction_id IN (SELECT transaction_id FROM {{commodity_price_anomalies}}) AS price_anomaly
FROM {{score_ledger}} JOIN {{tbml_vendor_tiers}} USING (vendor_id)
