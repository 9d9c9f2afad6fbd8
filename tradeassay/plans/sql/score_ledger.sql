WITH six_scores AS (
    SELECT transaction_id, txn_date, vendor_id, vendor_country, commodity, volume_mt,
           market_spot_price, unit_price_usd, total_value_usd, payment_method, is_fraud, fraud_type,
           ofac_risk_score, price_delta_risk_score, smurfing_risk_score, benfords_law_risk_score,
           geopolitical_risk_score, mahalanobis_risk_score
    FROM ledger
    JOIN {{sanctions_score}} USING (transaction_id)
    JOIN {{price_delta_score}} USING (transaction_id)
    JOIN {{mahalanobis_score}} USING (transaction_id)
    JOIN {{smurfing_score}} USING (vendor_id)
    JOIN {{benford_score}} USING (vendor_id)
    LEFT JOIN {{geopolitical_score}} ON country = vendor_country
)
SELECT * FROM {{weighted_scores}}
