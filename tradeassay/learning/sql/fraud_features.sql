SELECT transaction_id, coalesce(is_fraud, 0) AS label,
       ln(1 + greatest(total_value_usd, 0)) AS log_total_value_usd,
       ln(1 + greatest(volume_mt, 0)) AS log_volume_mt,
       coalesce(price_dev_pct, 0) AS price_dev_pct,
       month(txn_date)::INTEGER AS month, (isodow(txn_date) - 1)::INTEGER AS day_of_week,
       quarter(txn_date)::INTEGER AS quarter,
       (dense_rank() OVER (ORDER BY commodity) - 1)::INTEGER AS enc_commodity,
       (dense_rank() OVER (ORDER BY coalesce(payment_method, 'Unknown')) - 1)::INTEGER
           AS enc_payment_method,
       (dense_rank() OVER (ORDER BY vendor_country) - 1)::INTEGER AS enc_vendor_country,
       ofac_risk_score, coalesce(scored.price_delta_risk_score, 0) AS price_delta_risk_score,
       smurfing_risk_score, benfords_law_risk_score,
       coalesce(geopolitical_risk_score, 0) AS geopolitical_risk_score, wide.mahalanobis_risk_score
FROM {{score_ledger}} scored
JOIN {{price_delta_score}} USING (transaction_id)
JOIN {{mahalanobis_six_features}} wide USING (transaction_id)
