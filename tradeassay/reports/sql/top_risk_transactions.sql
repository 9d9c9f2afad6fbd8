SELECT (row_number() OVER (ORDER BY composite_risk_score DESC, transaction_id))::INTEGER AS risk_rank,
       transaction_id, txn_date, vendor_id, vendor_country, fraud_type,
       COLUMNS('_risk_score$'), risk_tier
FROM {{score_ledger}} WHERE composite_risk_score IS NOT NULL
QUALIFY risk_rank <= 10
