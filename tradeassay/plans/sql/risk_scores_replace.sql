SELECT transaction_id, COLUMNS('_risk_score$'), risk_tier FROM {{score_ledger}}
