SELECT transaction_id, price_dev_pct,
       round(if(price_dev_pct > 100, 100, price_dev_pct), 4) AS price_delta_risk_score
FROM {{priced_ledger}}
