SELECT transaction_id, price_date, market_close,
       abs(unit_price_usd - market_close) / nullif(market_close, 0) * 100 AS invoice_dev_pct,
       abs(market_spot_price - market_close) / nullif(market_close, 0) * 100 AS benchmark_dev_pct
FROM ledger l ASOF LEFT JOIN {{market_closes}} c
    ON l.commodity = c.commodity AND l.txn_date >= c.price_date
