-- The ledger with each invoice's price deviation and whether it is near the reporting threshold.
SELECT *,
       abs(unit_price_usd - market_spot_price) / nullif(market_spot_price, 0) * 100 AS price_dev_pct,
       coalesce(total_value_usd >= 7500 AND total_value_usd < 10000, false) AS is_near
FROM ledger
