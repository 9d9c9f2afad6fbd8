WITH spread AS (
    SELECT commodity, avg(unit_price_usd) AS mean, stddev_pop(unit_price_usd) AS std
    FROM ledger GROUP BY commodity HAVING min(unit_price_usd) < max(unit_price_usd)
)
SELECT transaction_id, txn_date, vendor_id, vendor_country, commodity,
       round(l.unit_price_usd, 4) AS unit_price_usd, round(market_spot_price, 4) AS market_spot_price,
       round(mean, 4) AS commodity_mean_price, round(std, 4) AS commodity_std_price,
       round(abs(l.unit_price_usd - mean) / std, 4) AS z_score, is_fraud
FROM ledger l JOIN spread USING (commodity)
WHERE abs(l.unit_price_usd - mean) / std > 2 + 1e-10
