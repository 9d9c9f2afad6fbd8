WITH benchmarks AS (
    SELECT commodity, avg(market_spot_price) AS ledger_avg_price
    FROM ledger GROUP BY commodity HAVING ledger_avg_price IS NOT NULL
)
SELECT commodity, price_date, market_close, ledger_avg_price,
       abs(ledger_avg_price - market_close) / nullif(market_close, 0) * 100 AS deviation_pct,
       if(deviation_pct > 5, 'DRIFT', 'OK') AS flag
FROM {{market_closes}} JOIN benchmarks USING (commodity)
