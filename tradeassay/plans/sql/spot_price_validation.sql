WITH gaps AS (
    SELECT commodity, spot_price, avg(market_spot_price) AS mean,
           abs(mean - spot_price) / nullif(spot_price, 0) * 100 AS gap
    FROM ledger JOIN {{spot_latest}} USING (commodity)
    WHERE spot_price IS NOT NULL GROUP BY commodity, spot_price
)
SELECT commodity, round(mean, 4) AS ledger_avg_price, spot_price AS current_spot,
       round(gap, 2) AS deviation_pct, if(gap > 5, 'DRIFT', 'OK') AS flag
FROM gaps
