WITH RECURSIVE tests AS (
    SELECT transaction_id, commodity, unit_price_usd,
           0 AS round_no, 0e0 AS round_mean, 0e0 AS round_std, 0e0 AS z_score
    FROM ledger WHERE unit_price_usd IS NOT NULL
    UNION ALL
    SELECT transaction_id, commodity, unit_price_usd, round_no + 1,
           avg(unit_price_usd) OVER (PARTITION BY commodity) AS mean,
           stddev_pop(unit_price_usd) OVER (PARTITION BY commodity) AS std,
           if(std > 1e-12 * abs(mean), abs(unit_price_usd - mean) / std, 0)
    FROM (SELECT *, max(z_score) OVER (PARTITION BY commodity) AS worst FROM tests)
    WHERE z_score <= 3 + 1e-10 AND (round_no = 0 OR worst > 3 + 1e-10)
)
SELECT * FROM tests WHERE z_score > 3 + 1e-10
