WITH invoiced AS (
    SELECT vendor_country AS country, hs_chapter, coalesce(sum(total_value_usd), 0) AS ledger_total_usd
    FROM ledger JOIN commodities USING (commodity)
    WHERE hs_chapter IS NOT NULL GROUP BY vendor_country, hs_chapter
)
SELECT country, hs_chapter, ledger_total_usd, trade_value_usd AS official_total_usd,
       round(ledger_total_usd / nullif(trade_value_usd, 0), 6) AS ratio,
       CASE WHEN ratio IS NULL THEN 'NO_DATA' WHEN ratio > 0.05 THEN 'HIGH' ELSE 'OK' END AS tbml_flag
FROM invoiced LEFT JOIN {{trade_flow_grid}} USING (country, hs_chapter)
