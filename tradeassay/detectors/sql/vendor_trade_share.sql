WITH invoiced AS (
    SELECT vendor_id, vendor_country AS country, hs_chapter,
           coalesce(sum(total_value_usd), 0) AS vendor_total_usd
    FROM ledger JOIN commodities USING (commodity)
    WHERE hs_chapter IS NOT NULL GROUP BY vendor_id, vendor_country, hs_chapter
)
SELECT vendor_id, country AS vendor_country, hs_chapter, vendor_total_usd,
       trade_value_usd AS official_total_usd,
       vendor_total_usd / nullif(trade_value_usd, 0) AS trade_share,
       CASE WHEN trade_share IS NULL THEN 'NO_DATA' WHEN trade_share > 0.05 THEN 'HIGH'
            ELSE 'OK' END AS flag
FROM invoiced LEFT JOIN {{trade_flow_grid}} USING (country, hs_chapter)
