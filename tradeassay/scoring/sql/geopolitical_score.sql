WITH ours AS (
    SELECT vendor_country AS country, sum(total_value_usd) AS invoiced FROM ledger GROUP BY 1
), official AS (
    SELECT country, sum(trade_value_usd) AS official_total_usd
    FROM {{trade_flow_grid}} GROUP BY country HAVING official_total_usd > 0
), risks AS (
    SELECT *,
           coalesce((5 - lpi) / 4, 0.5) AS logistics,
           CASE WHEN gdp > 0 THEN 1 - log10(gdp + 1) / log10(80000) ELSE 0.5 END AS wealth,
           CASE WHEN invoiced > 0 AND official_total_usd > 0
                THEN log10(invoiced / official_total_usd + 0.01) / 2 + 0.5 ELSE 0.5 END AS trade
    FROM countries
    LEFT JOIN {{indicator_columns}} USING (iso2)
    LEFT JOIN ours USING (country)
    LEFT JOIN official USING (country)
)
SELECT country, lpi, gdp, coalesce(invoiced, 0) AS ledger_total_usd, official_total_usd,
       if(iso2 IS NULL OR country ILIKE '%sanctioned%', 100,
          round(40 * least(greatest(logistics, 0), 1) + 40 * least(greatest(wealth, 0), 1)
                + 20 * least(greatest(trade, 0), 1), 4)) AS geopolitical_risk_score
FROM risks
