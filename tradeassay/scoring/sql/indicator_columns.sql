-- The latest indicators, one column each.
SELECT iso2,
       max(indicator_value) FILTER (indicator_code = 'lpi') AS lpi,
       max(indicator_value) FILTER (indicator_code = 'gdp') AS gdp,
       max(indicator_value) FILTER (indicator_code = 'governance') AS governance,
       max(indicator_value) FILTER (indicator_code = 'corruption') AS corruption,
       max(indicator_value) FILTER (indicator_code = 'inflation') AS inflation
FROM {{indicator_latest}} GROUP BY iso2
