WITH positions AS (
    SELECT *,
           [(lpi - 1) / 4, log10(if(gdp < 1, 1, gdp)) / log10(80000), (governance + 2.5) / 5,
            (corruption + 2.5) / 5, inflation / 50] AS raw,
           [CASE WHEN p < 0 THEN 0 WHEN p > 1 THEN 1 ELSE p END FOR p IN raw] AS clamped,
           [round(100 * if(i = 5, p, 1 - p), 2) FOR p, i IN clamped] AS risks
    FROM countries LEFT JOIN {{indicator_columns}} USING (iso2)
    WHERE iso2 IS NOT NULL
)
SELECT country, iso2,
       round(lpi, 4) AS lpi, risks[1] AS lpi_risk,
       round(gdp, 4) AS gdp, risks[2] AS gdp_risk,
       round(governance, 4) AS governance, risks[3] AS governance_risk,
       round(corruption, 4) AS corruption, risks[4] AS corruption_risk,
       round(inflation, 4) AS inflation, risks[5] AS inflation_risk,
       coalesce(round(list_avg(risks)::DECIMAL(28, 11), 2)::DOUBLE, 0) AS composite_risk,
       CASE WHEN composite_risk > 50 THEN 'HIGH' WHEN composite_risk > 30 THEN 'MEDIUM'
            ELSE 'LOW' END AS band
FROM positions
