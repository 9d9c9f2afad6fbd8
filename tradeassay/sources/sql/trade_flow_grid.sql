WITH answers AS (
    SELECT *, json_extract(if(json_valid(payload), payload, '{}'), '$.data[*]') AS records
    FROM trade_responses
    WHERE http_status = 200 AND reporter_code = 842 AND trade_year = 2023 AND flow_code = 'M'
), reported AS (
    SELECT partner_code AS m49_code, hs_chapter,
           list_sum([coalesce(try_cast(r ->> '$.primaryValue' AS DOUBLE), 0) FOR r IN records])
               AS trade_value_usd
    FROM answers
    WHERE list_bool_and([json_type(r) = 'OBJECT' AND coalesce(json_type(r, '$.primaryValue'), 'NULL')
                         IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') FOR r IN records])
    QUALIFY row_number() OVER (PARTITION BY partner_code, hs_chapter
                               ORDER BY fetched_at DESC, response_id DESC) = 1
), chapters AS (
    SELECT hs_chapter, min(hs_description) AS hs_description
    FROM commodities WHERE hs_chapter IS NOT NULL GROUP BY hs_chapter
), cells AS (
    SELECT country, m49_code, unnest((SELECT list(hs_chapter) FROM chapters)) AS hs_chapter
    FROM countries WHERE m49_code IS NOT NULL
)
SELECT country, m49_code, hs_chapter, hs_description, trade_value_usd,
       'Import' AS flow, 2023 AS trade_year
FROM cells JOIN chapters USING (hs_chapter) LEFT JOIN reported USING (m49_code, hs_chapter)
