WITH answers AS (
    SELECT *, json_extract(if(json_valid(payload), payload, '[]'), '$[1][*]') AS records
    FROM indicator_responses WHERE http_status = 200
), records AS (
    SELECT indicator_code, fetched_at, response_id,
           unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM answers
), readings AS (
    SELECT *, (record ->> '$.country.id') AS iso2,
           try_cast(record ->> '$.date' AS INTEGER) AS value_year,
           try_cast(record ->> '$.value' AS DOUBLE) AS indicator_value
    FROM records
)
SELECT indicator_code, iso2, value_year, indicator_value
FROM readings
WHERE iso2 <> '' AND regexp_full_match(record ->> '$.date', '\d{4}') AND isfinite(indicator_value)
QUALIFY row_number() OVER (PARTITION BY indicator_code, iso2
                           ORDER BY value_year DESC, fetched_at DESC, response_id DESC, place) = 1
