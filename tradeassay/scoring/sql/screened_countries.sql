-- Each spelling of a vendor country, normalised, and what it matches.
WITH names AS (
    SELECT DISTINCT vendor_country,
           translate(lower(regexp_replace(vendor_country, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')),
                     ' -', '__') AS country_norm
    FROM ledger
)
SELECT vendor_country, country_norm, min(token) AS matched_token,
       contains(country_norm, 'sanctioned') OR count(token) > 0 AS flagged,
       contains(country_norm, 'sanctioned') OR count(token) FILTER (built_in) > 0 AS flagged_built_in
FROM names LEFT JOIN {{sanction_tokens}}
    ON token = country_norm OR (length(token) > 4 AND contains(country_norm, token))
GROUP BY vendor_country, country_norm
