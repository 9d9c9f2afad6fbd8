-- Every distinct delivered line that is not skipped, typed, with the reason if it is invalid.
WITH split AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){12}') THEN
               [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
           END AS f
    FROM ledger_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'Transaction_ID,')
)
SELECT f[1] AS transaction_id, try_cast(f[2] AS DATE) AS txn_date, f[3] AS vendor_id,
       f[4] AS vendor_country, f[5] AS commodity, try_cast(f[6] AS DOUBLE) AS volume_mt,
       try_cast(f[7] AS DOUBLE) AS market_spot_price, try_cast(f[8] AS DOUBLE) AS unit_price_usd,
       try_cast(f[9] AS DOUBLE) AS total_value_usd, f[10] AS payment_method,
       try_cast(f[11] AS INTEGER) AS is_fraud, f[12] AS fraud_type,
       line_id, received_at, file_name, line_text,
       CASE WHEN f IS NULL THEN 'bad_shape'
            WHEN list_count(f[1:6]) < 6 THEN 'missing_field'
            WHEN NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d') OR txn_date IS NULL
                 OR year(txn_date) < 1 THEN 'bad_date'
            WHEN list_contains([regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)
                                FOR x IN f[6:9] IF x IS NOT NULL], false) THEN 'bad_number'
            WHEN f[11] NOT IN ('0', '1') THEN 'bad_label'
       END AS reason
FROM split
