-- The leading digit of every invoice value, read off its scientific notation.
SELECT vendor_id,
       CASE WHEN total_value_usd > 0 THEN printf('%.10e', total_value_usd)[1]::INTEGER END AS digit
FROM ledger
