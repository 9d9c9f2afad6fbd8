WITH choices AS (
    SELECT DISTINCT filter_name, filter_value
    FROM {{score_ledger}}
    UNPIVOT (filter_value FOR filter_name IN (vendor_country, commodity, risk_tier))
)
SELECT *, (row_number() OVER (PARTITION BY filter_name ORDER BY filter_value))::INTEGER AS sort_no
FROM choices
