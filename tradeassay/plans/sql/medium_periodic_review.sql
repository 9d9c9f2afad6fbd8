WITH months AS (
    SELECT vendor_id, strftime(txn_date, '%Y-%m') AS month,
           12 * year(txn_date) + month(txn_date) AS month_no, count(*) AS n_txns,
           count(*) FILTER (risk_tier = 'MEDIUM') AS n_medium,
           coalesce(sum(total_value_usd) FILTER (risk_tier = 'MEDIUM'), 0) AS medium_value_usd,
           avg(composite_risk_score) FILTER (risk_tier = 'MEDIUM') AS mean_composite
    FROM {{score_ledger}} GROUP BY 1, 2, 3 HAVING n_medium > 0
), runs AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY vendor_id ORDER BY month_no) AS run_no
    FROM months
)
SELECT vendor_id, month, n_txns, n_medium, medium_value_usd, mean_composite,
       lag(n_medium, 1, 0) OVER run AS prev_n_medium, row_number() OVER run AS streak_months
FROM runs WINDOW run AS (PARTITION BY vendor_id, run_no ORDER BY month_no)
