WITH habits AS (
    SELECT vendor_id, count(*) AS n_txns,
           count(*) / (max(txn_date) - min(txn_date) + 1) AS txn_rate,
           count(*) FILTER (is_near) / count(*) AS near_fraction,
           avg(total_value_usd) AS avg_value_usd
    FROM {{priced_ledger}} GROUP BY vendor_id
), parts AS (
    SELECT *,
           (txn_rate - avg(txn_rate) OVER ()) / (stddev_samp(txn_rate) OVER () + 1e-9) / 3 * 100
               AS frequency,
           100 * (1 - least(1, log10(greatest(avg_value_usd, 0) + 1) / log10(10001))) AS smallness
    FROM habits
)
SELECT * EXCLUDE (frequency, smallness),
       round(0.5 * least(greatest(frequency, 0), 100) + 0.3 * least(100, 500 * near_fraction)
             + 0.2 * smallness, 4) AS smurfing_risk_score
FROM parts
