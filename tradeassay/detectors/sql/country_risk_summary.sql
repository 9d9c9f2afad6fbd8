WITH summary AS (
    SELECT vendor_country, count(*) AS total_txns, count(DISTINCT vendor_id) AS unique_vendors,
           round(sum(total_value_usd) / 1e6, 3) AS total_volume_musd,
           round(avg(total_value_usd)::DECIMAL(28, 8), 2)::DOUBLE AS avg_txn_usd,
           round(max(total_value_usd), 2) AS max_txn_usd,
           sum(is_fraud)::BIGINT AS fraud_txns,
           round(100 * fraud_txns / total_txns, 2) AS fraud_rate_pct,
           round(avg(price_dev_pct), 2) AS avg_price_dev_pct
    FROM {{priced_ledger}} GROUP BY vendor_country
)
SELECT *, round(sum(total_volume_musd) OVER (ORDER BY total_volume_musd DESC NULLS LAST), 3)
              AS cumulative_volume_musd
FROM summary
