WITH vendors AS (
    SELECT vendor_country, commodity, vendor_id, count(*) AS n_txns,
           round(avg(price_dev_pct), 2) AS avg_price_dev_pct,
           round(sum(total_value_usd), 2) AS total_volume_usd
    FROM {{priced_ledger}} GROUP BY vendor_country, commodity, vendor_id
)
SELECT *,
       row_number() OVER (PARTITION BY vendor_country, commodity
                          ORDER BY avg_price_dev_pct DESC NULLS LAST,
                                   total_volume_usd DESC NULLS LAST, vendor_id) AS peer_rank,
       count(*) OVER (PARTITION BY vendor_country, commodity) AS n_peers
FROM vendors
