WITH marked AS (
    SELECT *, vendor_country IN (SELECT place FROM sanctioned_places WHERE short_list) AS listed
    FROM {{priced_ledger}}
)
SELECT vendor_id, count(*) AS n_txns, sum(total_value_usd) AS total_volume_usd,
       round(avg(price_dev_pct), 2) AS avg_price_dev_pct,
       round(max(price_dev_pct), 2) AS max_price_dev_pct,
       bool_or(listed)::INTEGER AS any_sanctioned, count(*) FILTER (is_near) AS near_ctr_txns,
       CASE WHEN any_sanctioned = 1 THEN 'HIGH'
            WHEN avg(price_dev_pct) > 20 OR near_ctr_txns >= 3 THEN 'MEDIUM'
            WHEN avg(price_dev_pct) > 5 THEN 'LOW' ELSE 'CLEAN' END AS tbml_risk_tier
FROM marked GROUP BY vendor_id
