WITH usual AS (
    SELECT vendor_id, commodity, count(*) AS group_txns,
           avg(volume_mt) AS mean_volume_mt, stddev_pop(volume_mt) AS std_volume_mt
    FROM ledger GROUP BY vendor_id, commodity HAVING min(volume_mt) < max(volume_mt)
)
SELECT transaction_id, vendor_id, commodity, volume_mt, group_txns, mean_volume_mt, std_volume_mt,
       abs(volume_mt - mean_volume_mt) / std_volume_mt AS z_score
FROM ledger JOIN usual USING (vendor_id, commodity)
WHERE z_score > 2 + 1e-10
