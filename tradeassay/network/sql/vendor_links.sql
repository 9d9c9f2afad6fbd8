-- Both directions of every link between two vendors that invoiced the same goods.
SELECT DISTINCT a.vendor_id, b.vendor_id AS partner_id
FROM ledger a JOIN ledger b USING (txn_date, commodity, volume_mt, total_value_usd)
WHERE total_value_usd > 0 AND a.vendor_id <> b.vendor_id
