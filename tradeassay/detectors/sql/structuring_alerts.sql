SELECT transaction_id, vendor_id, vendor_country, txn_date,
       round(l.total_value_usd, 2) AS total_value_usd, payment_method,
       count(*) FILTER (is_near) OVER (PARTITION BY vendor_id) AS near_ctr_count,
       row_number() OVER (PARTITION BY vendor_id
                          ORDER BY txn_date, l.total_value_usd NULLS FIRST, transaction_id)
           AS sequence_no
FROM {{priced_ledger}} l
QUALIFY is_near AND near_ctr_count >= 2
