WITH delivered AS {{ledger_csv_load}},
booked AS (SELECT * EXCLUDE (booked_at) FROM ledger),
same AS (SELECT * FROM delivered INTERSECT SELECT * FROM booked)
SELECT *,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM same) THEN 'unchanged'
            WHEN transaction_id IN (SELECT transaction_id FROM booked) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM delivered
UNION ALL
SELECT *, 'kept' FROM booked ANTI JOIN delivered USING (transaction_id)
