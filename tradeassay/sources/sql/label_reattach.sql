WITH verdicts AS (
    SELECT * FROM fraud_reviews WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id
                               ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT transaction_id, coalesce(l.is_fraud, v.is_fraud, 0) AS is_fraud,
       if(l.is_fraud IS NULL AND v.is_fraud IS NOT NULL, v.fraud_type, l.fraud_type) AS fraud_type,
       CASE WHEN l.is_fraud IS NOT NULL THEN 'ledger'
            WHEN v.is_fraud IS NOT NULL THEN 'review' ELSE 'default' END AS label_source
FROM ledger l LEFT JOIN verdicts v USING (transaction_id)
