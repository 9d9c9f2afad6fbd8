SELECT DISTINCT review_id, transaction_id, vendor_id, r.is_fraud AS verdict,
       (epoch_us(reviewed_at) - epoch_us(booked_at)) // 1000000 AS wait_seconds
FROM fraud_reviews r JOIN ledger USING (transaction_id)
WHERE r.is_fraud IS NOT NULL
  AND epoch_us(reviewed_at) - epoch_us(booked_at) BETWEEN 0 AND 720 * 3600e6
