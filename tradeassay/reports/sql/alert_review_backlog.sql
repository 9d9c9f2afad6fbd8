WITH waits AS (
    SELECT transaction_id,
           min((epoch_us(reviewed_at) - epoch_us(booked_at)) / 3.6e9) AS hours_to_review
    FROM ledger JOIN fraud_reviews AS reviews USING (transaction_id)
    WHERE reviews.is_fraud IS NOT NULL AND reviewed_at >= booked_at
    GROUP BY transaction_id
)
SELECT transaction_id, ledger.vendor_id, composite_risk_score, risk_tier,
       if(risk_tier = 'CRITICAL', 'freeze and escalate', 'manual review') AS action,
       booked_at, hours_to_review,
       CASE WHEN hours_to_review IS NULL THEN 'OPEN'
            WHEN hours_to_review <= 24 THEN 'ON_TIME' ELSE 'LATE' END AS status
FROM {{score_ledger}} JOIN ledger USING (transaction_id) LEFT JOIN waits USING (transaction_id)
WHERE risk_tier IN ('CRITICAL', 'HIGH')
