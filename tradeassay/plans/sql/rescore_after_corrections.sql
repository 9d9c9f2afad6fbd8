WITH merged AS {{ledger_upsert}},
earlier AS {{score_ledger}},
later AS (WITH ledger AS (SELECT * FROM merged) SELECT * FROM {{score_ledger}})
SELECT transaction_id,
       earlier.composite_risk_score AS old_composite, later.composite_risk_score AS new_composite,
       earlier.risk_tier AS old_tier, later.risk_tier AS new_tier,
       merge_action = 'updated' AS was_corrected
FROM earlier JOIN later USING (transaction_id) JOIN merged USING (transaction_id)
WHERE old_tier <> new_tier
