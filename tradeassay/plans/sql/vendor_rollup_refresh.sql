WITH merged AS {{ledger_upsert}}
SELECT * FROM (WITH ledger AS (SELECT * FROM merged) SELECT * FROM {{vendor_rollup}})
