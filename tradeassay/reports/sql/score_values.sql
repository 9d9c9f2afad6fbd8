-- Every score of every transaction, and a null for each score so that none goes unlisted.
SELECT score_name, score
FROM (SELECT COLUMNS('_risk_score$') FROM {{score_ledger}}
      UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL)
UNPIVOT INCLUDE NULLS (score FOR score_name IN (COLUMNS(*)))
