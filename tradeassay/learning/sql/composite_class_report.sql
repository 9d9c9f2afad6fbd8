WITH outcomes AS (
    SELECT if(is_fraud = 1, 'fraud', 'clean') AS class_name,
           risk_tier IN ('HIGH', 'CRITICAL') AS alerted
    FROM {{score_ledger}}
), classes AS (
    SELECT class_name, count(alerted) AS support,
           count(*) FILTER (NOT alerted) AS predicted_clean,
           count(*) FILTER (alerted) AS predicted_fraud,
           if(class_name = 'fraud', predicted_fraud, predicted_clean) AS hits
    FROM (VALUES ('clean'), ('fraud')) names(class_name) LEFT JOIN outcomes USING (class_name)
    GROUP BY class_name
), measured AS (
    SELECT *,
           if(class_name = 'fraud', sum(predicted_fraud) OVER (), sum(predicted_clean) OVER ())
               AS claimed,
           coalesce(hits / nullif(claimed, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(support / nullif(sum(support) OVER (), 0), 0) AS w
    FROM classes
), lines AS (
    SELECT unnest([class_name, 'macro', 'weighted']) AS line, unnest([1, 0.5, w]) AS weight, *
    FROM measured
)
SELECT line AS class_name, sum(support)::BIGINT AS support,
       sum(predicted_clean)::BIGINT AS predicted_clean,
       sum(predicted_fraud)::BIGINT AS predicted_fraud,
       sum(weight * p) AS "precision", sum(weight * r) AS recall, sum(weight * f) AS f1,
       (SELECT sum(w * r) FROM measured) AS accuracy
FROM lines GROUP BY line
