SELECT coalesce(is_fraud, 0) AS label, count(*) AS n_txns, count(*) - count(is_fraud) AS n_defaulted,
       n_txns / sum(n_txns) OVER () AS share,
       sum(n_txns) OVER () / (count(*) OVER () * n_txns) AS class_weight
FROM ledger GROUP BY 1
