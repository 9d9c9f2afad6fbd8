WITH shares AS (
    SELECT d::INTEGER AS digit, count(seen.digit) AS n_txns,
           100 * n_txns / nullif(sum(n_txns) OVER (), 0) AS observed,
           100 * log10(1 + 1 / d) AS expected
    FROM range(1, 10) digits(d) LEFT JOIN {{leading_digits}} seen ON seen.digit = d
    GROUP BY d
)
SELECT digit, n_txns, round(observed, 3) AS observed_pct, round(expected, 3) AS expected_pct,
       round(abs(observed - expected), 3) AS deviation,
       coalesce(abs(observed - expected) > 2, false) AS flagged
FROM shares
