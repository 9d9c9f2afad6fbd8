WITH counted AS (
    SELECT vendor_id, count(digit) AS n_digits, histogram(digit) AS seen
    FROM {{leading_digits}} GROUP BY vendor_id
)
SELECT vendor_id, n_digits,
       CASE WHEN n_digits >= 5 THEN
           list_avg([abs(coalesce(seen[d], 0) / n_digits - log10(1 + 1 / d)) FOR d IN range(1, 10)])
       END AS mad,
       if(n_digits >= 5, round(least(100, mad / 0.15 * 100), 4), 50) AS benfords_law_risk_score
FROM counted
