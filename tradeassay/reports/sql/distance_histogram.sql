WITH measured AS {{mahalanobis_score}},
ends AS (
    SELECT if(min(distance) = max(distance), 0.5, 0) AS margin,
           min(distance) - margin AS low, max(distance) + margin AS high,
           unnest(range(1, 81))::INTEGER AS bin_no
    FROM measured HAVING count(*) > 0
), bins AS (
    SELECT bin_no, low + (bin_no - 1) * (high - low) / 80 AS bin_start,
           low + bin_no * (high - low) / 80 AS bin_end
    FROM ends
)
SELECT bin_no, bin_start, bin_end, count(distance) AS n_txns,
       count(*) FILTER (is_outlier) AS n_outliers
FROM bins LEFT JOIN measured ON distance >= bin_start AND (distance < bin_end OR bin_no = 80)
GROUP BY bin_no, bin_start, bin_end
