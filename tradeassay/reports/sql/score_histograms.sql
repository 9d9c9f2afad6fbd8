WITH scores AS {{score_values}},
bins AS (
    SELECT score_name, avg(score) AS mean_score, unnest(range(1, 61))::INTEGER AS bin_no
    FROM scores GROUP BY score_name
), filled AS (
    SELECT score_name, least(greatest(floor(score * 60 / 100) + 1, 1), 60) AS bin_no, count(*) AS n
    FROM scores WHERE score IS NOT NULL GROUP BY score_name, bin_no
)
SELECT score_name, bin_no, (bin_no - 1) * 100 / 60 AS bin_start, coalesce(n, 0) AS n_txns, mean_score
FROM bins LEFT JOIN filled USING (score_name, bin_no)
