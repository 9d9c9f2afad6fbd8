SELECT score_name, count(score) AS n_values, round(avg(score), 2) AS mean_score,
       round(stddev_samp(score), 2) AS std_score, round(min(score), 2) AS min_score,
       round(quantile_cont(score, 0.25), 2) AS p25, round(quantile_cont(score, 0.5), 2) AS p50,
       round(quantile_cont(score, 0.75), 2) AS p75, round(max(score), 2) AS max_score
FROM {{score_values}} GROUP BY score_name
