SELECT country,
       round_even(coalesce(max(trade_value_usd) FILTER (hs_chapter = '71'), 0), 0) AS hs_71,
       round_even(coalesce(max(trade_value_usd) FILTER (hs_chapter = '74'), 0), 0) AS hs_74,
       round_even(coalesce(max(trade_value_usd) FILTER (hs_chapter = '76'), 0), 0) AS hs_76
FROM {{trade_flow_grid}} GROUP BY country
