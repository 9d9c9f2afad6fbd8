-- Mahalanobis distances of features(id, fitted, a, b, c, d, e, f) from the rows marked as fitted.
-- Each feature in turn is regressed out of the later ones, which needs no matrix inverse.
WITH filled AS (
    SELECT id, fitted,
           coalesce(COLUMNS('^[a-f]$'), median(COLUMNS('^[a-f]$')) FILTER (fitted) OVER (), 0)
    FROM features
), s0 AS (
    SELECT id, fitted,
           coalesce((COLUMNS('^[a-f]$') - avg(COLUMNS('^[a-f]$')) FILTER (fitted) OVER ())
                    / nullif(stddev_samp(COLUMNS('^[a-f]$')) FILTER (fitted) OVER (), 0), 0)
    FROM filled
), s1 AS (
    SELECT id, fitted, a,
           COLUMNS('^[b-f]$') - a * sum(a * COLUMNS('^[b-f]$')) FILTER (fitted) OVER ()
                                  / greatest(sum(a * a) FILTER (fitted) OVER (), 1e-9)
    FROM s0
), s2 AS (
    SELECT id, fitted, a, b,
           COLUMNS('^[c-f]$') - b * sum(b * COLUMNS('^[c-f]$')) FILTER (fitted) OVER ()
                                  / greatest(sum(b * b) FILTER (fitted) OVER (), 1e-9)
    FROM s1
), s3 AS (
    SELECT id, fitted, a, b, c,
           COLUMNS('^[d-f]$') - c * sum(c * COLUMNS('^[d-f]$')) FILTER (fitted) OVER ()
                                  / greatest(sum(c * c) FILTER (fitted) OVER (), 1e-9)
    FROM s2
), s4 AS (
    SELECT id, fitted, a, b, c, d,
           COLUMNS('^[ef]$') - d * sum(d * COLUMNS('^[ef]$')) FILTER (fitted) OVER ()
                                 / greatest(sum(d * d) FILTER (fitted) OVER (), 1e-9)
    FROM s3
), s5 AS (
    SELECT id, fitted, a, b, c, d, e,
           f - e * sum(e * f) FILTER (fitted) OVER ()
                 / greatest(sum(e * e) FILTER (fitted) OVER (), 1e-9) AS f
    FROM s4
), squares AS (
    SELECT id, fitted,
           pow(COLUMNS('^[a-f]$'), 2)
               / greatest(var_samp(COLUMNS('^[a-f]$')) FILTER (fitted) OVER (), 1e-12)
    FROM s5
)
SELECT id, fitted, sqrt(a + b + c + d + e + f) AS distance FROM squares
