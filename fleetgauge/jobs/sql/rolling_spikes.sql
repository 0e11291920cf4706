SELECT host_id, ts, busy, n AS n_baseline, total / n AS baseline_mean, sqrt(spread) / n AS baseline_sd,
       excess / sqrt(spread) AS z_score
FROM (
  SELECT *, count(*) OVER w AS n, sum(busy) OVER w AS total, sum(busy::HUGEINT * busy) OVER w AS squares,
         n * busy - total AS excess, greatest(n * squares - total * total, n * n) AS spread
  FROM series WINDOW w AS (PARTITION BY host_id ORDER BY second RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
WHERE n >= 30 AND excess > 0 AND excess * excess > 16 * spread
