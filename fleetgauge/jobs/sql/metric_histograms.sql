SELECT *, sum(n_samples) OVER (histogram ORDER BY bucket_low) / sum(n_samples) OVER histogram AS cumulative_share
FROM (
  SELECT host_role, metric,
         CASE WHEN value < 0 THEN -1 WHEN value = 0 THEN 0 WHEN metric LIKE 'cpu%' THEN value // 5 * 5
              ELSE 1::BIGINT << (length(bin(value)) - 1) END::INT AS bucket_low,
         count(*) AS n_samples
  FROM series_values GROUP BY 1, 2, 3
)
WINDOW histogram AS (PARTITION BY host_role, metric)
