WITH marked AS (
  SELECT *, if(second - lag(second) OVER (PARTITION BY host_id ORDER BY ts) <= 60, 0, 1) AS opens FROM series
), runs AS (
  SELECT host_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_samples, arg_max(mem_free, ts) last_mem_free,
         count(*) * sum(second::HUGEINT * mem_free) - sum(second) * sum(mem_free) AS covariance,
         count(*) * sum(second::HUGEINT * second) - sum(second) * sum(second) AS variance
  FROM (SELECT *, sum(opens) OVER (PARTITION BY host_id ORDER BY ts) AS run FROM marked) GROUP BY host_id, run
)
SELECT * EXCLUDE (covariance, variance), covariance / nullif(variance, 0) AS slope_kib_per_s,
       if(covariance < -variance, last_mem_free / -slope_kib_per_s, NULL) AS seconds_left
FROM runs
