SELECT host_id, resolution, to_timestamp(floor(second / length) * length) AS period_start, metric,
       count(*) AS n_samples, min(value) AS min_value, max(value) AS max_value, sum(value)::BIGINT AS sum_value,
       avg(value) AS mean_value
FROM (
  SELECT *, unnest(['minute', 'hour', 'day']) AS resolution, unnest([60, 3600, 86400]) AS length FROM series_values
)
GROUP BY 1, 2, 3, 4
