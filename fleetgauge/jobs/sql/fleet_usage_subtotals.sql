SELECT sample_date, zone_name, host_role, count(*) AS n_samples, count(DISTINCT host_id) AS n_hosts,
       avg(busy) AS mean_busy, avg(cpu_iowait) AS mean_iowait, count(*) FILTER (swap_in > 0 OR swap_out > 0) n_swapping
FROM (
  SELECT * REPLACE (coalesce(zone_name, 'unknown') AS zone_name, coalesce(host_role, 'unknown') AS host_role)
  FROM series
)
GROUP BY CUBE (sample_date, zone_name, host_role) HAVING count(*) > 0
