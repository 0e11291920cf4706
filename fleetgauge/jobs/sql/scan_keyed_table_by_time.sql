SELECT host_id, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start, count(*) AS n_samples,
       min(mem_free) AS min_mem_free, avg(mem_free) AS mean_mem_free, arg_max(mem_free, ts) AS last_mem_free
FROM table_rows
WHERE mem_free IS NOT NULL AND ts >= '2024-09-01 00:00:00+00' AND ts < '2025-01-01 00:00:00+00'
GROUP BY 1, 2
