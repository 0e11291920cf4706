WITH phases AS (
  SELECT incident_id, host_id, unnest(['before', 'during', 'after']) AS phase,
         unnest([started_ts - INTERVAL 60 SECOND, started_ts, end_ts]) AS since,
         unnest([started_ts, end_ts, end_ts + INTERVAL 60 SECOND]) AS until
  FROM incident_spans
)
SELECT incident_id, phase, count(ts) AS n_samples, avg(busy) AS mean_busy, avg(cpu_iowait) AS mean_iowait,
       avg(cpu_steal) AS mean_steal, min(mem_free) AS min_mem_free, max(swap_out) AS max_swap_out
FROM phases p LEFT JOIN series s ON p.host_id = s.host_id AND since <= ts AND ts < until
GROUP BY 1, 2
